"""Models of an owner's daily mood: what drives it, and when its level shifts.

Spark brings entries down to one mood per owner and day first, so a model sees at
most one mood per calendar day, however many entries an owner wrote.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.functions import day_name
from lifelog.operators import journal
from lifelog.operators.calendar import mood_groups
from lifelog.operators.sleep import clean_sleep
from lifelog.operators.views import quality_label
from lifelog.session import spread, stored
from lifelog.sources.tables import snapshot

DRIVERS = "owner_id long, kind string, factor string, days long, effect double"
PERIODS = "owner_id long, from_day date, to_day date, days long, avg_mood double"
PENALTY = 10.0


def rated_entries(spark: SparkSession, root: str) -> DataFrame:
    """(owner_id, day, mood_value, tags) of all dated entries whose mood and mood group are known."""
    entries = journal.clean_entries(snapshot(spark, root, "journal_entries"), "tags").where(F.col("date").isNotNull())
    groups = F.broadcast(mood_groups(spark).select(F.col("id").alias("mood_group_id")))
    moods = journal.moods_table(spark, root).join(groups, "mood_group_id", "left_semi")
    known = moods.select("owner_id", F.col("id").alias("mood"), "mood_value")
    return entries.join(known, ["owner_id", "mood"]).select("owner_id", F.col("date").alias("day"), "mood_value", "tags")


def day_moods(rated: DataFrame) -> DataFrame:
    """Mean mood per owner and day."""
    return rated.groupBy("owner_id", "day").agg(F.avg("mood_value").alias("mood"))


def day_factors(rated: DataFrame, tags: DataFrame, sleep: DataFrame) -> DataFrame:
    """(owner_id, day, kind, factor): each activity, band of sleep and weekday of a day once.

    A sleep factor may fall on a day without entries.
    """
    logged = rated.select("owner_id", "day", F.explode("tags").alias("id")).distinct()
    names = tags.where(F.col("name").isNotNull()).select("owner_id", "id", F.col("name").alias("factor"))
    activities = logged.join(names, ["owner_id", "id"]).select("owner_id", "day", F.lit("activity").alias("kind"), "factor").distinct()
    nights = (sleep.where((F.col("sleep_type") == "full") & F.col("duration_hours").isNotNull())
              .groupBy("owner_id", F.col("date").alias("day")).agg(F.max("duration_hours").alias("hours")))
    slept = nights.select("owner_id", "day", F.lit("sleep").alias("kind"), quality_label(F.col("hours")).alias("factor"))
    weekdays = rated.select("owner_id", "day").distinct().select("*", F.lit("weekday").alias("kind"), day_name(F.col("day")).alias("factor"))
    return activities.unionByName(slept).unionByName(weekdays)


def fit_effects(day: np.ndarray, factor: np.ndarray, mood: np.ndarray, tolerance: float = 1e-7) -> np.ndarray:
    """Effects that minimise squared errors plus squared effects, with a free base.

    ``day`` and ``factor`` number the pairs that occur; ``mood`` holds one value a day.
    Conjugate gradients need no matrix, only the pairs. The penalty keeps every
    eigenvalue at one or more, so no effect is off by more than the remaining residual.
    """
    def spread(effects: np.ndarray) -> np.ndarray:
        sums = np.bincount(day, effects[factor], len(mood))
        return sums - sums.mean()

    def gather(errors: np.ndarray) -> np.ndarray:
        return np.bincount(factor, errors[day], len(effects))

    effects = np.zeros(factor.max() + 1)
    residual = gather(mood - mood.mean())
    step, size = residual.copy(), residual @ residual
    while size > tolerance ** 2:
        image = gather(spread(step)) + step
        length = size / (step @ image)
        effects += length * step
        residual -= length * image
        size, before = residual @ residual, size
        step = residual + size / before * step
    return effects


def effects_by_owner(moods: DataFrame, factors: DataFrame) -> DataFrame:
    """One model per owner: days and effect of every factor."""
    def fit(owner: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        day, days = pd.factorize(rows["day"])
        mood = np.zeros(len(days))
        mood[day] = rows["mood"]
        group = rows.groupby(["kind", "factor"], sort=False)
        found = group.size().reset_index(name="days")
        return found.assign(owner_id=owner[0], effect=fit_effects(day, group.ngroup().to_numpy(), mood))[[c.split()[0] for c in DRIVERS.split(", ")]]

    return spread(factors.join(moods, ["owner_id", "day"]), "owner_id").groupBy("owner_id").applyInPandas(fit, DRIVERS)


def mood_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What moves each owner's mood, the other factors of the same days accounted for."""
    rated = stored(rated_entries(spark, root))  # moods, activities and weekdays come from it
    return effects_by_owner(day_moods(rated), day_factors(rated, journal.tags_table(spark, root), clean_sleep(spark, root)))


def period_starts(mood: np.ndarray, penalty: float) -> list[int]:
    """First positions of the periods with the least squared deviations plus ``penalty`` for each.

    The best cut up to each day extends the best cut up to an earlier one. A start that is no
    better than starting afresh today never will be, and is dropped, so few remain to compare.
    """
    centred = mood - mood.mean()
    sums, squares = np.append(0, centred.cumsum()), np.append(0, (centred ** 2).cumsum())
    least, back = np.zeros(len(mood) + 1), np.zeros(len(mood) + 1, int)
    starts = np.array([0])
    for end in range(1, len(mood) + 1):
        totals = least[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        best = totals.argmin()
        least[end], back[end] = totals[best] + penalty, starts[best]
        starts = np.append(starts[totals < least[end]], end)
    found, end = [], len(mood)
    while end:
        end = back[end]
        found.append(int(end))
    return found[::-1]


def periods_by_owner(moods: DataFrame, penalty: float) -> DataFrame:
    """Cut each owner's days with moods into periods of steady level."""
    def cut(owner: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        day, mood = rows["day"].to_numpy(), rows["mood"].to_numpy()
        starts = np.array(period_starts(mood, penalty))
        ends = np.append(starts[1:], len(mood))
        return pd.DataFrame({"owner_id": owner[0], "from_day": day[starts], "to_day": day[ends - 1], "days": ends - starts,
                             "avg_mood": np.add.reduceat(mood, starts) / (ends - starts)})

    return spread(moods, "owner_id").groupBy("owner_id").applyInPandas(cut, PERIODS)


def mood_periods(spark: SparkSession, root: str, penalty: float = PENALTY) -> DataFrame:
    """Periods of steady mood, to show when an owner's level lastingly changed."""
    return periods_by_owner(day_moods(rated_entries(spark, root)), penalty)
