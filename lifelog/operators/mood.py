"""Mood reports built on entry_details and daily_avgs.

Grouped results are aggregated per owner and a small key (day, week, tag)
before any window, so a per-owner window only sees at most one row per
calendar day, however many entries the owner wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.functions import day_name, iso_week, iso_year, month_label, month_start, sunday_weekday
from lifelog.operators import journal
from lifelog.operators.calendar import mood_groups
from lifelog.sources.tables import current_snapshot
from lifelog.operators.views import (AS_OF, DAYS, _date, _entry_details, daily_avgs, entry_details,
                                     recent_current_entries, recent_entries)


def _owner_totals(df: DataFrame, name: str = "_total") -> DataFrame:
    return df.groupBy("owner_id").agg(F.count("*").alias(name))


def mood_by_activity(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Mean mood of entries with each activity against the owner's other entries.

    The entry's tag list rides along through the mood joins, so the per-tag
    rows come from exploding it rather than from joining a bridge back.
    """
    current = recent_current_entries(spark, root, as_of, days)
    moods = journal.moods_table(spark, root).select("owner_id", F.col("id").alias("mood"),
                                                    "mood_group_id", "mood_value")
    groups = F.broadcast(mood_groups(spark).select(F.col("id").alias("mood_group_id")))
    details = (current.select("owner_id", "id", "mood", "tags").join(moods, ["owner_id", "mood"])
               .join(groups, "mood_group_id"))
    distinct_tags = F.array_distinct(F.filter(F.coalesce(F.col("tags"), F.array()),
                                              lambda t: t != 0))
    per_tag = (details.select("owner_id", "mood_value", F.explode(distinct_tags).alias("tag"))
               .groupBy("owner_id", "tag")
               .agg(F.count("*").alias("entries"), F.sum("mood_value").alias("_s")))
    totals = details.groupBy("owner_id").agg(F.count("*").alias("_n_all"),
                                             F.sum("mood_value").alias("_s_all"))
    names = journal.tags_table(spark, root).select("owner_id", F.col("id").alias("tag"),
                                                   F.col("name").alias("activity"))
    rest_n = F.col("_n_all") - F.col("entries")
    avg_without = F.when(rest_n > 0, (F.col("_s_all") - F.col("_s")) / rest_n)
    avg_mood = F.col("_s") / F.col("entries")
    return (per_tag.join(totals, "owner_id").join(names, ["owner_id", "tag"], "left")
            .select("owner_id", "tag", "activity", "entries", avg_mood.alias("avg_mood"),
                    avg_without.alias("avg_without"), (avg_mood - avg_without).alias("lift")))


def _islands(days: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Runs of consecutive days: one row per run with its last day and length.

    ``days`` must hold distinct days per key; ``day - row_number`` is constant
    along a run.
    """
    order = Window.partitionBy(*keys).orderBy(day)
    run = F.date_sub(F.col(day), F.row_number().over(order).cast("int"))
    return (days.withColumn("_run", run).groupBy(*keys, "_run")
            .agg(F.max(day).alias("run_end"), F.count("*").alias("run_length")))


def mood_streaks(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Current and longest runs of journaling days, beside the app's own counts."""
    as_of = _date(as_of)
    days = (journal.entries_table(spark, root)
            .where(F.col("date").isNotNull() & (F.col("date") <= F.lit(as_of)))
            .select("owner_id", "date").distinct())
    runs = _islands(days, ["owner_id"], "date")
    last = days.groupBy("owner_id").agg(F.max("date").alias("last_entry_day"))
    summary = (runs.join(last, "owner_id").groupBy("owner_id", "last_entry_day").agg(
        F.max(F.when(F.col("run_end") == F.col("last_entry_day"), F.col("run_length")))
        .alias("current_chain"),
        F.max("run_length").alias("longest_chain")))
    raw_prefs = journal.read_landed(spark, root, "journal_prefs")
    newest = current_snapshot(raw_prefs, ("position",))
    reported = journal.pivot_prefs(newest).select(
        "owner_id", F.col("last_days_in_rows_number").alias("reported_current"),
        F.col("days_in_row_longest_chain").alias("reported_longest"))
    return summary.join(reported, "owner_id", "left").select(
        "owner_id", "last_entry_day", "current_chain", "longest_chain", "reported_current",
        "reported_longest")


def weekly_mood(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    d = entry_details(spark, root, as_of, days)
    return (d.groupBy("owner_id", iso_year(F.col("day")).alias("iso_year"),
                      iso_week(F.col("day")).alias("iso_week"))
            .agg(F.count("*").alias("entries"), F.avg("mood_value").alias("avg_mood")))


def mood_by_weekday(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    d = entry_details(spark, root, as_of, days)
    return (d.groupBy("owner_id", sunday_weekday(F.col("day")).alias("weekday"),
                      day_name(F.col("day")).alias("day_name"))
            .agg(F.count("*").alias("entries"), F.avg("mood_value").alias("avg_mood")))


def monthly_mood(spark: SparkSession, root: str) -> DataFrame:
    """All-time entries, active days and mean mood per owner and month."""
    entries = journal.entries_table(spark, root).where(F.col("date").isNotNull())
    d = _entry_details(entries, journal.moods_table(spark, root), mood_groups(spark))
    return (d.groupBy("owner_id", month_start(F.col("day")).alias("month"))
            .agg(F.count("*").alias("entries"), F.count_distinct("day").alias("active_days"),
                 F.avg("mood_value").alias("avg_mood"))
            .select("owner_id", "month", month_label(F.col("month")).alias("MonthYear"),
                    "entries", "active_days", "avg_mood"))


def mood_distribution(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    d = entry_details(spark, root, as_of, days)
    groups = (d.groupBy("owner_id", "mood_group", "mood_group_name")
              .agg(F.count("*").alias("entries")))
    total = F.sum("entries").over(Window.partitionBy("owner_id"))
    return groups.select("owner_id", "mood_group", "mood_group_name", "entries",
                         (F.col("entries") / total).alias("share"))


def rolling_mood_7d(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Mean mood over each entry day and the six days before it, entry-weighted."""
    daily = (entry_details(spark, root, as_of, days).groupBy("owner_id", "day")
             .agg(F.count("*").alias("_n"), F.sum("mood_value").alias("_s")))
    span = (Window.partitionBy("owner_id").orderBy(F.unix_date(F.col("day")))
            .rangeBetween(-6, 0))
    n = F.sum("_n").over(span)
    return daily.select("owner_id", "day", n.alias("rolling_entries"),
                        (F.sum("_s").over(span) / n).alias("rolling_avg"))


def mood_change_days(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    daily = daily_avgs(spark, root, as_of, days)
    order = Window.partitionBy("owner_id").orderBy("day")
    prev_day = F.lag("day").over(order)
    prev_avg = F.lag("avg_mood_value").over(order)
    return daily.select("owner_id", "day", "avg_mood_value", prev_day.alias("prev_day"),
                        F.datediff(F.col("day"), prev_day).cast("int").alias("gap_days"),
                        (F.col("avg_mood_value") - prev_avg).alias("change"))


def weekend_mood_gap(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Mean recent mood on Saturdays and Sundays against the other days."""
    d = entry_details(spark, root, as_of, days)
    weekend = F.dayofweek("day").isin(1, 7)
    agg = d.groupBy("owner_id").agg(
        F.count(F.when(weekend, 1)).alias("weekend_entries"),
        F.count(F.when(~weekend, 1)).alias("weekday_entries"),
        F.avg(F.when(weekend, F.col("mood_value"))).alias("weekend_avg"),
        F.avg(F.when(~weekend, F.col("mood_value"))).alias("weekday_avg"))
    return agg.withColumn("gap", F.col("weekend_avg") - F.col("weekday_avg"))


def entry_hour_profile(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Recent entries per hour of the day (UTC), and each hour's share."""
    e = recent_entries(spark, root, as_of, days)
    hours = (e.groupBy("owner_id", F.hour("datetime").cast("int").alias("hour"))
             .agg(F.count("*").alias("entries")))
    total = F.sum("entries").over(Window.partitionBy("owner_id"))
    return hours.select("owner_id", "hour", "entries", (F.col("entries") / total).alias("share"))
