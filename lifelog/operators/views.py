"""The reporting views over the cleaned journal and sleep tables.

Every function takes ``(spark, root, ...)`` where ``root`` holds the landed
tables, and returns a lazy DataFrame. ``as_of`` replaces the wall clock so
results are reproducible; "recent" means a date after ``as_of - days`` with
no upper bound.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.functions import month_label, month_start
from lifelog.functions.dates import EPOCH_MS_LIMIT
from lifelog.operators import journal
from lifelog.operators.calendar import CALENDAR_START, mood_groups
from lifelog.operators.sleep import sleep_window
from lifelog.sources.tables import Refreshed, latest_names, read_landed

AS_OF = date(2024, 7, 1)
DAYS = 90
# Tag ids of the sleep activities in the app's default tag set.
SLEEP_TAG_IDS = (75, 76, 77, 152)
SLEEP_TAG_SCORES = {"good sleep": 3, "medium sleep": 2, "bad sleep": 1}


def _date(value: str | date) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)


def _cutoff(as_of, days) -> date:
    return _date(as_of) - timedelta(days=int(days))


def recent_current_entries(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Raw current-snapshot entries (with tags) whose day is after as_of - days.

    The newest snapshot is chosen from all rows, but only rows whose raw epoch
    can fall in the window are read past the scan: the epoch bound reaches
    the Parquet reader as a pushed filter, and the exact day test follows.
    """
    raw = read_landed(spark, root, "journal_entries")
    first_ms = int((_cutoff(as_of, days) + timedelta(days=1) - date(1970, 1, 1)).total_seconds()) * 1000
    window_rows = raw.where((F.col("datetime") >= first_ms) & (F.col("datetime") <= EPOCH_MS_LIMIT))
    latest = latest_names(raw)
    current = (window_rows.join(latest, ["owner_id", "backup_name"], "left_semi")
               .dropDuplicates(["owner_id", "id"]))
    day = journal.epoch_ms_to_ts("datetime").cast("date")
    return current.where(day > F.lit(_cutoff(as_of, days)))


def recent_tagged_entries(spark: SparkSession, root: str | Refreshed, as_of=AS_OF, days=DAYS) -> DataFrame:
    """clean_entries rows in the reporting window, with the list of their ``tags``."""
    if isinstance(root, str):
        return journal.clean_entries(recent_current_entries(spark, root, as_of, days), "tags")
    return root.table("tagged_entries").where(F.col("date") > F.lit(_cutoff(as_of, days)))


def recent_entries(spark: SparkSession, root: str | Refreshed, as_of=AS_OF, days=DAYS) -> DataFrame:
    """clean_entries rows in the reporting window."""
    return recent_tagged_entries(spark, root, as_of, days).drop("tags")


def _entry_details(entries: DataFrame, moods: DataFrame, groups: DataFrame) -> DataFrame:
    m = moods.select("owner_id", F.col("id").alias("mood"), F.col("custom_name").alias("mood_name"),
                     F.col("mood_group_id").alias("mood_group"), "mood_value")
    g = F.broadcast(groups.select(F.col("id").alias("mood_group"),
                                  F.col("name").alias("mood_group_name")))
    return (entries.join(m, ["owner_id", "mood"]).join(g, "mood_group")
            .select("owner_id", F.col("date").alias("day"), F.col("datetime").alias("entry_datetime"),
                    F.col("id").alias("entry_id"), F.col("mood").alias("mood_id"), "mood_name",
                    "mood_group", "mood_value", "mood_group_name"))


def entry_details(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Recent entries with their mood, mood value and mood group (inner joins)."""
    return _entry_details(recent_entries(spark, root, as_of, days),
                          journal.moods_table(spark, root), mood_groups(spark))


def daily_avgs(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Mean mood value per owner and day over recent entries, to two decimals."""
    details = entry_details(spark, root, as_of, days)
    return daily_means(details)


def daily_means(details: DataFrame) -> DataFrame:
    """Mean per owner and day, rounded to two decimals with halves away from zero.

    Mood values are positive, so ``floor((200 s + n) / 2n) / 100`` is that
    rounding of ``s / n``, computed exactly on integers.
    """
    agg = details.groupBy("owner_id", "day").agg(F.sum("mood_value").alias("_s"),
                                                 F.count("mood_value").alias("_n"))
    hundredths = F.expr("(200 * _s + _n) div (2 * _n)")
    return agg.select("owner_id", "day", (hundredths / F.lit(100.0)).alias("avg_mood_value"))


def _tag_uses(spark, root, as_of, days) -> DataFrame:
    """Bridge rows of recent entries counted per owner and tag (map-side combined)."""
    bridge = journal.entry_tags(recent_tagged_entries(spark, root, as_of, days))
    return bridge.groupBy("owner_id", "tag").agg(F.count("*").alias("uses"))


def _named_uses(spark, root, as_of, days) -> DataFrame:
    uses = _tag_uses(spark, root, as_of, days)
    tags = journal.tags_table(spark, root).select(
        "owner_id", F.col("id").alias("tag"), F.col("name").alias("activity"), "id_tag_group")
    groups = journal.tag_groups_table(spark, root).select(
        "owner_id", F.col("id").alias("id_tag_group"), F.col("name").alias("group"))
    return (uses.join(tags, ["owner_id", "tag"], "left")
            .join(groups, ["owner_id", "id_tag_group"], "left"))


def activity_summary(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS, top: int = 10) -> DataFrame:
    """The ``top`` most used recent activities (by name) in each tag group, per owner.

    Uses are counted per tag before the dimension joins, so a heavy owner's
    rows shrink to one per tag before any join.
    """
    named = _named_uses(spark, root, as_of, days)
    counted = named.groupBy("owner_id", "group", "activity").agg(
        F.sum(F.when(F.col("activity").isNotNull(), F.col("uses")).otherwise(0))
        .cast("long").alias("count"))
    rank = F.row_number().over(Window.partitionBy("owner_id", "group")
                               .orderBy(F.desc("count"), F.asc_nulls_first("activity")))
    return (counted.withColumn("_rank", rank).where(F.col("_rank") <= top)
            .select("owner_id", "group", "activity", "count"))


def sleep_summary(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS,
                  group_name: str = "Sleep") -> DataFrame:
    """Recent uses of each tag in the group named exactly ``group_name``."""
    named = _named_uses(spark, root, as_of, days).where(F.col("group") == group_name)
    return (named.groupBy("owner_id", F.col("activity").alias("sleep_status"))
            .agg(F.sum("uses").cast("long").alias("count")))


def sleep_tag_value(name: Column) -> Column:
    value = F.lit(0)
    for label, score in SLEEP_TAG_SCORES.items():
        value = F.when(name == label, F.lit(score)).otherwise(value)
    return value.cast("int")


def sleep_trend(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS,
                tag_ids=SLEEP_TAG_IDS, group_name: str | None = None) -> DataFrame:
    """Per owner and recent day, the distinct sleep tags used and their score.

    Sleep tags are those with an id in ``tag_ids``; with ``group_name`` they
    are instead the tags of the group of that exact name, since tag ids
    differ between owners.
    """
    entries = recent_tagged_entries(spark, root, as_of, days)
    bridge = journal.entry_tags(entries, F.col("date").alias("day"))
    tags = journal.tags_table(spark, root)
    if group_name is None:
        bridge = bridge.where(F.col("tag").isin(*tag_ids))
        tags = tags.where(F.col("id").isin(*tag_ids))
    else:
        groups = (journal.tag_groups_table(spark, root).where(F.col("name") == group_name)
                  .select("owner_id", F.col("id").alias("id_tag_group")))
        tags = tags.join(groups, ["owner_id", "id_tag_group"], "left_semi")
    tags = tags.select("owner_id", F.col("id").alias("tag"), F.col("name").alias("sleep_status"))
    used = bridge.select("owner_id", "day", "tag").distinct().join(tags, ["owner_id", "tag"])
    return (used.select("owner_id", "day", "sleep_status").distinct()
            .withColumn("value", sleep_tag_value(F.col("sleep_status"))))


# ---- goals ---------------------------------------------------------------------------

def unique_goals(goals: DataFrame) -> DataFrame:
    """One goal per owner and goal_id: the row with the lowest id (an aggregate)."""
    cols = [c for c in goals.columns if c not in ("owner_id", "goal_id")]
    first = goals.groupBy("owner_id", "goal_id").agg(
        F.min_by(F.struct(*cols), F.col("id")).alias("_g"))
    return first.select("owner_id", "goal_id", "_g.*")


def goal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each goal with its tag, dates and all-time check-in count, first and last day."""
    goals = unique_goals(journal.goals_table(spark, root))
    tags = journal.tags_table(spark, root).select(
        "owner_id", F.col("id").alias("id_tag"), F.col("name").alias("tag_name"), "id_tag_group")
    groups = journal.tag_groups_table(spark, root).select(
        "owner_id", F.col("id").alias("id_tag_group"), F.col("name").alias("tag_group"))
    checkins = (journal.goal_entries_table(spark, root)
                .groupBy("owner_id", F.col("goalId").alias("goal_id"))
                .agg(F.count("*").alias("times_completed"), F.min("date").alias("first_checkin"),
                     F.max("date").alias("last_checkin")))
    return (goals.join(tags, ["owner_id", "id_tag"], "left")
            .join(groups, ["owner_id", "id_tag_group"], "left")
            .join(checkins, ["owner_id", "goal_id"], "left")
            .select("owner_id", "goal_id", F.col("name").alias("goal_name"),
                    F.col("note").alias("goal_note"), "tag_group", "tag_name",
                    F.col("created_at").alias("goal_start"), F.col("date_end").alias("goal_end"),
                    F.coalesce("times_completed", F.lit(0)).cast("long").alias("times_completed"),
                    "first_checkin", "last_checkin"))


def goal_days(goals: DataFrame, as_of: date, include_as_of: bool = True) -> DataFrame:
    """Every day of each goal's life, clipped to the calendar.

    Generated per goal with ``sequence`` (a narrow step) instead of a range
    join against the calendar. ``include_as_of=False`` leaves today out of
    open goals.
    """
    open_end = F.lit(as_of) if include_as_of else F.lit(as_of - timedelta(days=1))
    lo = F.greatest(F.col("date"), F.lit(CALENDAR_START))
    hi = F.least(F.coalesce(F.col("date_end"), open_end), F.lit(as_of))
    spans = (goals.where(F.col("date").isNotNull())
             .select("owner_id", "goal_id", "name", lo.alias("_lo"), hi.alias("_hi"))
             .where(F.col("_lo") <= F.col("_hi")))
    return spans.select("owner_id", "goal_id", "name",
                        F.explode(F.sequence("_lo", "_hi")).alias("calendar_day"))


def goal_calendar(spark: SparkSession, root: str, as_of=AS_OF, include_as_of: bool = True) -> DataFrame:
    """Every day of each goal's life, one row per check-in that day (1) or one 0."""
    as_of = _date(as_of)
    goals = unique_goals(journal.goals_table(spark, root))
    days = goal_days(goals, as_of, include_as_of)
    per_day = (journal.goal_entries_table(spark, root).where(F.col("date").isNotNull())
               .groupBy("owner_id", F.col("goalId").alias("goal_id"), F.col("date").alias("calendar_day"))
               .agg(F.count("*").alias("_n")))
    flags = F.when(F.col("_n").isNull(), F.array(F.lit(0))).otherwise(
        F.array_repeat(F.lit(1), F.col("_n").cast("int")))
    return (days.join(per_day, ["owner_id", "goal_id", "calendar_day"], "left")
            .select("owner_id", "goal_id", F.col("name").alias("goal_name"), "calendar_day",
                    F.explode(flags).alias("goal_completed")))


def goal_progress_by_month(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Check-ins per goal and calendar month, from 2018-01-01 to as_of."""
    as_of = _date(as_of)
    monthly = (journal.goal_entries_table(spark, root)
               .where(F.col("date").between(F.lit(CALENDAR_START), F.lit(as_of)))
               .groupBy("owner_id", F.col("goalId").alias("goal_id"),
                        month_start(F.col("date")).alias("_month"))
               .agg(F.count("*").alias("completions")))
    goals = unique_goals(journal.goals_table(spark, root)).select(
        "owner_id", "goal_id", F.col("name").alias("goal_name"))
    return monthly.join(goals, ["owner_id", "goal_id"]).select(
        "owner_id", "goal_id", "goal_name", month_label(F.col("_month")).alias("MonthYear"),
        "completions")


# ---- sleep ---------------------------------------------------------------------------

QUALITY_BANDS = [(2.0, 0, "Very Poor"), (4.0, 1, "Poor"), (6.0, 2, "Fair"), (8.0, 3, "Good")]
TOO_MUCH = (4, "Too Much")


def quality_score(hours: Column) -> Column:
    score = F.lit(TOO_MUCH[0])
    for limit, value, _ in reversed(QUALITY_BANDS):
        score = F.when(hours <= limit, F.lit(value)).otherwise(score)
    return score.cast("int")


def quality_label(hours: Column) -> Column:
    label = F.lit(TOO_MUCH[1])
    for limit, _, name in reversed(QUALITY_BANDS):
        label = F.when(hours <= limit, F.lit(name)).otherwise(label)
    return label


def main_sleep_per_day(sleep: DataFrame) -> DataFrame:
    """Each date's longest non-nap logs (ties all kept), scored by hours."""
    longest = F.max("duration_minutes").over(Window.partitionBy("owner_id", "date"))
    kept = (sleep.where(F.col("sleep_type") != "nap")
            .withColumn("_max", longest).where(F.col("duration_minutes") == F.col("_max")))
    return kept.select("owner_id", "date", "duration_hours",
                       quality_score(F.col("duration_hours")).alias("sleep_quality_score"),
                       quality_label(F.col("duration_hours")).alias("sleep_quality_label"))


def sleep_main_per_day(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    return main_sleep_per_day(sleep_window(spark, root, as_of, days))
