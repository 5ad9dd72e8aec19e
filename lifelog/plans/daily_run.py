"""The whole daily run: load what is new, clean it, store it, publish the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.operators.calendar import mood_groups
from lifelog.operators.views import AS_OF, DAYS, _date, _entry_details
from lifelog.plans.journal_load import StoredJournal, chosen_files, refresh_journal
from lifelog.plans.publish import register_views
from lifelog.plans.sleep_load import refresh_sleep
from lifelog.plans.stores import store_root
from lifelog.sources.tables import Refreshed, read_landed
from lifelog.sources.versions import Store

SLEEP_TABLES = ("clean_sleep", "sleep_rejects")


class StoredDays:
    """Stored journals and sleep as one source of cleaned tables."""

    def __init__(self, journal: StoredJournal, sleep: Store):
        self.journal, self.sleep = journal, sleep

    def table(self, name: str) -> DataFrame:
        return (self.sleep.read if name in SLEEP_TABLES else self.journal.table)(name)


def mean_of_hundredths(total: str, count: str) -> str:
    """SQL for a mean of whole numbers to two decimals, halves up, as ``daily_avgs`` has it."""
    return f"(200 * {total} + {count}) div (2 * {count}) / 100D"


def day_summary(spark: SparkSession, tables: Refreshed) -> DataFrame:
    """What each owner's days hold: entries, mood, activities, goals and sleep.

    Each source is counted per owner and day by itself. The counts are then added up in one
    more grouping, instead of joining the sources on the day.
    """
    entries = tables.table("tagged_entries").where(F.col("date").isNotNull())
    rated = _entry_details(entries, tables.table("clean_moods"), mood_groups(spark))
    tags = tables.table("clean_tags").select("owner_id", F.col("id").alias("tag")).distinct()
    used = entries.select("owner_id", F.col("date").alias("day"), F.explode("tags").alias("tag")).distinct().join(tags, ["owner_id", "tag"])
    goals = tables.table("clean_goals").select("owner_id", F.col("goal_id").alias("goalId")).distinct()
    checked = tables.table("clean_goal_entries").where(F.col("date").isNotNull()).select("owner_id", F.col("date").alias("day"), "goalId").distinct()
    nights = tables.table("clean_sleep").where(F.col("sleep_type") == "full")
    parts = [
        entries.groupBy("owner_id", F.col("date").alias("day")).agg(F.count("*").alias("entries")),
        rated.groupBy("owner_id", "day").agg(F.sum("mood_value").alias("moods"), F.count("mood_value").alias("rated")),
        used.groupBy("owner_id", "day").agg(F.count("*").alias("activities")),
        checked.join(goals, ["owner_id", "goalId"]).groupBy("owner_id", "day").agg(F.count("*").alias("goals_done")),
        nights.groupBy("owner_id", F.col("date").alias("day")).agg(F.max("duration_hours").alias("sleep_hours")),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return days.groupBy("owner_id", "day").agg(*map(total, ("entries", "activities", "goals_done")), F.sum("moods").alias("moods"),
                                               F.sum("rated").alias("rated"), F.max("sleep_hours").alias("sleep_hours"))


def refresh_all(spark: SparkSession, root: str, target: str, as_of=AS_OF, days: int = DAYS) -> StoredDays:
    """Load new backups and downloads from ``root`` into the tables at ``target`` and publish the views over them.

    Each step is safe to rerun, and a step that stops leaves the tables of the last run.
    """
    journal = refresh_journal(spark, f"{target}/journal", chosen_files(spark, root, _date(as_of)), root)
    sleep = refresh_sleep(spark, f"{target}/sleep", read_landed(spark, root, "sleep_responses"))
    stored = StoredDays(journal, sleep)
    register_views(spark, stored, as_of, days)
    return stored


def daily_refresh(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Run the day's load and return every owner's days as they now stand."""
    stored = refresh_all(spark, root, store_root(spark, root, "daily"), as_of, days)
    names = stored.journal.ledger().select("owner_id", "backup_name")
    return day_summary(spark, stored).join(names, "owner_id", "left").select(
        "owner_id", "day", "backup_name", "entries", F.expr(mean_of_hundredths("moods", "rated")).alias("avg_mood_value"),
        "activities", "goals_done", "sleep_hours")
