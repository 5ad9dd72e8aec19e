"""Publish the cleaned tables and the reports as SQL views.

After :func:`register_views`, users query them by name, with named parameters if
they like: ``spark.sql("SELECT * FROM daily_avgs WHERE owner_id = :o", args={"o": 9000001})``.
Views are lazy: each question plans its own reads. Reports come in the order in which
people read them; Spark drops that sort wherever a question groups or joins the view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.functions.dates import MONTH_NAMES
from lifelog.operators import calendar as cal
from lifelog.operators import journal, views
from lifelog.operators.sleep import clean_sleep, sleep_window
from lifelog.session import materialise, stored
from lifelog.sources.tables import Refreshed, snapshot


#: Views for use in questions; they are not reports.
HELPERS = ("sleep_logs", "calendar", "mood_groups")


def _month(label: Column) -> Column:
    """The month that a label such as 'January-2024' names, as a number that sorts."""
    name, year = (F.split_part(label, F.lit("-"), F.lit(i)) for i in (1, 2))
    return year.cast("int") * 12 + F.array_position(F.array(*map(F.lit, MONTH_NAMES)), name)


def in_reading_order(name: str, report: DataFrame) -> DataFrame:
    """A report sorted as readers expect it, by ranges, so that its files follow on one another.

    The last columns settle ties. Cleaned tables have no such order and stay as they are.
    """
    order = {
        "entry_details": ["day", "entry_datetime", "entry_id"],
        "daily_avgs": [F.desc("day")],
        "activity_summary": ["group", F.desc("count"), "activity"],
        "goal_summary": [F.desc("times_completed"), "goal_start", "goal_id"],
        "goal_calendar": ["goal_id", "calendar_day"],
        "goal_progress_by_month": ["goal_id", _month(F.col("MonthYear"))],
    }
    return report.orderBy("owner_id", *order[name]) if name in order else report


def published(spark: SparkSession, root: str | Refreshed, as_of=views.AS_OF, days=views.DAYS) -> dict[str, DataFrame]:
    """The cleaned tables and reports by name, over landed tables or refreshed ones."""
    return {
        "clean_entries": journal.entries_table(spark, root),
        "clean_moods": journal.moods_table(spark, root),
        "clean_tags": journal.tags_table(spark, root),
        "clean_tag_groups": journal.tag_groups_table(spark, root),
        "clean_goals": journal.goals_table(spark, root),
        "clean_goal_entries": journal.goal_entries_table(spark, root),
        "clean_prefs": journal.prefs_table(spark, root),
        "clean_sleep": clean_sleep(spark, root),
        "entry_tags": journal.entry_tags_table(spark, root),
        "entry_details": views.entry_details(spark, root, as_of, days),
        "daily_avgs": views.daily_avgs(spark, root, as_of, days),
        "activity_summary": views.activity_summary(spark, root, as_of, days),
        "sleep_summary": views.sleep_summary(spark, root, as_of, days),
        "sleep_trend": views.sleep_trend(spark, root, as_of, days),
        "goal_summary": views.goal_summary(spark, root),
        "goal_calendar": views.goal_calendar(spark, root, as_of),
        "goal_progress_by_month": views.goal_progress_by_month(spark, root, as_of),
        "sleep_main_per_day": views.sleep_main_per_day(spark, root, as_of, days),
    }


def register_views(spark: SparkSession, root: str | Refreshed, as_of=views.AS_OF, days=views.DAYS) -> list[str]:
    """Create or replace every view over ``root``, and those in ``HELPERS``; returns their names."""
    helpers = sleep_window(spark, root, as_of, days), cal.calendar(spark, views._date(as_of)), cal.mood_groups(spark)
    tables = published(spark, root, as_of, days) | dict(zip(HELPERS, helpers))
    for name, table in tables.items():
        in_reading_order(name, table).createOrReplaceTempView(name)
    return list(tables)


class KeptTables:
    """The cleaned tables of a folder, each worked out once for all views over them."""

    def __init__(self, spark: SparkSession, root: str):
        self.entries = stored(journal.clean_entries(snapshot(spark, root, "journal_entries"), "tags"))
        tables = {"clean_moods": journal.moods_table, "clean_tags": journal.tags_table, "clean_tag_groups": journal.tag_groups_table,
                  "clean_goals": journal.goals_table, "clean_goal_entries": journal.goal_entries_table,
                  "clean_prefs": journal.prefs_table, "clean_sleep": clean_sleep}
        self.others = {name: stored(compute(spark, root)) for name, compute in tables.items()}

    def table(self, name: str) -> DataFrame:
        if name == "entry_tags":
            return journal.entry_tags(self.entries)
        return {"tagged_entries": self.entries, "clean_entries": self.entries.drop("tags"), **self.others}[name]


def publish_views(spark: SparkSession, root: str, as_of=views.AS_OF, days=views.DAYS) -> DataFrame:
    """Publish the views over the tables as they are now, and list how many rows each holds for each owner.

    Views are counted one after another: a single plan over all of them would weigh on the driver.
    """
    counts = [materialise(spark.table(name).groupBy("owner_id").agg(F.count("*").alias("row_count"))
                          .select(F.lit(name).alias("view_name"), "owner_id", "row_count"))
              for name in register_views(spark, KeptTables(spark, root), as_of, days) if name not in HELPERS]
    return reduce(DataFrame.unionByName, counts)
