"""Small generated dimensions: the day calendar and the five mood groups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.functions import day_name, iso_week, month_label, month_name, sunday_weekday
from lifelog.operators import journal

CALENDAR_START = date(2018, 1, 1)

# The app's five fixed mood groups: id, name, value.
MOOD_GROUPS = [
    (1, "The Best Days", 5),
    (2, "The Good Days", 4),
    (3, "The Meh Days", 3),
    (4, "The Bad Days", 2),
    (5, "The Worst Days", 1),
]


def mood_groups(spark: SparkSession) -> DataFrame:
    """The five mood groups; a fixed five-row relation, safe to broadcast."""
    return spark.createDataFrame(MOOD_GROUPS, "id long, name string, value long")


def calendar(spark: SparkSession, as_of: date, start: date = CALENDAR_START,
             weekend_days: tuple[int, ...] = (0, 6)) -> DataFrame:
    """One row per day from ``start`` to ``as_of``, both inclusive.

    ``weekend_days`` counts Sunday 0 .. Saturday 6. The table holds a few
    thousand rows whatever the data size, so joins may broadcast it.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("Date"))
    d = F.col("Date")
    weekday = sunday_weekday(d)
    quarter = F.quarter(d)
    return days.select(
        F.to_timestamp_ntz(d.cast("string")).alias("TimeStamp"), d,
        weekday.alias("Day"), day_name(d).alias("DayName"),
        iso_week(d).cast("long").alias("Week"), F.month(d).cast("long").alias("Month"),
        month_name(d).alias("MonthName"), quarter.cast("long").alias("Quarter"),
        F.year(d).cast("long").alias("Year"), month_label(d).alias("MonthYear"),
        F.format_string("Q%d-%d", quarter, F.year(d)).alias("QuarterYear"),
        weekday.isin(*weekend_days).alias("IsWeekend"),
        (~weekday.isin(*weekend_days)).alias("IsWeekday"))


def owner_days(entries: DataFrame, as_of: date) -> DataFrame:
    """Each owner's days from their first entry to ``as_of``: entries, and the length of every gap.

    A gap's length follows from the entry days on either side of it, before
    any empty day is generated: the window holds one row per day with entries,
    and each of those rows then expands into its own day and the gap after it.
    """
    used = entries.where(F.col("date").between(F.lit(CALENDAR_START), F.lit(as_of)))
    counted = used.groupBy("owner_id", F.col("date").alias("first")).agg(F.count("*").alias("n"))
    following = F.lead("first").over(Window.partitionBy("owner_id").orderBy("first"))
    stop = F.coalesce(following, F.date_add(F.lit(as_of), 1))
    spans = counted.select("owner_id", "first", "n", F.date_sub(stop, 1).alias("last"))
    days = spans.select("*", F.explode(F.sequence("first", "last")).alias("day"))
    written = F.col("day") == F.col("first")
    return days.select("owner_id", "day", F.when(written, F.col("n")).otherwise(0).alias("entries"),
                       F.when(written, 0).otherwise(F.datediff("last", "first")).cast("long").alias("gap_days"))


def calendar_report(spark: SparkSession, root: str, as_of="2024-07-01") -> DataFrame:
    """Every day since an owner's first entry, with its entries and the length of its gap."""
    as_of = as_of if isinstance(as_of, date) else date.fromisoformat(as_of)
    return owner_days(journal.entries_table(spark, root), as_of)
