"""Flattening and classification of sleep logs into the thirty report columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.functions import clock_text, minute_label, one_decimal_hours, round_half_even_div
from lifelog.sources.sleep_downloads import (CLASSIC_LEVELS, in_window, newest_logs,
                                             sleep_occurrences)
from lifelog.sources.tables import stored_as

SUMMARY_STAGES = [("deep", "deep_sleep"), ("light", "light_sleep"), ("rem", "rem_sleep"),
                  ("wake", "wake")]

SLEEP_COLUMNS = [
    "owner_id", "date", "duration_milliseconds", "duration_seconds", "duration_minutes",
    "duration_hours", "duration_hhmmss", "sleep_type", "start_time", "start_time_ymdhm",
    "end_time", "end_time_ymdhm", "efficiency", "minutes_asleep", "minutes_awake", "main_sleep",
    "deep_sleep_count", "deep_sleep_minutes", "light_sleep_count", "light_sleep_minutes",
    "rem_sleep_count", "rem_sleep_minutes", "wake_count", "wake_minutes", "asleep_count",
    "asleep_minutes", "awake_count", "awake_minutes", "restless_count", "restless_minutes",
    "sleep_log_type",
]


def classify(ms: Column, start: Column, end: Column) -> Column:
    """'nap' or 'full'; the first matching rule wins.

    ``h`` is the length in whole hours, halves to even. (1) start hour 8-18
    and h <= 3: nap; (2) same day, start hour 7-18 and h <= 6: nap; (3) same
    day and h > 3: full; (4) crosses midnight: full; (5) otherwise nap.
    """
    h = round_half_even_div(ms, 3_600_000)
    s = F.hour(start)
    same_day = start.cast("date") == end.cast("date")
    return (F.when(s.between(8, 18) & (h <= 3), F.lit("nap"))
            .when(same_day & s.between(7, 18) & (h <= 6), F.lit("nap"))
            .when(same_day & (h > 3), F.lit("full"))
            .when(~same_day, F.lit("full"))
            .otherwise(F.lit("nap")))


def flatten(logs: DataFrame) -> DataFrame:
    """Kept logs (see :func:`newest_logs`) -> the thirty typed columns."""
    log = F.col("log")
    ms = F.coalesce(log["duration"], F.lit(0)).cast("long")
    summary = log["levels"]["summary"]
    stage_cols = []
    for stage, prefix in SUMMARY_STAGES:
        stage_cols += [summary[stage]["count"].alias(f"{prefix}_count"),
                       summary[stage]["minutes"].alias(f"{prefix}_minutes")]
    counts = {lvl: F.col("classic_counts")[lvl] for lvl in CLASSIC_LEVELS}
    out = logs.select(
        "owner_id", "date",
        ms.alias("duration_milliseconds"),
        round_half_even_div(ms, 1000).alias("duration_seconds"),
        round_half_even_div(ms, 60_000).alias("duration_minutes"),
        one_decimal_hours(ms).alias("duration_hours"),
        clock_text(ms).alias("duration_hhmmss"),
        classify(ms, F.col("start_time"), F.col("end_time")).alias("sleep_type"),
        "start_time", minute_label(F.col("start_time")).alias("start_time_ymdhm"),
        "end_time", minute_label(F.col("end_time")).alias("end_time_ymdhm"),
        log["efficiency"].alias("efficiency"), log["minutesAsleep"].alias("minutes_asleep"),
        log["minutesAwake"].alias("minutes_awake"), log["isMainSleep"].alias("main_sleep"),
        *stage_cols,
        counts["asleep"].alias("asleep_count"), summary["asleep"]["minutes"].alias("asleep_minutes"),
        counts["awake"].alias("awake_count"), summary["awake"]["minutes"].alias("awake_minutes"),
        counts["restless"].alias("restless_count"),
        summary["restless"]["minutes"].alias("restless_minutes"),
        F.coalesce(log["type"], F.lit("unknown")).alias("sleep_log_type"))
    return out.select(*SLEEP_COLUMNS)


@stored_as("clean_sleep")
def clean_sleep(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct log (newest download winning, rejects dropped), flattened."""
    return flatten(newest_logs(sleep_occurrences(spark, root)))


def sleep_window(spark: SparkSession, root: str, as_of="2024-07-01", days: int = 90) -> DataFrame:
    """clean_sleep rows whose date lies in [as_of - days, as_of]: the stored sleep table."""
    return clean_sleep(spark, root).where(in_window(F.col("date"), as_of, days))


def sleep_durations(spark: SparkSession, root: str) -> DataFrame:
    return clean_sleep(spark, root).select(
        "owner_id", "start_time", "duration_milliseconds", "duration_seconds",
        "duration_minutes", "duration_hours", "duration_hhmmss")


def sleep_times(spark: SparkSession, root: str) -> DataFrame:
    return clean_sleep(spark, root).select(
        "owner_id", "start_time", "end_time", "date", "start_time_ymdhm", "end_time_ymdhm")


def classify_sleep(spark: SparkSession, root: str) -> DataFrame:
    return clean_sleep(spark, root).select("owner_id", "start_time", "sleep_type")


def sleep_stages(spark: SparkSession, root: str) -> DataFrame:
    return clean_sleep(spark, root).select(
        "owner_id", "start_time", "deep_sleep_count", "deep_sleep_minutes", "light_sleep_count",
        "light_sleep_minutes", "rem_sleep_count", "rem_sleep_minutes", "wake_count",
        "wake_minutes", "asleep_minutes", "awake_minutes", "restless_minutes")


def classic_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return clean_sleep(spark, root).select(
        "owner_id", "start_time", "asleep_count", "awake_count", "restless_count")
