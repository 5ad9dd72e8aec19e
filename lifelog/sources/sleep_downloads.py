"""Saved sleep-tracker downloads: log occurrences, rejects and the kept logs.

A download (response) lists the logs of the 90 days up to its fetch day, so
downloads of one owner overlap and a log recurs. The newest download wins.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.functions import parse_local_date, parse_local_ts
from lifelog.sources.tables import read_landed

REJECT_REASONS = ("bad_start", "bad_end", "bad_date")
CLASSIC_LEVELS = ("asleep", "awake", "restless")


def level_count(data: Column, level: str) -> Column:
    """Segments of ``data`` whose level is exactly ``level``; 0 when there are none."""
    return F.coalesce(F.size(F.filter(data, lambda seg: seg["level"] == level)), F.lit(0)).cast("long")


def occurrences(responses: DataFrame) -> DataFrame:
    """One row per log element of every response, with parsed times.

    Columns: owner_id, response_name, fetched_at, log (the raw struct),
    start_time, end_time, date, reason (NULL when the log reads cleanly) and
    classic_counts: for 'classic' logs, the asleep, awake and restless
    segments counted from ``levels.data`` (the summary's counts are unreliable).
    """
    logs = responses.select("owner_id", "response_name", "fetched_at",
                            F.explode("sleep").alias("log"))
    start = parse_local_ts(F.col("log.startTime"))
    end = parse_local_ts(F.col("log.endTime"))
    day = parse_local_date(F.col("log.dateOfSleep"))
    reason = (F.when(start.isNull(), F.lit(REJECT_REASONS[0]))
              .when(end.isNull(), F.lit(REJECT_REASONS[1]))
              .when(day.isNull(), F.lit(REJECT_REASONS[2])))
    data = F.col("log.levels.data")
    counts = F.when(F.col("log.type") == "classic",
                    F.struct(*[level_count(data, lvl).alias(lvl) for lvl in CLASSIC_LEVELS]))
    return logs.select("owner_id", "response_name", "fetched_at", "log",
                       start.alias("start_time"), end.alias("end_time"), day.alias("date"),
                       reason.alias("reason"), counts.alias("classic_counts"))


def rejects(occ: DataFrame) -> DataFrame:
    """Occurrences whose times or date cannot be read; a repeated response once."""
    bad = occ.where(F.col("reason").isNotNull())
    return (bad.dropDuplicates(["owner_id", "response_name", "fetched_at", "log"])
            .select("owner_id", "response_name", F.col("log.logId").alias("log_id"), "reason"))


def newest_logs(occ: DataFrame) -> DataFrame:
    """The kept version of every distinct log: one row per owner and start time.

    The winner is the occurrence from the latest ``fetched_at``, ties to the
    greater response name. A ``max_by`` aggregate on (owner, start time) is
    combined map-side, so repeats of a log shrink before the shuffle and a
    heavy owner's logs still spread over all reducers. The segment list, the
    bulk of a log, is dropped first: only its classic counts are reported.
    """
    good = occ.where(F.col("reason").isNull())
    return keep_newest(good.select("owner_id", "start_time", slim_log().alias("log"),
                                   "classic_counts", "end_time", "date", "response_name",
                                   "fetched_at"))


def slim_log() -> Column:
    """The log struct without ``levels.data``."""
    return F.col("log").withField("levels", F.col("log.levels").dropFields("data"))


def keep_newest(versions: DataFrame) -> DataFrame:
    """One row per owner and start time: the version with the latest (fetched_at, response_name)."""
    order = F.struct("fetched_at", "response_name")
    win = versions.groupBy("owner_id", "start_time").agg(
        F.max_by(F.struct("log", "classic_counts", "end_time", "date", "response_name",
                          "fetched_at"), order).alias("_w"))
    return win.select("owner_id", "start_time", "_w.*")


def sleep_occurrences(spark: SparkSession, root: str) -> DataFrame:
    return occurrences(read_landed(spark, root, "sleep_responses"))


def sleep_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Log occurrences whose start, end or sleep date cannot be read, with why."""
    return rejects(sleep_occurrences(spark, root))


def in_window(day: Column, as_of, days) -> Column:
    as_of = as_of if isinstance(as_of, date) else date.fromisoformat(as_of)
    return day.between(F.lit(as_of - timedelta(days=int(days))), F.lit(as_of))


def read_sleep_logs(spark: SparkSession, root: str, as_of="2024-07-01", days: int = 90) -> DataFrame:
    """Distinct logs whose sleep date lies in [as_of - days, as_of], newest download winning."""
    kept = newest_logs(sleep_occurrences(spark, root)).where(in_window(F.col("date"), as_of, days))
    return kept.select("owner_id", "start_time", F.col("log.logId").alias("log_id"),
                       "response_name", "fetched_at", "date")
