"""Sleep reports over the stored sleep table and its join with mood."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.functions import iso_week, iso_year, month_start
from lifelog.operators.mood import _islands
from lifelog.operators.sleep import clean_sleep, sleep_window
from lifelog.operators.views import (AS_OF, DAYS, _date, daily_avgs, entry_details,
                                     main_sleep_per_day, sleep_trend)
from lifelog.sources.sleep_downloads import sleep_occurrences
from lifelog.sources.tables import read_landed


def _main(spark, root, as_of, days) -> DataFrame:
    return main_sleep_per_day(sleep_window(spark, root, as_of, days))


def _main_by_date(spark, root, as_of, days) -> DataFrame:
    return (_main(spark, root, as_of, days).groupBy("owner_id", "date")
            .agg(F.max("duration_hours").alias("sleep_hours"),
                 F.max("sleep_quality_score").alias("sleep_quality_score")))


def sleep_mood_join(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Each night's main sleep beside the same (wake-up) day's average mood."""
    mood = daily_avgs(spark, root, as_of, days).withColumnRenamed("day", "date")
    return (_main_by_date(spark, root, as_of, days).join(mood, ["owner_id", "date"])
            .select("owner_id", "date", "sleep_hours", "sleep_quality_score", "avg_mood_value"))


def mood_sleep_correlation(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS,
                           min_days: int = 3) -> DataFrame:
    """Pearson correlation of main-sleep hours and that day's mood, per owner."""
    j = sleep_mood_join(spark, root, as_of, days)
    # Built from population moments: ``corr`` itself divides by a zero
    # variance under ANSI mode, while here that case is simply NULL.
    agg = j.groupBy("owner_id").agg(
        F.count("*").alias("days"), F.covar_pop("sleep_hours", "avg_mood_value").alias("_cov"),
        F.var_pop("sleep_hours").alias("_vx"), F.var_pop("avg_mood_value").alias("_vy"),
        F.avg("sleep_hours").alias("mean_hours"), F.avg("avg_mood_value").alias("mean_mood"))
    r = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
               F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return agg.where(F.col("days") >= min_days).select("owner_id", "days", r.alias("r"),
                                                       "mean_hours", "mean_mood")


def sleep_weekly_summary(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    full = sleep_window(spark, root, as_of, days).where(F.col("sleep_type") == "full")
    return (full.groupBy("owner_id", iso_year(F.col("date")).alias("iso_year"),
                         iso_week(F.col("date")).alias("iso_week"))
            .agg(F.count_distinct("date").alias("nights"), F.count("*").alias("logs"),
                 F.avg(F.col("duration_minutes") / 60.0).alias("avg_hours"),
                 F.avg("efficiency").alias("avg_efficiency")))


def sleep_stage_shares(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    stages = sleep_window(spark, root, as_of, days).where(F.col("sleep_log_type") == "stages")
    sums = {name: F.coalesce(F.sum(f"{col}_minutes"), F.lit(0)).cast("long").alias(name)
            for name, col in [("deep", "deep_sleep"), ("light", "light_sleep"),
                              ("rem", "rem_sleep"), ("wake", "wake")]}
    agg = stages.groupBy("owner_id", month_start(F.col("date")).alias("month")).agg(*sums.values())
    total = F.col("deep") + F.col("light") + F.col("rem") + F.col("wake")
    agg = agg.withColumn("total", total)
    shares = [F.when(F.col("total") != 0, F.col(s) / F.col("total")).alias(f"{s}_share")
              for s in ("deep", "light", "rem", "wake")]
    return agg.select("owner_id", "month", "deep", "light", "rem", "wake", "total", *shares)


def nap_frequency(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    naps = sleep_window(spark, root, as_of, days).where(F.col("sleep_type") == "nap")
    return (naps.groupBy("owner_id", iso_year(F.col("date")).alias("iso_year"),
                         iso_week(F.col("date")).alias("iso_week"))
            .agg(F.count("*").alias("naps"), F.sum("duration_minutes").alias("nap_minutes")))


def sleep_regularity(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Mean and spread of full-sleep start times, in minutes since the preceding noon."""
    full = sleep_window(spark, root, as_of, days).where(F.col("sleep_type") == "full")
    bed = F.pmod(F.hour("start_time") * 60 + F.minute("start_time") + 720, F.lit(1440))
    return (full.select("owner_id", bed.alias("_bed")).groupBy("owner_id")
            .agg(F.count("*").alias("nights"), F.avg("_bed").alias("mean_bed"),
                 F.stddev_pop("_bed").alias("sd_bed")))


def sleep_efficiency_trend(spark: SparkSession, root: str) -> DataFrame:
    main = clean_sleep(spark, root).where(F.col("main_sleep"))
    return (main.groupBy("owner_id", month_start(F.col("date")).alias("month"))
            .agg(F.count("*").alias("logs"), F.avg("efficiency").alias("avg_efficiency"),
                 F.avg("minutes_asleep").alias("avg_minutes_asleep")))


def sleep_quality_distribution(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    m = _main(spark, root, as_of, days)
    return (m.groupBy("owner_id", "sleep_quality_label")
            .agg(F.max("sleep_quality_score").alias("score"),
                 F.count_distinct("date").alias("nights")))


def approx_sleep_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of full-sleep minutes per owner.

    ``percentile_approx`` keeps a bounded summary per owner and merges them,
    so a heavy owner never needs its values sorted in one place.
    """
    full = clean_sleep(spark, root).where(F.col("sleep_type") == "full")
    q = F.percentile_approx("duration_minutes", [0.1, 0.5, 0.9], accuracy)
    agg = full.groupBy("owner_id").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select("owner_id", "n", *[F.col("_q")[i].cast("long").alias(name)
                                         for i, name in enumerate(["p10", "p50", "p90"])])


def mood_by_sleep_quality(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Mean mood of entries on the wake-up day of each sleep quality band."""
    bands = (_main(spark, root, as_of, days)
             .select("owner_id", "date", "sleep_quality_label").distinct())
    d = entry_details(spark, root, as_of, days).select(
        "owner_id", F.col("day").alias("date"), "mood_value")
    return (bands.join(d, ["owner_id", "date"]).groupBy("owner_id", "sleep_quality_label")
            .agg(F.count_distinct("date").alias("days"), F.count("*").alias("entries"),
                 F.avg("mood_value").alias("avg_mood")))


def sleep_tag_agreement(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """The sleep an owner logged in the journal against the tracker's score that day."""
    journal_side = (sleep_trend(spark, root, as_of, days).groupBy("owner_id", "day")
                    .agg(F.max("value").alias("journal_value")))
    tracker = (_main(spark, root, as_of, days).groupBy("owner_id", F.col("date").alias("day"))
               .agg(F.max("sleep_quality_score").alias("tracker_score"),
                    F.max("duration_hours").alias("tracker_hours")))
    return journal_side.join(tracker, ["owner_id", "day"]).select(
        "owner_id", "day", "journal_value", "tracker_score", "tracker_hours")


def sleep_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Logs that overlapping downloads reported with different values."""
    occ = (sleep_occurrences(spark, root).where(F.col("reason").isNull())
           .dropDuplicates(["owner_id", "response_name", "fetched_at", "log"]))
    order = F.struct("fetched_at", "response_name")
    agg = occ.groupBy("owner_id", "start_time").agg(
        F.count_distinct("response_name", "fetched_at").alias("responses"),
        F.count_distinct("log").alias("versions"),
        F.max_by("response_name", order).alias("kept_response"))
    return agg.where((F.col("responses") >= 2) & (F.col("versions") >= 2))


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def missing_nights(responses: DataFrame, sleep: DataFrame, as_of: date, reach: int = 90) -> DataFrame:
    """Runs of days without a full sleep, by cause, from an owner's first covered day to ``as_of``.

    A response covers its fetch day and the ``reach`` days before it. Missing days
    that some response covers had no log; the others were never downloaded. Every step has at
    most one row per owner and day, however many responses overlap.
    """
    fetched = responses.select("owner_id", utc_day(F.col("fetched_at")).alias("last")).distinct()
    covered = fetched.select("owner_id", F.explode(F.sequence(F.date_sub("last", reach), "last")).alias("day")).distinct()
    first = fetched.groupBy("owner_id").agg(F.date_sub(F.min("last"), reach).alias("first")).where(F.col("first") <= F.lit(as_of))
    days = first.select("owner_id", F.explode(F.sequence("first", F.lit(as_of))).alias("day"))
    slept = sleep.where(F.col("sleep_type") == "full").select("owner_id", F.col("date").alias("day"))
    missing = days.join(slept, ["owner_id", "day"], "left_anti").join(covered.withColumn("cause", F.lit("no_log")), ["owner_id", "day"], "left")
    runs = _islands(missing.fillna("not_downloaded", "cause"), ["owner_id", "cause"], "day")
    start = F.date_sub("run_end", (F.col("run_length") - 1).cast("int"))
    return runs.select("owner_id", start.alias("from_day"), F.col("run_end").alias("to_day"), F.col("run_length").alias("nights"), "cause")


def sleep_gaps(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Which nights are missing, and whether the tracker had none or nobody downloaded them."""
    return missing_nights(read_landed(spark, root, "sleep_responses"), clean_sleep(spark, root), _date(as_of))
