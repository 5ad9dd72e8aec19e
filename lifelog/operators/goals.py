"""Goal reports: streaks, completion rates, orphan check-ins and tag use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.operators import journal
from lifelog.operators.mood import _islands
from lifelog.operators.calendar import CALENDAR_START
from lifelog.operators.views import AS_OF, _date, unique_goals


def _spans(spark, root, as_of) -> DataFrame:
    """Each goal's clipped life (as goal_calendar lists it) as a range: _lo, _hi, days."""
    as_of = _date(as_of)
    goals = unique_goals(journal.goals_table(spark, root))
    lo = F.greatest(F.col("date"), F.lit(CALENDAR_START))
    hi = F.least(F.coalesce(F.col("date_end"), F.lit(as_of)), F.lit(as_of))
    return (goals.where(F.col("date").isNotNull())
            .select("owner_id", "goal_id", F.col("name").alias("goal_name"),
                    lo.alias("_lo"), hi.alias("_hi"))
            .where(F.col("_lo") <= F.col("_hi"))
            .withColumn("days", (F.datediff("_hi", "_lo") + 1).cast("long")))


def _done_days(spark, root, spans: DataFrame) -> DataFrame:
    """Distinct check-in days of each goal that fall inside its span."""
    checkins = (journal.goal_entries_table(spark, root).where(F.col("date").isNotNull())
                .select("owner_id", F.col("goalId").alias("goal_id"),
                        F.col("date").alias("calendar_day")).distinct())
    return (spans.select("owner_id", "goal_id", "_lo", "_hi").join(checkins, ["owner_id", "goal_id"])
            .where(F.col("calendar_day").between(F.col("_lo"), F.col("_hi")))
            .select("owner_id", "goal_id", "calendar_day"))


def goal_streaks(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Longest run of completed days per goal, and the run ending on its last day.

    Worked out from the distinct check-in days inside each goal's span, so the
    goal's every day is never generated: ``days`` is date arithmetic.
    """
    keys = ["owner_id", "goal_id"]
    spans = _spans(spark, root, as_of)
    runs = _islands(_done_days(spark, root, spans), keys, "calendar_day")
    best = (runs.join(spans.select(*keys, "_hi"), keys).groupBy(*keys).agg(
        F.max("run_length").alias("_longest"),
        F.max(F.when(F.col("run_end") == F.col("_hi"), F.col("run_length"))).alias("_current")))
    return spans.join(best, keys, "left").select(
        *keys, "days", F.coalesce("_longest", F.lit(0)).cast("long").alias("longest_streak"),
        F.coalesce("_current", F.lit(0)).cast("long").alias("current_streak"))


def goal_completion_rate(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Share of each goal's days with at least one check-in."""
    spans = _spans(spark, root, as_of)
    done = (_done_days(spark, root, spans).groupBy("owner_id", "goal_id")
            .agg(F.count("*").alias("done_days")))
    return (spans.join(done, ["owner_id", "goal_id"], "left")
            .select("owner_id", "goal_id", "goal_name", "days",
                    F.coalesce("done_days", F.lit(0)).cast("long").alias("done_days"))
            .withColumn("rate", F.col("done_days") / F.col("days")))


def goal_checkin_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins whose goalId names none of the owner's goals."""
    goals = journal.goals_table(spark, root).select("owner_id", F.col("goal_id").alias("goalId"))
    return (journal.goal_entries_table(spark, root)
            .join(goals, ["owner_id", "goalId"], "left_anti")
            .select("owner_id", "id", "goalId", "date"))


def goal_tag_usage(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Uses of a goal's activity during the goal, beside its check-in days.

    Tag uses are first counted per owner, tag and day, so the range test after
    the (owner, tag) join runs over at most one row per day.
    """
    as_of = _date(as_of)
    tag_ids = journal.tags_table(spark, root).select("owner_id", F.col("id").alias("id_tag"))
    goals = (unique_goals(journal.goals_table(spark, root)).where(F.col("date").isNotNull())
             .join(tag_ids, ["owner_id", "id_tag"], "left_semi")
             .select("owner_id", "goal_id", "id_tag", F.col("date").alias("_lo"),
                     F.coalesce(F.col("date_end"), F.lit(as_of)).alias("_hi")))
    current = journal.snapshot(spark, root, "journal_entries")
    daily_uses = (journal.entry_tags(current, journal.entry_day().alias("date"))
                  .where(F.col("date").isNotNull())
                  .groupBy("owner_id", F.col("tag").alias("id_tag"), "date")
                  .agg(F.count("*").alias("_uses")))
    in_span = F.col("date").between(F.col("_lo"), F.col("_hi"))
    uses = (goals.join(daily_uses, ["owner_id", "id_tag"]).where(in_span)
            .groupBy("owner_id", "goal_id")
            .agg(F.sum("_uses").alias("tag_uses"), F.count_distinct("date").alias("tag_days")))
    checkin_days = (journal.goal_entries_table(spark, root).where(F.col("date").isNotNull())
                    .select("owner_id", F.col("goalId").alias("goal_id"), "date").distinct())
    checks = (goals.join(checkin_days, ["owner_id", "goal_id"]).where(in_span)
              .groupBy("owner_id", "goal_id").agg(F.count("*").alias("checkin_days")))
    return (goals.join(uses, ["owner_id", "goal_id"], "left")
            .join(checks, ["owner_id", "goal_id"], "left")
            .select("owner_id", "goal_id", "id_tag",
                    F.coalesce("tag_uses", F.lit(0)).cast("long").alias("tag_uses"),
                    F.coalesce("tag_days", F.lit(0)).cast("long").alias("tag_days"),
                    F.coalesce("checkin_days", F.lit(0)).cast("long").alias("checkin_days")))
