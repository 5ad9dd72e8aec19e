"""Data-quality reports on the landed journal: duplicates, orphans, odd dates, diffs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.functions.dates import EPOCH_MS_LIMIT
from lifelog.operators import journal
from lifelog.operators.calendar import CALENDAR_START
from lifelog.operators.sleep import clean_sleep
from lifelog.operators.views import AS_OF, _date


def duplicate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entry ids landed more than once in the same snapshot, with their copy count."""
    raw = journal.read_landed(spark, root, "journal_entries")
    return (raw.groupBy("owner_id", "backup_name", "id").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def _count(df: DataFrame, kind: str) -> DataFrame:
    return df.groupBy("owner_id").agg(F.count("*").alias("n")).select(
        "owner_id", F.lit(kind).alias("kind"), "n")


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Broken references in each owner's current journal, counted by kind."""
    current = journal.snapshot(spark, root, "journal_entries")
    entries = journal.clean_entries(current)
    moods = journal.moods_table(spark, root)
    tags = journal.tags_table(spark, root)
    groups = journal.tag_groups_table(spark, root)
    goals = journal.goals_table(spark, root)
    checkins = journal.goal_entries_table(spark, root)
    mood_ids = moods.select("owner_id", F.col("id").alias("mood"))
    tag_ids = tags.select("owner_id", F.col("id").alias("tag"))
    group_ids = groups.select("owner_id", F.col("id").alias("id_tag_group"))
    goal_ids = goals.select("owner_id", F.col("goal_id").alias("goalId"))
    parts = [
        _count(entries.join(mood_ids, ["owner_id", "mood"], "left_anti"), "entry_mood"),
        _count(journal.entry_tags(current).where(F.col("tag") != 0)
               .join(tag_ids, ["owner_id", "tag"], "left_anti"), "entry_tag"),
        _count(tags.join(group_ids, ["owner_id", "id_tag_group"], "left_anti"), "tag_group"),
        _count(goals.where(F.col("id_tag") != -1).withColumnRenamed("id_tag", "tag")
               .join(tag_ids, ["owner_id", "tag"], "left_anti"), "goal_tag"),
        _count(checkins.join(goal_ids, ["owner_id", "goalId"], "left_anti"), "checkin_goal"),
        _count(moods.where(~F.coalesce(F.col("mood_group_id").between(1, 5), F.lit(False))),
               "mood_group"),
    ]
    return reduce(DataFrame.unionByName, parts)


def date_anomalies(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Entries whose time was a sentinel, out of range, before 2018 or after as_of."""
    as_of = _date(as_of)
    current = journal.snapshot(spark, root, "journal_entries")
    raw = F.col("datetime")
    day = journal.epoch_ms_to_ts(raw).cast("date")
    kind = (F.when(raw == 0, F.lit("sentinel"))
            .when((raw < -EPOCH_MS_LIMIT) | (raw > EPOCH_MS_LIMIT), F.lit("out_of_range"))
            .when(day < F.lit(CALENDAR_START), F.lit("before_2018"))
            .when(day > F.lit(as_of), F.lit("future")))
    return (current.select("owner_id", kind.alias("kind")).where(F.col("kind").isNotNull())
            .groupBy("owner_id", "kind").agg(F.count("*").alias("n")))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Entries added, deleted or changed between each owner's two newest snapshots."""
    raw = journal.read_landed(spark, root, "journal_entries")
    names = raw.select("owner_id", "backup_name").distinct()
    ranked = names.withColumn("_r", F.row_number().over(
        Window.partitionBy("owner_id").orderBy(F.desc("backup_name"))))
    pair = (ranked.where(F.col("_r") <= 2).groupBy("owner_id")
            .agg(F.max("backup_name").alias("new_backup"), F.min("backup_name").alias("old_backup"),
                 F.count("*").alias("_k"))
            .where(F.col("_k") == 2).drop("_k"))
    fields = ["datetime", "mood", "note", "note_title", "tags"]

    def side(which: str, prefix: str) -> DataFrame:
        keys = pair.select("owner_id", F.col(which).alias("backup_name"))
        rows = raw.join(keys, ["owner_id", "backup_name"], "left_semi").dropDuplicates(["owner_id", "id"])
        return rows.select("owner_id", "id", F.lit(True).alias(f"{prefix}_here"),
                           *[F.col(c).alias(f"{prefix}_{c}") for c in fields])

    both = side("old_backup", "o").join(side("new_backup", "n"), ["owner_id", "id"], "full")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in fields])
    change = (F.when(F.col("o_here").isNull(), F.lit("added"))
              .when(F.col("n_here").isNull(), F.lit("deleted"))
              .when(~same, F.lit("changed")))
    return (both.select("owner_id", "id", change.alias("change")).where(F.col("change").isNotNull())
            .join(pair, "owner_id").select("owner_id", "id", "change", "old_backup", "new_backup"))


def owner_overview(spark: SparkSession, root: str) -> DataFrame:
    """One line per owner: journal size and span, mean mood, goals and tracked nights."""
    entries = journal.entries_table(spark, root)
    base = entries.groupBy("owner_id").agg(
        F.count("*").alias("entries"), F.count_distinct("date").alias("active_days"),
        F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    moods = journal.moods_table(spark, root).select("owner_id", F.col("id").alias("mood"),
                                                    "mood_value")
    avg = entries.join(moods, ["owner_id", "mood"]).groupBy("owner_id").agg(
        F.avg("mood_value").alias("avg_mood"))
    goals = journal.goals_table(spark, root).groupBy("owner_id").agg(
        F.count_distinct("goal_id").alias("goals"))
    nights = clean_sleep(spark, root).groupBy("owner_id").agg(
        F.count_distinct("date").alias("sleep_nights"))
    return (base.join(avg, "owner_id", "left").join(goals, "owner_id", "left")
            .join(nights, "owner_id", "left")
            .select("owner_id", "entries", "active_days", "first_day", "last_day", "avg_mood",
                    F.coalesce("goals", F.lit(0)).cast("long").alias("goals"),
                    F.coalesce("sleep_nights", F.lit(0)).cast("long").alias("sleep_nights")))
