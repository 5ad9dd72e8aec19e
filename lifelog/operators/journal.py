"""Cleaning of the journal collections into typed tables.

Each ``clean_*`` function takes the current snapshot of a landed table (see
:func:`lifelog.sources.tables.current_snapshot`) and returns the cleaned
columns, with any more that ``keep`` names. The ``*_table`` functions read
``<root>/<table>.parquet`` and do both, or read the tables that a refresh stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.functions import epoch_ms_to_ts
from lifelog.sources.tables import read_landed, snapshot, stored_as

# Names the app gives the default mood of groups 2, 3 and 4.
DEFAULT_MOOD_NAMES = {2: "Good", 3: "Meh", 4: "Bad"}

# Preference keys the reports use, with the column each becomes.
REQUIRED_PREFS = {
    "AUTO_BACKUP_IS_ON": "auto_backup_is_on",
    "LAST_DAYS_IN_ROWS_NUMBER": "last_days_in_rows_number",
    "DAYS_IN_ROW_LONGEST_CHAIN": "days_in_row_longest_chain",
    "LAST_ENTRY_CREATION_TIME": "last_entry_creation_time",
}


def clean_entries(current: DataFrame, *keep) -> DataFrame:
    ts = epoch_ms_to_ts("datetime")
    return current.select("owner_id", "id", ts.alias("datetime"), "mood", "note", "note_title",
                          ts.cast("date").alias("date"), *keep)


def clean_moods(current: DataFrame) -> DataFrame:
    order_zero = F.col("mood_group_order") == 0
    name = F.col("custom_name")
    for group, label in DEFAULT_MOOD_NAMES.items():
        name = F.when(order_zero & (F.col("mood_group_id") == group), F.lit(label)).otherwise(name)
    ts = epoch_ms_to_ts("createdAt")
    return current.select("owner_id", "id", name.alias("custom_name"),
                          (F.lit(6) - F.col("mood_group_id")).alias("mood_value"),
                          "mood_group_id", "mood_group_order", ts.alias("createdAt"),
                          ts.cast("date").alias("date"))


def clean_tags(current: DataFrame) -> DataFrame:
    ts = epoch_ms_to_ts("createdAt")
    return current.select("owner_id", "id", "name", ts.alias("createdAt"), "id_tag_group",
                          ts.cast("date").alias("date"))


def clean_tag_groups(current: DataFrame) -> DataFrame:
    return current.select("owner_id", "id", "name")


def clean_goals(current: DataFrame) -> DataFrame:
    start = epoch_ms_to_ts("created_at", sentinels=(0, -1))
    end = epoch_ms_to_ts("end_date", sentinels=(0, -1))
    return current.select("owner_id", "id", "goal_id", start.alias("created_at"), "id_tag",
                          end.alias("end_date"), "name", "note", start.cast("date").alias("date"),
                          end.cast("date").alias("date_end"))


def clean_goal_entries(current: DataFrame) -> DataFrame:
    ts = epoch_ms_to_ts("createdAt")
    return current.select("owner_id", "id", "goalId", ts.alias("createdAt"),
                          ts.cast("date").alias("date"))


def entry_tags(current_entries: DataFrame, *keep) -> DataFrame:
    """One row per listed tag of each entry; an untagged entry gives tag 0.

    Repeats and unknown ids stay. ``keep`` names more columns of the entry to
    carry onto each row (its day, say), so callers never join the bridge back
    to the entries; the explode is a narrow step.
    """
    if not {"id", "tags"} <= set(current_entries.columns):
        raise ValueError("entry_tags needs the raw entries with 'id' and 'tags'")
    tags = F.when(F.size("tags") > 0, F.col("tags")).otherwise(F.array(F.lit(0).cast("long")))
    return current_entries.select("owner_id", F.col("id").alias("entry_id"), *keep,
                                  F.explode(tags).alias("tag"))


def entry_day() -> Column:
    """The day of a raw entry's epoch, as clean_entries computes it."""
    return epoch_ms_to_ts("datetime").cast("date")


def pivot_prefs(prefs: DataFrame) -> DataFrame:
    """One typed row of the four required settings per owner and backup.

    The first occurrence of each key (lowest position) wins. A snapshot that
    lacks any of the keys gives no row. Grouping is by owner and backup, so a
    heavy owner's many backups still spread over tasks.
    """
    wanted = prefs.where(F.col("key").isin(*REQUIRED_PREFS))
    firsts = wanted.groupBy("owner_id", "backup_name").agg(
        *[F.min_by("value", F.when(F.col("key") == k, F.col("position"))).alias(k)
          for k in REQUIRED_PREFS],
        F.count_distinct("key").alias("_keys"))
    integer = r"^-?[0-9]+\z"

    def as_long(c):
        return F.when(F.col(c).rlike(integer), F.col(c).try_cast("long"))

    auto = F.col("AUTO_BACKUP_IS_ON")
    return firsts.where(F.col("_keys") == len(REQUIRED_PREFS)).select(
        "owner_id", "backup_name",
        F.when(auto == "true", F.lit(True)).when(auto == "false", F.lit(False))
        .cast("boolean").alias("auto_backup_is_on"),
        as_long("LAST_DAYS_IN_ROWS_NUMBER").alias("last_days_in_rows_number"),
        as_long("DAYS_IN_ROW_LONGEST_CHAIN").alias("days_in_row_longest_chain"),
        epoch_ms_to_ts(as_long("LAST_ENTRY_CREATION_TIME"), sentinels=())
        .alias("last_entry_creation_time"))


# ---- table-level entry points: (spark, root) -> DataFrame ------------------------------

@stored_as("clean_entries")
def entries_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_entries(snapshot(spark, root, "journal_entries"))


@stored_as("clean_moods")
def moods_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_moods(snapshot(spark, root, "journal_moods"))


@stored_as("clean_tags")
def tags_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_tags(snapshot(spark, root, "journal_tags"))


@stored_as("clean_tag_groups")
def tag_groups_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_tag_groups(snapshot(spark, root, "journal_tag_groups"))


@stored_as("clean_goals")
def goals_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_goals(snapshot(spark, root, "journal_goals"))


@stored_as("clean_goal_entries")
def goal_entries_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_goal_entries(snapshot(spark, root, "goal_checkins"))


@stored_as("entry_tags")
def entry_tags_table(spark: SparkSession, root: str) -> DataFrame:
    return entry_tags(snapshot(spark, root, "journal_entries"))


@stored_as("clean_prefs")
def prefs_table(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot's settings (history accumulates), copies once."""
    raw = read_landed(spark, root, "journal_prefs")
    return pivot_prefs(raw.dropDuplicates(["owner_id", "backup_name", "position"]))

