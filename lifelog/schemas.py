"""Declared schemas of every raw input. Nothing is inferred."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S = LongType(), StringType()

# Landed journal snapshots: one table per collection, tagged with the backup's name.
JOURNAL_ENTRIES = _struct(("owner_id", L), ("backup_name", S), ("id", L), ("datetime", L),
                          ("mood", L), ("note", S), ("note_title", S), ("tags", ArrayType(L)))
JOURNAL_MOODS = _struct(("owner_id", L), ("backup_name", S), ("id", L), ("custom_name", S),
                        ("mood_group_id", L), ("mood_group_order", L), ("createdAt", L))
JOURNAL_TAG_GROUPS = _struct(("owner_id", L), ("backup_name", S), ("id", L), ("name", S))
JOURNAL_TAGS = _struct(("owner_id", L), ("backup_name", S), ("id", L), ("name", S),
                       ("createdAt", L), ("id_tag_group", L))
JOURNAL_GOALS = _struct(("owner_id", L), ("backup_name", S), ("id", L), ("goal_id", L),
                        ("created_at", L), ("id_tag", L), ("end_date", L), ("name", S),
                        ("note", S))
GOAL_CHECKINS = _struct(("owner_id", L), ("backup_name", S), ("id", L), ("goalId", L),
                        ("createdAt", L))
JOURNAL_PREFS = _struct(("owner_id", L), ("backup_name", S), ("position", L), ("key", S),
                        ("value", S))

# Listing of the pickup folder: one row per file, with its bytes.
BACKUP_FILES = _struct(("path", S), ("owner_id", L), ("modification_time", TimestampType()),
                       ("length", L), ("content", BinaryType()))

_STAGE = _struct(("count", L), ("minutes", L))
SLEEP_SUMMARY = _struct(*[(stage, _STAGE) for stage in
                          ("deep", "light", "rem", "wake", "asleep", "awake", "restless")])
SLEEP_SEGMENT = _struct(("dateTime", S), ("level", S), ("seconds", L))
SLEEP_LOG = _struct(("logId", L), ("dateOfSleep", S), ("startTime", S), ("endTime", S),
                    ("duration", L), ("efficiency", L), ("minutesAsleep", L),
                    ("minutesAwake", L), ("minutesToFallAsleep", L), ("timeInBed", L),
                    ("isMainSleep", BooleanType()), ("type", S),
                    ("levels", _struct(("summary", SLEEP_SUMMARY),
                                       ("data", ArrayType(SLEEP_SEGMENT)))))
# Saved tracker downloads: one row per response, its logs nested.
SLEEP_RESPONSES = _struct(("owner_id", L), ("response_name", S),
                          ("fetched_at", TimestampType()), ("sleep", ArrayType(SLEEP_LOG)))

# The JSON document inside a journal backup. Preference values may be JSON
# booleans, numbers or strings; reading them as strings keeps their text.
_PREF = _struct(("key", S), ("value", S))
BACKUP_DOCUMENT = _struct(
    ("customMoods", ArrayType(_struct(*[(f.name, f.dataType) for f in JOURNAL_MOODS.fields[2:]]))),
    ("dayEntries", ArrayType(_struct(*[(f.name, f.dataType) for f in JOURNAL_ENTRIES.fields[2:]]))),
    ("tags", ArrayType(_struct(*[(f.name, f.dataType) for f in JOURNAL_TAGS.fields[2:]]))),
    ("tag_groups", ArrayType(_struct(*[(f.name, f.dataType) for f in JOURNAL_TAG_GROUPS.fields[2:]]))),
    ("goals", ArrayType(_struct(*[(f.name, f.dataType) for f in JOURNAL_GOALS.fields[2:]]))),
    ("goalEntries", ArrayType(_struct(*[(f.name, f.dataType) for f in GOAL_CHECKINS.fields[2:]]))),
    ("prefs", ArrayType(_PREF)),
)

# Collection key in a backup document -> landed table name.
COLLECTION_TABLES = {
    "dayEntries": "journal_entries",
    "customMoods": "journal_moods",
    "tags": "journal_tags",
    "tag_groups": "journal_tag_groups",
    "goals": "journal_goals",
    "goalEntries": "goal_checkins",
    "prefs": "journal_prefs",
}

LANDED = {
    "journal_entries": JOURNAL_ENTRIES,
    "journal_moods": JOURNAL_MOODS,
    "journal_tag_groups": JOURNAL_TAG_GROUPS,
    "journal_tags": JOURNAL_TAGS,
    "journal_goals": JOURNAL_GOALS,
    "goal_checkins": GOAL_CHECKINS,
    "journal_prefs": JOURNAL_PREFS,
    "backup_files": BACKUP_FILES,
    "sleep_responses": SLEEP_RESPONSES,
}
