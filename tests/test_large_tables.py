"""Steps over many entries: computed once, and spread over all shuffle partitions however few bytes they have."""

from lifelog.operators.history import backfill_history
from lifelog.operators.mood_models import mood_drivers
from lifelog.plans.publish import publish_views
from lifelog.sources.tables import snapshot
from tests.landed import ms, write_landed

ENTRIES = [{"owner_id": 1, "backup_name": "backup_2024_06_30.journal", "id": i, "datetime": ms("2024-06-29"), "mood": 1, "tags": [1]} for i in range(50)]


def test_entries_are_spread_over_all_partitions(spark, scratch):
    root = write_landed(spark, scratch, journal_entries=ENTRIES)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert snapshot(spark, root, "journal_entries").rdd.getNumPartitions() == parts
    assert backfill_history(spark, root).rdd.getNumPartitions() == parts


def test_entries_are_cleaned_once_for_all_that_read_them(spark, scratch):
    root = write_landed(spark, scratch, journal_entries=ENTRIES)
    publish_views(spark, root)
    for report in (spark.table("daily_avgs"), mood_drivers(spark, root)):
        assert not [f for f in report.inputFiles() if "journal_entries.parquet" in f]
