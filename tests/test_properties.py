"""Properties: owners are independent; results do not depend on partitioning,
session time zone or reruns."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lifelog.catalog import QUERIES
from lifelog.sources import store
from lifelog.sources.tables import table_path
from tests.conftest import data_root
from tests.frames import TABLES, spark_rows

PER_OWNER = ["clean_entries", "entry_tags", "daily_avgs", "activity_summary", "sleep_trend",
             "goal_calendar", "goal_streaks", "mood_streaks", "rolling_mood_7d", "clean_sleep",
             "sleep_main_per_day", "tag_cooccurrence", "snapshot_diff", "pick_backup"]


@pytest.fixture(scope="module")
def one_owner_root(tmp_path_factory):
    """The sf0.001 tables restricted to the heavy owner."""
    root = data_root("sf0.001")
    out = str(tmp_path_factory.mktemp("one-owner"))
    for name in TABLES:
        table = pq.read_table(table_path(root, name))
        pq.write_table(table.filter(pc.equal(table["owner_id"], 9000001)), table_path(out, name))
    return out


@pytest.mark.parametrize("name", PER_OWNER)
def test_other_owners_do_not_change_an_owners_rows(spark, one_owner_root, name):
    full = QUERIES[name](spark, data_root("sf0.001")).where(F.col("owner_id") == 9000001)
    alone = QUERIES[name](spark, one_owner_root)
    assert spark_rows(alone) == spark_rows(full)


@pytest.mark.parametrize("name", ["activity_summary", "daily_avgs", "clean_sleep", "goal_streaks"])
def test_shuffle_partitions_do_not_matter(spark, name):
    root = data_root("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(QUERIES[name](spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = spark_rows(QUERIES[name](spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


@pytest.mark.parametrize("name", ["clean_entries", "clean_goals", "clean_sleep", "mood_by_weekday",
                                  "goal_calendar", "entry_hour_profile"])
def test_session_time_zone_does_not_matter(spark, name):
    root = data_root("odd")
    utc = spark_rows(QUERIES[name](spark, root))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        shifted = spark_rows(QUERIES[name](spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc


def test_sleep_load_rerun_changes_nothing(spark, scratch):
    from lifelog.plans.sleep_load import load_sleep
    from lifelog.sources.tables import read_landed

    root = data_root("odd")
    target = os.path.join(scratch, "sleep")
    responses = read_landed(spark, root, "sleep_responses")
    first = spark_rows(load_sleep(spark, responses, target))
    again = spark_rows(load_sleep(spark, responses, target))
    assert first == again
    assert spark_rows(store.read(spark, os.path.join(target, "sleep_rejects"))) == \
        spark_rows(QUERIES["sleep_rejects"](spark, root))


def test_sleep_load_refresh_of_one_owner_keeps_the_rest(spark, scratch):
    from lifelog.plans.sleep_load import load_sleep
    from lifelog.sources.tables import read_landed

    root = data_root("sf0.001")
    target = os.path.join(scratch, "sleep")
    responses = read_landed(spark, root, "sleep_responses")
    full = spark_rows(load_sleep(spark, responses, target))
    # Refresh the heavy owner from its newest download only.
    newest = (responses.where(F.col("owner_id") == 9000001)
              .orderBy(F.desc("fetched_at")).limit(1))
    after = load_sleep(spark, newest, target)
    others = [r for r in full if r[0] != 9000001]
    assert [r for r in spark_rows(after) if r[0] != 9000001] == others
