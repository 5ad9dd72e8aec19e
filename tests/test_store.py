"""Replacing and appending owners in stored tables."""

import os

from lifelog.sources import store


def rows(spark, data):
    return spark.createDataFrame(data, "owner_id bigint, v string")


def test_replace_owners_leaves_others(spark, scratch):
    path = os.path.join(scratch, "t")
    first = rows(spark, [(1, "a"), (2, "b"), (3, "c")])
    store.replace_owners(spark, path, first, first, buckets=4)
    update = rows(spark, [(2, "b2"), (2, "b3")])
    owners = spark.createDataFrame([(2,), (3,)], "owner_id bigint")
    store.replace_owners(spark, path, update, owners, buckets=4)
    got = sorted(tuple(r) for r in store.read(spark, path).collect())
    assert got == [(1, "a"), (2, "b2"), (2, "b3")]
    store.replace_owners(spark, path, update, owners, buckets=4)
    assert sorted(tuple(r) for r in store.read(spark, path).collect()) == got


def test_replace_owners_empties_a_bucket(spark, scratch):
    path = os.path.join(scratch, "t")
    only = rows(spark, [(7, "x")])
    store.replace_owners(spark, path, only, only, buckets=64)
    store.replace_owners(spark, path, rows(spark, []), only, buckets=64)
    assert store.read(spark, path).count() == 0


def test_append_new_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    data = rows(spark, [(1, "a"), (2, "b")])
    store.append_new(spark, path, data, ["owner_id", "v"])
    store.append_new(spark, path, data, ["owner_id", "v"])
    assert store.read(spark, path).count() == 2
    store.append_new(spark, path, rows(spark, [(1, "a"), (1, "z")]), ["owner_id", "v"])
    assert sorted(tuple(r) for r in store.read(spark, path).collect()) == [(1, "a"), (1, "z"), (2, "b")]


def test_append_nothing_to_a_new_table(spark, scratch):
    path = os.path.join(scratch, "t")
    store.append_new(spark, path, rows(spark, []), ["owner_id", "v"])
    assert store.read(spark, path).count() == 0


def test_registered_views_answer_sql(spark):
    from lifelog.plans.publish import register_views
    from tests.conftest import data_root

    names = register_views(spark, data_root("sf0.001"))
    assert "daily_avgs" in names and "calendar" in names
    n = spark.sql("SELECT count(*) FROM daily_avgs d JOIN clean_entries e "
                  "ON d.owner_id = e.owner_id AND d.day = e.date").first()[0]
    assert n > 0
    row = spark.sql("SELECT DayName, IsWeekend FROM calendar WHERE Date = DATE'2024-06-30'").first()
    assert tuple(row) == ("Sunday", True)


def test_sleep_trend_by_group_name(spark):
    from lifelog.operators.views import sleep_trend
    from tests.conftest import data_root

    by_group = sleep_trend(spark, data_root("sf0.001"), group_name="Sleep")
    assert by_group.count() > 0
    assert set(by_group.columns) == {"owner_id", "day", "sleep_status", "value"}


def test_replace_owners_against_a_model(spark, scratch):
    """Random refreshes agree with a dictionary of owner -> rows."""
    import random

    rng = random.Random(7)
    path = os.path.join(scratch, "model")
    model: dict[int, list[str]] = {}
    for step in range(5):
        owners = rng.sample(range(1, 13), rng.randint(1, 6))
        fresh = {o: [f"{o}-{step}-{i}" for i in range(rng.randint(0, 3))] for o in owners}
        data = [(o, v) for o, vs in fresh.items() for v in vs]
        store.replace_owners(spark, path, rows(spark, data),
                             spark.createDataFrame([(o,) for o in owners], "owner_id bigint"),
                             buckets=4)
        model.update(fresh)
        want = sorted((o, v) for o, vs in model.items() for v in vs)
        assert sorted(tuple(r) for r in store.read(spark, path).collect()) == want


def test_new_backups_reach_the_views(spark):
    from lifelog.plans.daily_run import daily_refresh
    from lifelog.sources.backups import decode_backups
    from tests.conftest import data_root

    root = data_root("odd")
    first = sorted(map(str, daily_refresh(spark, root).collect()))
    fresh = decode_backups(spark, root).select("owner_id", "id").distinct()
    shown = spark.table("clean_entries").select("owner_id", "id")
    assert fresh.count() > 0 and fresh.join(shown, ["owner_id", "id"], "left_anti").count() == 0
    assert sorted(map(str, daily_refresh(spark, root).collect())) == first
    assert spark.sql("SELECT count(*) FROM daily_avgs").first()[0] > 0


def test_append_new_knows_null_keys(spark, scratch):
    path = os.path.join(scratch, "t")
    data = rows(spark, [(1, None), (2, "b")])
    store.append_new(spark, path, data, ["owner_id", "v"])
    store.append_new(spark, path, data, ["owner_id", "v"])
    assert store.read(spark, path).count() == 2


def test_a_missing_column_is_an_error(spark, scratch):
    import pytest

    from lifelog.sources.tables import read_landed

    spark.range(3).withColumnRenamed("id", "owner_id").write.parquet(os.path.join(scratch, "journal_tags.parquet"))
    with pytest.raises(ValueError, match="lacks the columns"):
        read_landed(spark, scratch, "journal_tags")


def test_text_with_a_trailing_newline_is_no_date(spark):
    from pyspark.sql import functions as F

    from lifelog.functions.dates import parse_local_date, parse_local_ts

    frame = spark.createDataFrame([("2024-01-02", "2024-01-02T03:04:05")], "d string, t string")
    good, bad = ([frame.select(parse_local_date(F.concat("d", F.lit(end))), parse_local_ts(F.concat("t", F.lit(end)))).first() for end in ("", "\n")])
    assert None not in good and tuple(bad) == (None, None)
