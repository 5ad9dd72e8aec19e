"""Stored tables are replaced by owner, and only as a whole."""

import os
import random

import pytest

from lifelog.sources import versions
from lifelog.sources.versions import Store


def frames(spark, owners, data):
    rows = spark.createDataFrame([(o, v) for o, vs in data.items() for v in vs], "owner_id long, v string")
    return {"a": rows, "b": rows.where("v > '5'")}, spark.createDataFrame([(o,) for o in owners], "owner_id long")


def stored(store, name="a"):
    return sorted(map(tuple, store.read(name).collect()))


def test_random_refreshes_equal_a_dictionary(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "MOST_RUNS", 3)  # so that runs are merged on the way
    rng, model, store = random.Random(7), {}, Store(spark, f"file://{scratch}/model")
    for _ in range(7):
        owners = rng.sample(range(1, 9), rng.randint(1, 5))
        fresh = {o: [str(rng.randint(0, 9)) for _ in range(rng.randint(0, 3))] for o in owners}
        store.replace(*frames(spark, owners, fresh))
        model |= fresh
        want = sorted((o, v) for o, vs in model.items() for v in vs)
        assert stored(store) == want and stored(store, "b") == [r for r in want if r[1] > "5"]


def test_a_stopped_refresh_leaves_the_old_tables(spark, scratch):
    store = Store(spark, scratch)
    store.replace(*frames(spark, [1, 2], {1: ["x"], 2: ["y"]}))
    tables, owners = frames(spark, [1], {1: ["new"]})
    broken = tables["b"].selectExpr("owner_id", "raise_error('the refresh stops here') AS v")
    with pytest.raises(Exception, match="stops here"):
        store.replace(tables | {"b": broken}, owners)
    assert stored(store) == [(1, "x"), (2, "y")]
    store.replace(tables, owners)  # the same run again, over what the stopped one left
    assert stored(store) == [(1, "new"), (2, "y")]
    open(os.path.join(scratch, versions.RECORDS, "000000003"), "w").close()  # a record cut short
    assert stored(store) == [(1, "new"), (2, "y")]


def test_an_unknown_table_is_an_error(spark, scratch):
    with pytest.raises(ValueError, match="holds no table"):
        Store(spark, scratch).read("a")
