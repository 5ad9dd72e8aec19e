"""Physical plans: no cartesian products, no row-at-a-time Python, Python only where needed."""

import pytest

from lifelog.catalog import QUERIES
from tests.conftest import data_root

WRITERS = {"sleep_load", "daily_refresh", "sleep_stream", "incremental_ingest", "journal_load", "archive_snapshots",
           "clean_prefs"}
# Queries allowed an Arrow-batched Python step: Unicode normal forms and backup decoding.
ARROW_PYTHON = {"global_top_activities", "approx_distinct_activities", "approx_top_activities",
                "decode_backups", "backup_rejects", "note_words"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - WRITERS))
def test_plan_shape(spark, name):
    plan = plan_text(QUERIES[name](spark, data_root("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in ARROW_PYTHON:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_window_filter_reaches_the_scan(spark):
    from lifelog.operators.views import daily_avgs

    plan = plan_text(daily_avgs(spark, data_root("sf0.001")))
    assert "GreaterThanOrEqual(datetime," in plan
