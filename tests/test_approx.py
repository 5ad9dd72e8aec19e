"""Approximate reports stay inside their stated error bounds."""

from pyspark.sql import functions as F

from lifelog.functions import normalized_name
from lifelog.operators import activities, journal, sleep, sleep_reports
from lifelog.operators.views import recent_current_entries
from tests.conftest import data_root


def test_approx_distinct_activities(spark):
    root = data_root("sf0.001")
    got = {r.tag_group: r.activities for r in activities.approx_distinct_activities(spark, root).collect()}
    tags = journal.tags_table(spark, root)
    groups = journal.tag_groups_table(spark, root).withColumnRenamed("name", "g").withColumnRenamed("id", "id_tag_group")
    exact = {r[0]: r[1] for r in tags.join(groups, ["owner_id", "id_tag_group"])
             .select(normalized_name(F.col("g")).alias("k"), normalized_name(F.col("name")).alias("n"))
             .groupBy("k").agg(F.count_distinct("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_top_activities(spark):
    root = data_root("sf0.001")
    got = {r.activity: r.uses for r in activities.approx_top_activities(spark, root).collect()}
    current = recent_current_entries(spark, root)
    names = journal.tags_table(spark, root).select("owner_id", F.col("id").alias("tag"), "name")
    uses = (journal.entry_tags(current).join(names, ["owner_id", "tag"])
            .groupBy(normalized_name(F.col("name")).alias("a")).count().collect())
    total = sum(r[1] for r in uses)
    for a, n in ((r[0], r[1]) for r in uses):
        if n > 0.01 * total:
            assert a in got and abs(got[a] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert a not in got


def test_approx_sleep_quantiles_ranks(spark):
    root = data_root("sf0.001")
    got = {r.owner_id: r for r in sleep_reports.approx_sleep_quantiles(spark, root).collect()}
    full = sleep.clean_sleep(spark, root).where(F.col("sleep_type") == "full")
    values = {}
    for r in full.select("owner_id", "duration_minutes").collect():
        values.setdefault(r.owner_id, []).append(r.duration_minutes)
    assert set(got) == set(values)
    for owner, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[owner].n == n
        for q, v in ((0.1, got[owner].p10), (0.5, got[owner].p50), (0.9, got[owner].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
