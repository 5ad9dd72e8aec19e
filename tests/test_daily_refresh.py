"""The daily run and the published views, on hand-made tables and against the plain queries."""

import glob
import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lifelog.catalog import QUERIES
from lifelog.plans.daily_run import daily_refresh
from lifelog.plans.journal_load import journal_load
from lifelog.plans.publish import publish_views
from tests.conftest import data_root
from tests.frames import spark_rows
from tests.landed import backup, backup_row, ms, write_landed

OLD, NEW = "backup_2024_06_01.journal", "backup_2024_06_30.journal"


def log(day, hours):
    start = f"{day}T00:10:00.000"
    return {"logId": 1, "dateOfSleep": day, "startTime": start, "endTime": f"{day}T{hours:02d}:10:00.000", "duration": hours * 3_600_000}


def owner(o, days, **more):
    """One landed owner with a mood, a tag, a goal and an entry on each of ``days``."""
    row = lambda **values: {"owner_id": o, "backup_name": OLD} | values
    return {
        "journal_entries": [row(id=i, datetime=ms(d), mood=1 + i % 2, tags=[5, 5, 6]) for i, d in enumerate(days)],
        "journal_moods": [row(id=1, mood_group_id=1), row(id=2, mood_group_id=2)],
        "journal_tags": [row(id=5, name="run")],
        "journal_goals": [row(id=1, goal_id=3, created_at=ms(days[0]), end_date=-1)],
        "goal_checkins": [row(id=1, goalId=3, createdAt=ms(days[0])), row(id=2, goalId=4, createdAt=ms(days[0])), row(id=3, goalId=3, createdAt=ms("2024-06-20"))],
    } | more


def test_days_of_landed_and_new_snapshots(spark, scratch):
    tables = owner(1, ["2024-06-01", "2024-06-01", "2024-06-02"])
    for name, rows in owner(2, ["2024-06-01"]).items():
        tables[name] += rows
    # The new backup of owner 2 has one entry and nothing else: the old moods, tags and goals are gone.
    tables["backup_files"] = [backup_row(2, NEW, backup(dayEntries=[{"id": 9, "datetime": ms("2024-06-03"), "mood": 1, "tags": [5]}])),
                              backup_row(1, NEW, b"broken")]
    tables["sleep_responses"] = [{"owner_id": 3, "response_name": "a", "fetched_at": datetime(2024, 6, 9), "sleep": [log("2024-06-08", 7), log("bad", 7)]}]
    root = write_landed(spark, scratch, **tables)
    want = [(1, date(2024, 6, 1), OLD, 2, 4.5, 1, 1, None), (1, date(2024, 6, 2), OLD, 1, 5.0, 1, 0, None), (1, date(2024, 6, 20), OLD, 0, None, 0, 1, None),
            (2, date(2024, 6, 3), NEW, 1, None, 0, 0, None), (3, date(2024, 6, 8), None, 0, None, 0, 0, 7.0)]
    assert sorted(map(tuple, daily_refresh(spark, root).collect()), key=str) == want
    files = glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/../lifelog/**/run=*", recursive=True)
    assert sorted(map(tuple, daily_refresh(spark, root).collect()), key=str) == want
    assert files == glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/../lifelog/**/run=*", recursive=True)
    assert spark.sql("SELECT count(*) FROM clean_entries WHERE owner_id = :o", args={"o": 2}).first()[0] == 1


def test_snapshots_landed_after_the_first_run(spark, scratch):
    first = owner(1, ["2024-06-01"])
    ledger = lambda: sorted(map(tuple, journal_load(spark, scratch).collect()))
    write_landed(spark, scratch, **first)
    assert ledger() == [(1, OLD, "landed", 1)]
    entries = first["journal_entries"] + [{"owner_id": 1, "backup_name": NEW, "id": 1}, {"owner_id": 1, "backup_name": NEW, "id": 2}, {"owner_id": 4, "backup_name": OLD, "id": 1}]
    write_landed(spark, scratch, **first | {"journal_entries": entries})
    assert ledger() == [(1, NEW, "landed", 2), (4, OLD, "landed", 1)]


def test_stored_views_equal_the_queries_where_no_backup_is_new(spark, scratch):
    root = data_root("sf0.001")
    for name in os.listdir(root):
        if name != "backup_files.parquet":
            os.symlink(os.path.join(root, name), os.path.join(scratch, name))
    pq.write_table(pq.read_table(f"{root}/backup_files.parquet").slice(0, 0), f"{scratch}/backup_files.parquet")
    counts = {}
    for r in publish_views(spark, root).collect():
        counts[r.view_name] = counts.get(r.view_name, 0) + r.row_count
    assert len(counts) == 18
    daily_refresh(spark, scratch)
    for name, count in counts.items():
        rows = spark_rows(spark.table(name))
        assert rows == spark_rows(QUERIES[name](spark, root)) and len(rows[1]) == count, name


@pytest.mark.parametrize("name, key", [
    ("daily_avgs", lambda r: (r["owner_id"], -r["day"].toordinal())),
    ("activity_summary", lambda r: (r["owner_id"], r["group"] or "", -r["count"], r["activity"] or "")),
    ("goal_progress_by_month", lambda r: (r["owner_id"], r["goal_id"], datetime.strptime(r["MonthYear"], "%B-%Y"))),
])
def test_report_files_follow_the_reading_order(spark, scratch, name, key):
    publish_views(spark, data_root("sf0.001"))
    spark.table(name).write.parquet(f"{scratch}/report")
    rows = [r for file in sorted(glob.glob(f"{scratch}/report/part-*")) for r in pq.read_table(file).to_pylist()]
    assert rows and rows == sorted(rows, key=key)
