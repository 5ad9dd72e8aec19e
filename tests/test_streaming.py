"""Streams processed in several batches and restarts end where one batch run ends."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lifelog.operators.sleep import flatten
from lifelog.plans.journal_load import StoredJournal
from lifelog.sources import backups
from lifelog.sources.sleep_downloads import in_window, newest_logs, occurrences
from lifelog.sources.tables import read_landed, table_path
from lifelog.streaming.ingest import start_ingest
from lifelog.streaming.sleep_stream import start_sleep_stream
from lifelog.sources import store
from tests.conftest import data_root
from tests.frames import spark_rows


def split(table, parts, folder, order):
    """Write ``table`` as ``parts`` Parquet files; ``order`` lists which slices go in."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in order:
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(folder, f"part-{i:03d}.parquet"))


def test_sleep_stream_in_batches_equals_batch(spark, scratch):
    root = data_root("sf0.001")
    table = pq.read_table(table_path(root, "sleep_responses")).sort_by([("fetched_at", "descending")])
    source, target, ckpt = (os.path.join(scratch, p) for p in ("in", "store", "ckpt"))
    # Newest downloads arrive first; older ones arrive later, after a restart.
    split(table, 4, source, [0, 1])
    start_sleep_stream(spark, source, target, ckpt, max_files_per_trigger=1).awaitTermination()
    split(table, 4, source, [2, 3])
    start_sleep_stream(spark, source, target, ckpt, max_files_per_trigger=1).awaitTermination()
    got = store.read(spark, os.path.join(target, "sleep_logs")).where(in_window(F.col("date"), "2024-07-01", 90))
    want = flatten(newest_logs(occurrences(read_landed(spark, root, "sleep_responses")))).where(
        in_window(F.col("date"), "2024-07-01", 90))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_journal_ingest_in_batches(spark, scratch):
    root = data_root("sf0.001")
    table = pq.read_table(table_path(root, "backup_files")).sort_by([("path", "descending")])
    source, target, ckpt = (os.path.join(scratch, p) for p in ("in", "store", "ckpt"))
    split(table, 3, source, [0])
    start_ingest(spark, source, target, ckpt, root, max_files_per_trigger=1).awaitTermination()
    split(table, 3, source, [1, 2])
    start_ingest(spark, source, target, ckpt, root, max_files_per_trigger=1).awaitTermination()
    # Replaying the whole input with a fresh checkpoint changes nothing.
    start_ingest(spark, source, target, ckpt + "2", root).awaitTermination()
    got = {r.owner_id: (r.backup_name, r.source, r.entries)
           for r in StoredJournal(spark, target).ledger().collect()}

    # Brute force in plain Python over the same rows.
    import json
    import re

    entries = pq.read_table(table_path(root, "journal_entries")).to_pandas()
    want = {}
    for owner, grp in entries.groupby("owner_id"):
        name = grp.backup_name.max()
        want[owner] = (name, "landed", grp[grp.backup_name == name].id.nunique())
    for row in table.to_pylist():
        name = row["path"].rsplit("/", 1)[-1]
        if not re.fullmatch(r"backup_[0-9]{4}_[0-9]{2}_[0-9]{2}\.journal", name):
            continue
        reason, text = backups.decode_file(row["content"])
        if reason is not None:
            continue
        current = want.get(row["owner_id"])
        if current is None or name > current[0]:
            ids = {e.get("id") for e in json.loads(text)["dayEntries"]}
            want[row["owner_id"]] = (name, "file", len(ids))
    assert got == want


def test_registered_streams_read_every_part_file(spark, scratch):
    from lifelog.plans.sleep_load import sleep_load
    from lifelog.streaming.ingest import incremental_ingest
    from lifelog.streaming.sleep_stream import sleep_stream

    root = data_root("sf0.001")
    for name in os.listdir(root):
        if name not in ("backup_files.parquet", "sleep_responses.parquet"):
            os.symlink(os.path.join(root, name), os.path.join(scratch, name))
    for name in ("backup_files", "sleep_responses"):
        split(pq.read_table(table_path(root, name)), 3, table_path(scratch, name), [0, 1, 2])
    ledger = incremental_ingest(spark, root)
    assert spark_rows(incremental_ingest(spark, scratch)) == spark_rows(ledger)
    assert ledger.where("source = 'file'").count() > 0
    for as_of in ("2024-07-01", "2024-05-01"):
        want = sleep_load(spark, root, as_of)
        assert spark_rows(sleep_stream(spark, scratch, as_of).select(*want.columns)) == spark_rows(want)
