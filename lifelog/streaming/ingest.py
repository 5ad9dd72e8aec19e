"""Streaming journal ingest: land backups as their listing files arrive.

The pickup listing arrives as Parquet files in a folder. A file stream with a
checkpoint remembers which listing files were processed, so a restart
neither loses nor repeats one, and a file rewritten under the same name is
not read again. Each start first takes in the snapshots landed since the last
one. Each micro-batch runs :func:`refresh_journal`, which is idempotent, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lifelog import schemas
from lifelog.plans.journal_load import StoredJournal, refresh_journal
from lifelog.plans.stores import store_root
from lifelog.sources.tables import stream_path


def start_ingest(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                 landed: str | None = None, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over the listing files in ``source_dir`` (or that one file).

    ``landed`` is the folder of the landed tables, whose snapshots count as well. With ``available_now`` the stream stops once
    every file present has been processed.
    """
    if landed:
        refresh_journal(spark, target, spark.createDataFrame([], schemas.BACKUP_FILES), landed)
    reader = spark.readStream.schema(schemas.BACKUP_FILES).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source_dir)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_journal(batch.sparkSession, target, batch)

    writer = files.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``<root>/backup_files.parquet`` into the journal store; return the ledger.

    The ledger has one row per owner: the current snapshot's name, whether it
    came from a 'file' or was 'landed' before, and its distinct entries.
    """
    target = store_root(spark, root, "journal-stream")
    query = start_ingest(spark, stream_path(root, "backup_files"), target, f"{target}/_checkpoint", root)
    query.awaitTermination()
    return StoredJournal(spark, target).ledger()
