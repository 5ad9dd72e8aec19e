"""Streaming sleep ingest: keep the stored sleep table current as downloads arrive.

Every batch's newest version of each log is appended to ``sleep_versions``,
so a batch only needs its own owners' versions to decide which is newest:
the latest ``fetched_at`` wins, ties to the greater response name, whatever
order the downloads arrive in. All flattened logs of those owners then replace
their rows of ``sleep_logs``; readers choose the window of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lifelog import schemas
from lifelog.operators.sleep import flatten
from lifelog.plans.sleep_load import REJECT_KEY, SLEEP_TABLE
from lifelog.plans.stores import store_root
from lifelog.sources import store
from lifelog.sources.tables import stream_path
from lifelog.sources.sleep_downloads import (in_window, keep_newest, newest_logs, occurrences,
                                             rejects)

VERSIONS = "sleep_versions"


VERSION_KEY = ["owner_id", "start_time", "fetched_at", "response_name"]


def merge_batch(spark: SparkSession, responses: DataFrame, target: str) -> None:
    """Fold one batch of downloads into the stored versions and sleep table.

    Versions are only appended (a replayed batch appends none), so history is
    never rewritten; the newest version per log is chosen when the batch's
    owners are read back, from their buckets only.
    """
    occ = occurrences(responses)
    store.append_new(spark, f"{target}/sleep_rejects", rejects(occ), REJECT_KEY)
    owners = responses.select("owner_id").distinct()
    path = f"{target}/{VERSIONS}"
    store.append_new(spark, path, newest_logs(occ), VERSION_KEY)
    kept = keep_newest(store.read_owners(spark, path, owners))
    store.replace_owners(spark, f"{target}/{SLEEP_TABLE}", flatten(kept), owners)


def start_sleep_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.SLEEP_RESPONSES).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    responses = reader.parquet(source_dir)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, target)

    writer = responses.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def sleep_stream(spark: SparkSession, root: str, as_of="2024-07-01", days: int = 90) -> DataFrame:
    """Stream ``<root>/sleep_responses.parquet`` into the sleep store; return the table."""
    target = store_root(spark, root, "sleep-stream")
    query = start_sleep_stream(spark, stream_path(root, "sleep_responses"), target, f"{target}/_checkpoint")
    query.awaitTermination()
    return store.read(spark, f"{target}/{SLEEP_TABLE}").where(in_window(F.col("date"), as_of, days))
