"""Session settings and the shared work folder.

The settings below are what the jobs assume at scale: adaptive execution
(runtime broadcast of small sides, partition coalescing, skew-join splitting).
The session time zone does not matter: every journal and sleep time is
zone-less (``timestamp_ntz``) and built without zone conversions.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than to the
    # core count: small stages then run as few tasks, large ones keep 64 MB each.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hot owner can hold a third of all rows; split its join partitions.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keep Arrow batches small: a decoded backup can be several MB.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


def build_session(master: str | None = None, app_name: str = "lifelog",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only where the session has
    none (a local run) is a fresh private folder made and set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = tempfile.mkdtemp(prefix="lifelog-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared folder, named by ``parts``."""
    return "/".join([shared_dir(spark), "lifelog", *parts])


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder for one run."""
    token = os.urandom(6).hex()
    return work_dir(spark, "runs", f"{label}-{token}")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared folder, so a lost executor costs nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`materialise` for large tables: compressed, and readers take only the columns they need."""
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows over all shuffle partitions by ``keys``, for steps that take far more time or memory than their bytes suggest.

    Adaptive execution would join such partitions by their compressed size into a few large tasks.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
