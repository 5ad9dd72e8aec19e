"""Stored tables on plain Parquet, replaced or extended per owner.

Tables are partitioned by a fixed number of owner hash buckets. Replacing
some owners rewrites only their buckets: the rows of other owners in those
buckets are carried over, the merged buckets are staged in a fresh folder
(Spark cannot overwrite a path it is reading) and then swapped in with a
dynamic partition overwrite, so a replaced owner never keeps stale rows.
Appending adds only rows whose key is not stored yet. Either way a retried
or replayed run gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.session import fresh_dir

BUCKETS = 64
BUCKET = "owner_bucket"


def owner_bucket(owner: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(owner), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same call."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def _add_schema_file(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Add one empty file carrying the schema to a new table, so it reads even with no rows."""
    empty = spark.createDataFrame([], rows.drop(BUCKET).schema)
    empty.coalesce(1).write.mode("append").parquet(f"{path}/{BUCKET}=0")


def read(spark: SparkSession, path: str) -> DataFrame:
    """A stored table without its bucket column or bucket markers."""
    return spark.read.parquet(path).where(F.col("owner_id").isNotNull()).drop(BUCKET)


def read_owners(spark: SparkSession, path: str, owners: DataFrame,
                buckets: int = BUCKETS) -> DataFrame:
    """The stored rows of ``owners`` only.

    Only the owners' buckets are listed and read: their ids (at most
    ``buckets`` small integers) filter the partition column, so the other
    buckets' files are pruned before the owner filter.
    """
    owners = owners.select("owner_id").distinct()
    rows = spark.read.parquet(path).where(F.col(BUCKET).isin(_buckets_of(owners, buckets)))
    return rows.join(owners, "owner_id", "left_semi").drop(BUCKET)


def _buckets_of(owners: DataFrame, buckets: int) -> list[int]:
    """The bucket ids of ``owners``: at most ``buckets`` small integers."""
    return sorted(r[BUCKET] for r in owners.select(
        owner_bucket(F.col("owner_id"), buckets).alias(BUCKET)).distinct().collect())


def replace_owners(spark: SparkSession, path: str, rows: DataFrame, owners: DataFrame,
                   buckets: int = BUCKETS) -> None:
    """Make the rows of ``owners`` in the table at ``path`` equal to ``rows``.

    ``owners`` holds the refreshed owner ids (column ``owner_id``); an owner
    listed there with no ``rows`` ends up with none. Other owners are untouched,
    and only the owners' buckets are read (a partition filter) and rewritten.
    Each replaced bucket also gets one marker row with a NULL owner, so that a
    bucket whose owners all lost their rows is still overwritten in the same
    job; :func:`read` skips the markers.
    """
    owners = owners.select("owner_id").distinct()
    wanted = _buckets_of(owners, buckets)
    new = rows.withColumn(BUCKET, owner_bucket(F.col("owner_id"), buckets))
    existed = exists(spark, path)
    if not wanted:
        if not existed:
            _add_schema_file(spark, path, new)
        return
    data_fields = [f for f in new.schema.fields if f.name != BUCKET]
    markers = spark.createDataFrame([(b,) for b in wanted], f"{BUCKET} int").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in data_fields], BUCKET)
    staging = None
    if existed:
        old = spark.read.parquet(path).where(F.col(BUCKET).isin(wanted))
        kept = (old.where(F.col("owner_id").isNotNull())
                .join(owners, "owner_id", "left_anti").select(*new.columns))
        merged = kept.unionByName(new).unionByName(markers)
        staging = fresh_dir(spark, "staging")
        merged.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
        source = spark.read.schema(new.schema).parquet(staging)
    else:
        source = new.unionByName(markers).hint("rebalance", BUCKET)
    (source.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    if not existed:
        _add_schema_file(spark, path, new)
    if staging:
        _remove_own(spark, staging)


def append_new(spark: SparkSession, path: str, rows: DataFrame, key: list[str],
               buckets: int = BUCKETS) -> None:
    """Append the rows whose ``key`` is not stored yet; a rerun appends none.

    One job: appending never deletes, so the table may be read (for the keys
    already stored, listed when the job is planned) while new files are added.
    A job that fails part-way is retried safely, since stored keys are skipped.
    """
    new = rows.withColumn(BUCKET, owner_bucket(F.col("owner_id"), buckets))
    existed = exists(spark, path)
    if existed:
        stored = read(spark, path).select(*(F.col(k).alias(f"_stored_{k}") for k in key))
        same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in key]
        new = new.join(stored, same, "left_anti")
    new.write.mode("append").partitionBy(BUCKET).parquet(path)
    if not existed:
        _add_schema_file(spark, path, new)
