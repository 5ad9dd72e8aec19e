"""Import a folder of real files: zipped backups, decoded snapshots and saved sleep responses.

Files lie in folders named ``owner_id=<n>``, at any depth. ``backup_YYYY_MM_DD.journal`` is a
backup, ``backup_YYYY_MM_DD.json`` one that is already decoded, and every other ``.json`` file a
sleep response; other files are ignored. All are read through Spark's binary file source and parsed with
declared schemas, each by itself, so a malformed one is reported and stops no other.

The records are landed as ``<target>/<table>.parquet``, in the layout that every query reads. A
decoded snapshot lands under its backup's name; if both are there, its rows are copies, which queries
count once. Files are taken in as a stream with a checkpoint, so each run imports what is new. A batch
that is repeated after a stop overwrites its own folders.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lifelog import schemas
from lifelog.session import materialise, spread
from lifelog.sources import backups

BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"
CORRUPT = "_corrupt"
SNAPSHOT = StructType([*schemas.BACKUP_DOCUMENT.fields, StructField(CORRUPT, StringType())])
RESPONSE = StructType([StructField("sleep", ArrayType(schemas.SLEEP_LOG)), StructField(CORRUPT, StringType())])
REPORT = "imported_files"


def parsed(content: Column, schema: StructType) -> Column:
    """One JSON document over any number of lines; null unless it reads cleanly and has every array."""
    doc = F.from_json(F.try_validate_utf8(content.cast("string")), schema, {"columnNameOfCorruptRecord": CORRUPT})
    found = F.transform(F.array(doc), lambda d: F.when(d[CORRUPT].isNull() & ~F.greatest(
        *[d[f.name].isNull() for f in schema if f.name != CORRUPT], F.lit(False)), d))
    return found[0]


def documents(files: DataFrame) -> DataFrame:
    """Every file with what it holds: ``doc`` (journal collections) or ``sleep``, or the ``reason`` why neither."""
    owner = F.regexp_extract("path", "/owner_id=(-?[0-9]+)/", 1).try_cast("long")
    files = files.select("path", owner.alias("owner_id"), F.col("modificationTime").alias("modification_time"), "length", "content",
                         backups.file_name(F.col("path")).alias("file_name"))
    backup_name = F.regexp_replace("file_name", r"\.json\z", ".journal")
    is_backup, is_json = backups.backup_day(F.col("file_name")).isNotNull(), F.col("file_name").endswith(".json")
    is_snapshot = is_json & backups.backup_day(backup_name).isNotNull()
    columns = ["owner_id", "file_name", "modification_time", "backup_name", "reason", "doc", "sleep"]

    zipped = backups.decode(files, files.where(is_backup).select("path", "file_name"))
    zipped = zipped.withColumns({"backup_name": F.col("file_name"), "modification_time": F.lit(None).cast("timestamp"),
                                 "sleep": F.lit(None).cast(RESPONSE["sleep"].dataType)})
    doc = F.when(is_snapshot, parsed(F.col("content"), SNAPSHOT).dropFields(CORRUPT))
    plain = files.where(is_json).withColumns({"doc": doc, "sleep": F.when(~is_snapshot, parsed(F.col("content"), RESPONSE)["sleep"]), "backup_name": backup_name})
    plain = plain.withColumn("reason", F.when(F.col("doc").isNull() & F.col("sleep").isNull(), "bad_json"))
    return zipped.select(columns).unionByName(plain.select(columns))


def file_report(docs: DataFrame) -> DataFrame:
    """One row per readable file and collection with its number of records, and one per unreadable file."""
    size = lambda name, records: F.struct(F.lit(name).alias("collection"), F.size(records).cast("long").alias("records"))
    journal = F.array(*[size(name, F.col("doc")[name]) for name in backups.COLLECTIONS])
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("collection"), F.lit(None).cast("long").alias("records")))
    brought = F.when(F.col("reason").isNotNull(), nothing).when(F.col("sleep").isNotNull(), F.array(size("sleep", F.col("sleep")))).otherwise(journal)
    return docs.select("owner_id", "file_name", F.inline(brought), "reason")


def land(files: DataFrame, target: str, batch: int) -> None:
    """Write the records of ``files`` and the report on them, each table in a folder of this batch."""
    files = materialise(spread(files, "path"))  # each file is opened once, and many small ones make few tasks
    docs = documents(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = docs.where("doc IS NOT NULL").select("owner_id", F.col("backup_name").alias("file_name"), "reason", "doc")
        tables = {table: backups.as_landed(backups.collection(good, key)) for key, table in schemas.COLLECTION_TABLES.items()}
        tables["sleep_responses"] = docs.where("sleep IS NOT NULL").select(
            "owner_id", F.col("file_name").alias("response_name"), F.col("modification_time").alias("fetched_at"), "sleep")
        tables[REPORT] = file_report(docs)
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{target}/{name}.parquet/batch={batch}")
    finally:
        docs.unpersist()


def import_folder(spark: SparkSession, folder: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Import the files of ``folder`` that are new since the last run; returns the report on all so far."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILES).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(folder).writeStream.foreachBatch(lambda files, batch: land(files, target, batch))
    stream.option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{target}/{REPORT}.parquet").drop("batch")
