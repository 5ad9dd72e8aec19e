"""The journal run: choose new backups, decode them, store each owner's snapshot."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lifelog import schemas
from lifelog.operators import journal
from lifelog.operators.journal import prefs_table
from lifelog.plans.stores import store_root
from lifelog.session import materialise, spread
from lifelog.sources import backups, store
from lifelog.sources.tables import latest_names, read_landed
from lifelog.sources.versions import Store

LEDGER, REJECTS, PREFS = "ledger", "backup_rejects", "prefs"
#: Stored tables: the backup collection each comes from, and how its rows are cleaned.
CLEANED = {
    "tagged_entries": ("dayEntries", lambda rows: journal.clean_entries(rows, "tags")),
    "clean_moods": ("customMoods", journal.clean_moods),
    "clean_tags": ("tags", journal.clean_tags),
    "clean_tag_groups": ("tag_groups", journal.clean_tag_groups),
    "clean_goals": ("goals", journal.clean_goals),
    "clean_goal_entries": ("goalEntries", journal.clean_goal_entries),
}
LEDGER_SCHEMA = "owner_id long, backup_name string, source string, entries long"
REJECT_SCHEMA = "path string, owner_id long, reason string"


class StoredJournal:
    """The cleaned tables of every owner's current snapshot, as refreshes left them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.snapshots = spark, Store(spark, f"{path}/snapshots")
        self.rejected = f"{path}/{REJECTS}"

    def table(self, name: str) -> DataFrame:
        if name == "clean_entries":
            return self.snapshots.read("tagged_entries").drop("tags")
        if name == "entry_tags":
            return journal.entry_tags(self.snapshots.read("tagged_entries"))
        return self.snapshots.read(name)

    def ledger(self) -> DataFrame:
        """One row per owner: the current snapshot's name, where it came from, and its entries."""
        return self.table(LEDGER) if self.snapshots.runs() else self.spark.createDataFrame([], LEDGER_SCHEMA)

    def rejects(self) -> DataFrame:
        """Backup files that could not be decoded, each once."""
        if not store.exists(self.spark, self.rejected):
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return self.spark.read.schema(REJECT_SCHEMA).parquet(self.rejected).dropDuplicates(["path"])


def newest_snapshots(good: DataFrame, landed: DataFrame | None) -> DataFrame:
    """(owner_id, backup_name, landed, path): the latest of decoded files and landed snapshots.

    A landed snapshot wins against files of its name, a greater path against other files.
    """
    names = good.select("owner_id", F.col("file_name").alias("backup_name"), F.lit(False).alias("landed"), "path")
    if landed is not None:
        names = names.unionByName(latest_names(landed).withColumns({"landed": F.lit(True), "path": F.lit("")}))
    return names.groupBy("owner_id").agg(F.max(F.struct("backup_name", "landed", "path")).alias("_s")).select("owner_id", "_s.*")


def snapshot_rows(files: DataFrame, fresh: DataFrame, key: str, root: str | None) -> DataFrame:
    """The raw rows of one collection in the ``fresh`` snapshots, whose decoded ``files`` are given.

    Of a repeated id the first counts.
    """
    rows = backups.as_landed(backups.collection(files, key, "place"))
    if root:
        table = read_landed(files.sparkSession, root, schemas.COLLECTION_TABLES[key])
        current = table.join(fresh.where("landed"), ["owner_id", "backup_name"], "left_semi")
        rows = rows.unionByName(current.withColumn("place", F.lit(0)))
    values = F.struct(*[c for c in rows.columns if c not in ("owner_id", "backup_name", "id", "place")])
    if key == "dayEntries":
        rows = spread(rows, "owner_id", "id")  # else long notes would be sorted before the shuffle, too
    first = rows.groupBy("owner_id", "backup_name", "id").agg(F.min_by(values, "place").alias("_v"))
    return first.select("owner_id", "backup_name", "id", "_v.*")


def settings_history(stored: StoredJournal, files: DataFrame, fresh: DataFrame, root: str | None) -> DataFrame:
    """The settings in every snapshot so far of the owners in ``fresh``: stored, landed and decoded."""
    raw = backups.as_landed(backups.collection(files, "prefs"))
    if root:
        landed = read_landed(stored.spark, root, "journal_prefs").join(fresh, "owner_id", "left_semi")
        raw = raw.unionByName(landed).dropDuplicates(["owner_id", "backup_name", "position"])
    rows = journal.pivot_prefs(raw)
    if stored.snapshots.runs():
        rows = rows.unionByName(stored.table("clean_prefs").join(fresh, "owner_id", "left_semi"))
    return rows.dropDuplicates(["owner_id", "backup_name"])


def refresh_journal(spark: SparkSession, target: str, files: DataFrame, root: str | None = None) -> StoredJournal:
    """Bring the stored journals up to date with backup files and, given ``root``, landed snapshots.

    An owner's tables are replaced only by a newer snapshot, all of them
    together and with the ledger that names it, so an older or repeated backup changes
    nothing, and neither does a rerun. Undecodable files are put aside first; once
    there they are done, even if rewritten.
    """
    stored = StoredJournal(spark, target)
    named = backups.listing(files).where(F.col("file_day").isNotNull()).join(stored.rejects(), "path", "left_anti")
    decoded = backups.decode(files, named).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = backups.rejects(decoded)
        if not rejects.isEmpty():
            rejects.write.mode("append").parquet(stored.rejected)
        landed = read_landed(spark, root, "journal_entries") if root else None
        known = stored.ledger().select("owner_id", F.struct("backup_name", F.col("source") == "landed").alias("_known"))
        newest = newest_snapshots(decoded.where(F.col("reason").isNull()), landed).join(known, "owner_id", "left")
        newer = F.col("_known").isNull() | (F.struct("backup_name", "landed") > F.col("_known"))
        fresh = materialise(newest.where(newer).drop("_known"))
        if not (stored.snapshots.runs() and fresh.isEmpty()):
            chosen = materialise(decoded.join(fresh, ["owner_id", "path"], "left_semi"))  # nine tables come from it
            tables = {name: clean(snapshot_rows(chosen, fresh, key, root)) for name, (key, clean) in CLEANED.items()}
            tables["clean_prefs"] = settings_history(stored, chosen, fresh, root)
            entries = snapshot_rows(chosen, fresh, "dayEntries", root).groupBy("owner_id").agg(F.count("id").alias("entries"))
            source = F.when(F.col("landed"), "landed").otherwise("file")
            tables[LEDGER] = fresh.join(entries, "owner_id", "left").select(
                "owner_id", "backup_name", source.alias("source"), F.coalesce("entries", F.lit(0)).alias("entries"))
            stored.snapshots.replace(tables, fresh)
    finally:
        decoded.unpersist()
    return stored


def chosen_files(spark: SparkSession, root: str, as_of) -> DataFrame:
    """The pickup listing's rows of each owner's new backup."""
    chosen = backups.new_backups(spark, root, as_of).select("path")
    return read_landed(spark, root, "backup_files").join(chosen, "path", "left_semi")


def journal_load(spark: SparkSession, root: str, as_of="2024-07-01") -> DataFrame:
    """Batch run over ``root``: store every owner's current snapshot, landed or from a new backup.

    Returns the ledger: one row per owner with its current snapshot.
    """
    return refresh_journal(spark, store_root(spark, root, "journal"), chosen_files(spark, root, as_of), root).ledger()


def archive_root(spark: SparkSession, root: str) -> str:
    return store_root(spark, root, "snapshot_archive")


def archive_snapshots(spark: SparkSession, root: str, as_of="2024-07-01",
                      stamp: str | None = None) -> DataFrame:
    """Keep a stamped copy of each decoded new backup's collections.

    Written as one JSON line per backup, with all its collections, under
    ``<archive>/snapshot=<stamp>/owner_id=<n>``. A rerun in the same minute replaces
    its own copy. ``stamp`` defaults to the run's UTC minute, 'YYYYMMDD_HHMM'.
    Returns the rows archived per owner, snapshot and collection.
    """
    stamp = stamp or datetime.now(timezone.utc).strftime("%Y%m%d_%H%M")
    archive = archive_root(spark, root)
    folder = f"{archive}/snapshot={stamp}"
    decoded = backups.decoded_backups(spark, root, as_of).where(F.col("reason").isNull())
    # Tasks move their own folders into place; only a rerun has folders to replace, which is done one by one.
    (decoded.select("owner_id", "file_name", "doc").write.mode("overwrite" if store.exists(spark, folder) else "append")
     .option("partitionOverwriteMode", "dynamic").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy("owner_id").json(folder))
    sizes = F.array(*[F.struct(F.lit(key).alias("collection"), F.size(F.col("doc")[key]).cast("long").alias("size")) for key in backups.COLLECTIONS])
    return (archived(spark, archive, stamp).select("owner_id", "snapshot", "file_name", F.inline(sizes)).where("size > 0")
            .groupBy("owner_id", "snapshot", "file_name", "collection").agg(F.sum("size").alias("rows")))


def archived(spark: SparkSession, archive: str, stamp: str | None = None) -> DataFrame:
    """The archived backups, of one run minute if ``stamp`` is given."""
    schema = StructType([StructField("doc", schemas.BACKUP_DOCUMENT), StructField("file_name", StringType()),
                         StructField("owner_id", LongType()), StructField("snapshot", StringType())])
    return spark.read.schema(schema).option("basePath", archive).json(f"{archive}/snapshot={stamp}" if stamp else archive)


def read_archive(spark: SparkSession, archive: str, collection: str, stamp: str | None = None) -> DataFrame:
    """Read one archived collection back, with its declared element schema.

    Columns: the collection's fields, then file_name, owner_id and snapshot.
    """
    place = [F.col("position").cast("long")] if collection == "prefs" else []
    elements = archived(spark, archive, stamp).select("file_name", "owner_id", "snapshot", F.posexplode(F.col("doc")[collection]).alias("position", "element"))
    return elements.select(*place, "element.*", "file_name", "owner_id", "snapshot")


def stored_prefs(spark: SparkSession, root: str) -> DataFrame:
    """Each backup's four settings, appended once per snapshot to the prefs store."""
    target = store_root(spark, root, "prefs")
    store.append_new(spark, f"{target}/{PREFS}", prefs_table(spark, root), ["owner_id", "backup_name"])
    return store.read(spark, f"{target}/{PREFS}").select(
        "owner_id", "backup_name", "auto_backup_is_on", "last_days_in_rows_number",
        "days_in_row_longest_chain", "last_entry_creation_time")
