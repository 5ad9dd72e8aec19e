"""How journal entries changed from one snapshot of an owner to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.session import spread, stored
from lifelog.sources import backups
from lifelog.sources.tables import read_landed

#: What makes a version of an entry; order and repeats of tags matter.
VALUES = ("datetime", "mood", "note", "note_title", "tags")
PARTS = 16


def values_digest(record: Column | None = None) -> Column:
    """Digest of an entry's values: it spares the shuffles the notes. Nulls differ from blanks."""
    fields = [F.col(v) if record is None else record[v].alias(v) for v in VALUES]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def snapshot_records(landed: DataFrame, files: DataFrame) -> DataFrame:
    """(owner_id, backup_name, path, place, id, digest) of every entry in every readable snapshot.

    ``path`` is empty for landed snapshots. A backup without entries gives one row with a null id.
    """
    named = backups.listing(files).where(F.col("file_day").isNotNull())
    good = backups.decode(files, named).where(F.col("reason").isNull())
    elements = good.select("owner_id", F.col("file_name").alias("backup_name"), "path",
                           F.posexplode_outer("doc.dayEntries").alias("place", "entry"))
    decoded = elements.select("owner_id", "backup_name", "path", "place", "entry.id", values_digest(F.col("entry")).alias("digest"))
    stored = landed.select("owner_id", "backup_name", F.lit("").alias("path"), F.lit(0).alias("place"), "id", values_digest().alias("digest"))
    return stored.unionByName(decoded)


def entry_versions(records: DataFrame) -> DataFrame:
    """One row per version of an entry: its first and last snapshot, and how it ended.

    An owner's snapshots are numbered on a table with one row per snapshot.
    The windows over entries take one entry each, however many an owner has.
    """
    # A landed snapshot stands for all files of its name, else the file with the greatest path does.
    source = F.max(F.struct(F.col("path") == "", "path"))["path"]
    snapshots = records.groupBy("owner_id", "backup_name").agg(source.alias("path"))
    owner = Window.partitionBy("owner_id")
    numbered = snapshots.select("owner_id", "backup_name", "path", F.row_number().over(owner.orderBy("backup_name")).alias("n"),
                                F.count("*").over(owner).alias("last"))
    # One snapshot can hold a large share of all entries, so its entries are joined in parts.
    numbered = numbered.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    held = records.where(F.col("id").isNotNull()).withColumn("part", F.pmod(F.hash("id"), F.lit(PARTS)))
    held = spread(held.join(numbered, ["owner_id", "backup_name", "path", "part"]), "owner_id", "id")
    held = held.groupBy("owner_id", "id", "n", "last", "backup_name").agg(F.min_by("digest", "place").alias("digest"))

    entry = Window.partitionBy("owner_id", "id").orderBy("n")
    same = (F.lag("n").over(entry) == F.col("n") - 1) & (F.lag("digest").over(entry) == F.col("digest"))
    started = held.withColumns({"starts": F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1), "next": F.lead("n").over(entry)})
    runs = started.withColumn("version", F.sum("starts").over(entry)).groupBy("owner_id", "id", "version", "last").agg(
        F.min("backup_name").alias("from_backup"), F.max("backup_name").alias("to_backup"), F.max("n").alias("n"), F.max_by("next", "n").alias("next"))
    ended = F.when(F.col("n") == F.col("last"), "current").when(F.col("next") == F.col("n") + 1, "changed").otherwise("deleted")
    return runs.select("owner_id", "id", "from_backup", "to_backup", ended.alias("ended"))


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Every entry's versions over all landed snapshots and all readable backups.

    The records are kept in the shared folder, since two steps read them and
    decoding is dear.
    """
    records = snapshot_records(read_landed(spark, root, "journal_entries"), read_landed(spark, root, "backup_files"))
    return entry_versions(stored(records))
