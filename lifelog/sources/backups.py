"""Journal backups in the pickup folder: choose, gate, decode and split.

A backup is a ZIP whose member ``backup.journal`` holds base64 (plain or
line-wrapped) of UTF-8 JSON with the seven journal collections. The listing
(``backup_files``) has one row per file with its bytes. Choosing reads only
file metadata; only the chosen files' bytes are decoded, in Arrow batches on
the executors, and the JSON is parsed on the JVM with a declared schema.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lifelog import schemas
from lifelog.session import spread
from lifelog.sources.tables import latest_names, read_landed

MEMBER = "backup.journal"
COLLECTIONS = ("customMoods", "dayEntries", "tags", "tag_groups", "goals", "goalEntries", "prefs")
REQUIRED_PREF_KEYS = ("AUTO_BACKUP_IS_ON", "LAST_DAYS_IN_ROWS_NUMBER", "DAYS_IN_ROW_LONGEST_CHAIN",
                      "LAST_ENTRY_CREATION_TIME")
# Reasons a file is rejected, in the order they are checked.
REJECT_REASONS = ("not_zip", "no_backup_member", "bad_payload", "missing_collection", "missing_pref")

#: Characters of decoded text that a Python worker gathers before it passes them on.
MOST_HELD = 4_000_000

_NAME = r"^backup_([0-9]{4})_([0-9]{2})_([0-9]{2})\.journal\z"

DECODED = StructType([
    StructField("path", StringType()), StructField("owner_id", LongType()),
    StructField("file_name", StringType()), StructField("reason", StringType()),
    StructField("payload", StringType()),
])


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def backup_day(name: Column) -> Column:
    """The date named by 'backup_YYYY_MM_DD.journal'; NULL for any other name or date."""
    text = F.concat_ws("-", *[F.regexp_extract(name, _NAME, i) for i in (1, 2, 3)])
    return F.when(name.rlike(_NAME), text.try_cast("date"))


def listing(files: DataFrame) -> DataFrame:
    """File metadata only: the bytes column is never touched here."""
    name = file_name(F.col("path"))
    return files.select("owner_id", "path", name.alias("file_name"), "modification_time",
                        "length", backup_day(name).alias("file_day"))


def pick(files: DataFrame, as_of: date) -> DataFrame:
    """At most one backup per owner: named for as_of, else newest change, ties by path."""
    backups = listing(files).where(F.col("file_day").isNotNull())
    order = F.struct((F.col("file_day") == F.lit(as_of)).alias("_today"), "modification_time", "path")
    chosen = backups.groupBy("owner_id").agg(
        F.max_by(F.struct("path", "file_name", "modification_time", "file_day"), order).alias("_c"))
    return chosen.select("owner_id", "_c.*")


def landed_names(entries: DataFrame) -> DataFrame:
    """Each owner's last processed snapshot: the greatest landed backup name."""
    return latest_names(entries).withColumnRenamed("backup_name", "landed_name")


def gate_new(picked: DataFrame, landed: DataFrame) -> DataFrame:
    """Chosen files whose name differs from the owner's landed snapshot."""
    j = picked.join(landed, "owner_id", "left")
    return j.where(F.col("landed_name").isNull() | (F.col("file_name") != F.col("landed_name")))


def _make_decoder():
    """Build the per-file decoder as a closure, so it ships to executors by value."""
    member, collections, pref_keys, reasons = MEMBER, COLLECTIONS, REQUIRED_PREF_KEYS, REJECT_REASONS
    columns, most_held = DECODED.names, MOST_HELD

    def decode_file(content):
        """(reject reason, JSON text) of one backup's bytes; reason None when it decodes."""
        import base64
        import binascii
        import io
        import json
        import lzma
        import re
        import zipfile
        import zlib

        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
            names = archive.namelist()
        except (zipfile.BadZipFile, ValueError, OSError, EOFError, NotImplementedError):
            return reasons[0], None
        if member not in names:
            return reasons[1], None
        try:
            raw = archive.read(member)
        except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, ValueError, OSError, EOFError, RuntimeError):
            return reasons[0], None
        cleaned = re.sub(rb"[^A-Za-z0-9+/=]", b"", raw)
        try:
            text = base64.b64decode(cleaned, validate=True).decode("utf-8")
            doc = json.loads(text)
        except (binascii.Error, ValueError, RecursionError):
            return reasons[2], None
        if not isinstance(doc, dict):
            return reasons[2], None
        if any(not isinstance(doc.get(c), list) for c in collections):
            return reasons[3], None
        keys = [p.get("key") for p in doc["prefs"] if isinstance(p, dict)]
        if any(k not in keys for k in pref_keys):
            return reasons[4], None
        return None, text

    def decode_batches(batches):
        """mapInPandas body: decode each file, and pass texts on before they fill the memory."""
        import pandas

        for batch in batches:
            out, held = [], 0
            for row in batch.itertuples(index=False):
                reason, text = decode_file(row.content)
                out.append((row.path, row.owner_id, row.file_name, reason, text))
                held += len(text or "")
                if held >= most_held:
                    yield pandas.DataFrame(out, columns=columns)
                    out, held = [], 0
            if out:
                yield pandas.DataFrame(out, columns=columns)

    return decode_file, decode_batches


decode_file, _decode_batches = _make_decoder()


def decode(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """Decode the chosen files: path, owner_id, file_name, reason, doc (parsed struct).

    Only chosen paths reach the Python workers; each file is one row, so the
    work spreads by file and no backup passes through the driver.
    """
    wanted = chosen.select("path", "file_name")
    content = files.select("path", "owner_id", "content").join(wanted, "path")
    decoded = spread(content, "owner_id", "path").select("path", "owner_id", "file_name", "content").mapInPandas(
        _decode_batches, DECODED)
    return decoded.select("path", "owner_id", "file_name", "reason",
                          F.from_json("payload", schemas.BACKUP_DOCUMENT).alias("doc"))


def collection(decoded: DataFrame, key: str, place: str | None = None) -> DataFrame:
    """One decoded collection as a table: owner_id, file_name and the element fields.

    ``prefs`` also gets each element's ``position`` in its list; the others get it
    in a column named ``place``, if one is given.
    """
    ok = decoded.where(F.col("reason").isNull())
    if key == "prefs":
        return ok.select("owner_id", "file_name",
                         F.posexplode(F.col("doc")[key]).alias("position", "_e")).select(
            "owner_id", "file_name", F.col("position").cast("long"), "_e.key", "_e.value")
    if place:
        return ok.select("owner_id", "file_name", F.posexplode(F.col("doc")[key]).alias(place, "_e")).select(
            "owner_id", "file_name", place, "_e.*")
    return ok.select("owner_id", "file_name", F.explode(F.col("doc")[key]).alias("_e")).select(
        "owner_id", "file_name", "_e.*")


def as_landed(table: DataFrame) -> DataFrame:
    """A decoded collection in the landed layout (file_name becomes backup_name)."""
    return table.withColumnRenamed("file_name", "backup_name")


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("path", "owner_id", "reason")


# ---- queries over a folder of landed tables ------------------------------------------------

def _as_of(as_of) -> date:
    return as_of if isinstance(as_of, date) else date.fromisoformat(as_of)


def pick_backup(spark: SparkSession, root: str, as_of="2024-07-01") -> DataFrame:
    return pick(read_landed(spark, root, "backup_files"), _as_of(as_of))


def new_backups(spark: SparkSession, root: str, as_of="2024-07-01") -> DataFrame:
    picked = pick_backup(spark, root, as_of)
    landed = landed_names(read_landed(spark, root, "journal_entries").select("owner_id", "backup_name"))
    return gate_new(picked, landed).select("owner_id", "path", "file_name", "modification_time",
                                           "file_day", "landed_name")


def decoded_backups(spark: SparkSession, root: str, as_of="2024-07-01") -> DataFrame:
    return decode(read_landed(spark, root, "backup_files"), new_backups(spark, root, as_of))


def decode_backups(spark: SparkSession, root: str, as_of="2024-07-01") -> DataFrame:
    """The day-entry records of every new backup that decodes."""
    entries = collection(decoded_backups(spark, root, as_of), "dayEntries")
    return entries.select("owner_id", "file_name", "id", "datetime", "mood", "note", "note_title",
                          "tags")


def backup_rejects(spark: SparkSession, root: str, as_of="2024-07-01") -> DataFrame:
    """New backup files that cannot be decoded, with the first failing check."""
    return rejects(decoded_backups(spark, root, as_of))


def backup_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per owner: files, backups, bytes and the newest change in the pickup folder."""
    files = listing(read_landed(spark, root, "backup_files"))
    return files.groupBy("owner_id").agg(
        F.count("*").alias("files"), F.count("file_day").alias("backups"),
        F.sum("length").alias("bytes"), F.max("modification_time").alias("newest"),
        F.max("file_day").alias("newest_backup_day"))
