"""Landed tables: read with declared schemas, and the current snapshot of each."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog import schemas
from lifelog.session import spread


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Where a stream finds a table that is one file or a folder of part files.

    It is a pattern that fits this table alone; a plain path must be a folder.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


class Refreshed(Protocol):
    """Cleaned tables that a refresh has stored. Queries take it in place of a landed folder."""

    def table(self, name: str) -> DataFrame: ...


def stored_as(name: str) -> Callable:
    """Let a function of ``(spark, root)`` return the stored table ``name`` where ``root`` is refreshed."""
    def choose(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(compute)
        def read(spark: SparkSession, root: str | Refreshed) -> DataFrame:
            return compute(spark, root) if isinstance(root, str) else root.table(name)

        return read

    return choose


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of ``root`` (``<root>/<name>.parquet``) with its declared schema.

    A declared column that the table lacks is an error, not a column of nulls.
    """
    if name not in schemas.LANDED:
        raise ValueError(f"unknown table {name!r}; known: {sorted(schemas.LANDED)}")
    path, declared = table_path(root, name), schemas.LANDED[name]
    if missing := set(declared.names) - set(spark.read.parquet(path).columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(declared).parquet(path).select(declared.names)


def latest_names(raw: DataFrame) -> DataFrame:
    """Each owner's newest snapshot name: one row per owner, from two pruned columns."""
    return raw.groupBy("owner_id").agg(F.max("backup_name").alias("backup_name"))


def current_snapshot(raw: DataFrame, key: list[str] | tuple[str, ...] = ("id",), large: bool = False) -> DataFrame:
    """Rows of each owner's newest snapshot, exact copies once.

    Backup names of one owner sort by their date, so the newest is the
    greatest name. The per-owner maximum is a map-side-combined aggregate of
    one row per owner, and a semi join keeps the matching rows; adaptive
    execution broadcasts that small side when it measures small, and splits a
    hot owner's partitions when it does not. Rows equal in owner, snapshot
    and key are copies, so one per key remains. Rows of a ``large`` table are sorted
    for that in many small tasks, and only after the shuffle.
    """
    latest = latest_names(raw)
    current = raw.join(latest, ["owner_id", "backup_name"], "left_semi")
    return (spread(current, "owner_id", *key) if large else current).dropDuplicates(["owner_id", *key])


def snapshot(spark: SparkSession, root: str, name: str, key=("id",)) -> DataFrame:
    """The current snapshot of a landed journal table."""
    return current_snapshot(read_landed(spark, root, name), key, large=name == "journal_entries")
