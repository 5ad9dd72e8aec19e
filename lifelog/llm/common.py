"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lifelog.session import fresh_dir, shared_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``, through Spark's own reader."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder name for one run, on the store that all executors share."""
    path = fresh_dir(spark, label)
    return path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    A lost executor costs nothing afterwards: the rows are files that every
    executor can read, and Spark's cleaner removes them when unused.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URL (local, HDFS or object store)."""
    if folder.startswith("file:"):
        folder = "file://" + "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)
