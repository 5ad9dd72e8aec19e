"""Stored tables that a refresh replaces owner by owner, all at once or not at all.

A refresh writes only the rows of its own owners, into new folders
(``<store>/<table>/run=<n>``), and then one small record that names the runs
that count. Until that record exists readers see the previous tables, so a run
that stops halfway leaves them whole, and nothing needs undoing. An owner's rows
are those of the newest run that refreshed the owner; a run that brought an owner no
rows leaves the owner without any.

Readers pay for this with a semi join on (owner, run), so after ``MOST_RUNS``
refreshes the current rows are written once more as a single run. Replaced folders stay
on disk until the storage's own clean-up removes them.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from random import getrandbits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OWNERS, RECORDS = "_owners", "_records"
MOST_RUNS = 24
#: Tables written at the same time, each by its own Spark job; the driver plans that many at once.
WRITERS = 3


class Store:
    """Owner-keyed tables under one folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        folder = self._file(RECORDS)
        self._fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))

    def _records(self) -> list[str]:
        folder = self._file(RECORDS)
        return sorted(f.getPath().getName() for f in self._fs.listStatus(folder)) if self._fs.exists(folder) else []

    def runs(self) -> dict[str, list[int]]:
        """The runs that count, by table; a record cut short by a crash doesn't."""
        for name in reversed(self._records()):
            stream = self._fs.open(self._file(RECORDS, name))
            try:
                return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            except ValueError:
                continue
            finally:
                stream.close()
        return {}

    def _rows(self, name: str, runs: list[int]) -> DataFrame:
        folder = f"{self.path}/{name}"
        return self.spark.read.option("basePath", folder).parquet(*[f"{folder}/run={n}" for n in runs])

    def read(self, name: str) -> DataFrame:
        """Each owner's rows of a table as the newest refresh left them."""
        runs = self.runs()
        if name not in runs:
            raise ValueError(f"{self.path} holds no table {name!r}; it has {sorted(set(runs) - {OWNERS})}")
        rows = self._rows(name, runs[name])
        if len(runs[OWNERS]) == 1:
            return rows.drop("run")
        newest = self._rows(OWNERS, runs[OWNERS]).groupBy("owner_id").agg(F.max("run").alias("run"))
        return rows.join(newest, ["owner_id", "run"], "left_semi").drop("run")

    def replace(self, tables: dict[str, DataFrame], owners: DataFrame) -> None:
        """Make the rows of ``owners`` in every one of ``tables`` those given.

        Every refresh names the same tables. They are written side by side, and
        show together. Two refreshes at once can't both succeed: the later one fails.
        """
        runs = self.runs()
        if runs and len(runs[OWNERS]) >= MOST_RUNS:
            runs = self._written({name: self.read(name) for name in runs if name != OWNERS},
                                 self._rows(OWNERS, runs[OWNERS]).select("owner_id"), {})
        self._written(tables, owners, runs)

    def _written(self, tables: dict[str, DataFrame], owners: DataFrame, runs: dict[str, list[int]]) -> dict[str, list[int]]:
        if runs and set(runs) != {*tables, OWNERS}:
            raise ValueError(f"{self.path} holds {sorted(runs)}, not {sorted(tables)}")
        record = 1 + max(map(int, self._records()), default=0)
        run = record << 20 | getrandbits(20)  # another refresh may be writing at the same time
        tables = tables | {OWNERS: owners.select("owner_id").distinct()}
        with ThreadPoolExecutor(WRITERS) as pool:
            list(pool.map(lambda t: t[1].write.parquet(f"{self.path}/{t[0]}/run={run}"), tables.items()))
        runs = {name: [*runs.get(name, []), run] for name in tables}
        stream = self._fs.create(self._file(RECORDS, f"{record:09d}"), False)
        stream.write(json.dumps(runs).encode())
        stream.close()
        return runs
