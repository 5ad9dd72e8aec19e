"""The sleep run: read downloads, quarantine, deduplicate, flatten, store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.operators.sleep import flatten
from lifelog.plans.stores import store_root
from lifelog.session import materialise
from lifelog.sources import store
from lifelog.sources.sleep_downloads import in_window, newest_logs, occurrences, rejects
from lifelog.sources.tables import read_landed
from lifelog.sources.versions import Store

SLEEP_TABLE = "sleep_logs"
REJECT_KEY = ["owner_id", "response_name", "log_id", "reason"]


def load_sleep(spark: SparkSession, responses: DataFrame, target: str, as_of="2024-07-01",
               days: int = 90) -> DataFrame:
    """Replace the stored sleep rows of every owner in ``responses``.

    Malformed logs are appended to ``<target>/sleep_rejects``; the window's
    flattened logs replace the owners' rows in ``<target>/sleep_logs``, which
    is returned and registered as the view ``sleep_logs``.
    """
    occ = occurrences(responses)
    store.append_new(spark, f"{target}/sleep_rejects", rejects(occ), REJECT_KEY)
    rows = flatten(newest_logs(occ)).where(in_window(F.col("date"), as_of, days))
    store.replace_owners(spark, f"{target}/{SLEEP_TABLE}", rows, responses.select("owner_id"))
    table = store.read(spark, f"{target}/{SLEEP_TABLE}")
    table.createOrReplaceTempView(SLEEP_TABLE)
    return table


def sleep_load(spark: SparkSession, root: str, as_of="2024-07-01", days: int = 90) -> DataFrame:
    """The whole sleep run over ``<root>/sleep_responses.parquet``; returns the stored table."""
    target = store_root(spark, root, "sleep")
    return load_sleep(spark, read_landed(spark, root, "sleep_responses"), target, as_of, days)


def refresh_sleep(spark: SparkSession, target: str, responses: DataFrame) -> Store:
    """Bring the stored sleep of all owners up to date with all their downloads.

    The store holds ``clean_sleep`` and ``sleep_rejects``, and in ``downloads``
    what each owner's tables were made from. Only owners with other downloads than
    that are worked on, so a rerun writes nothing.
    """
    stored = Store(spark, target)
    content = F.bit_xor(F.xxhash64("response_name", "fetched_at", "sleep")).alias("content")
    fresh = responses.groupBy("owner_id").agg(F.count("*").alias("n"), content)
    if stored.runs():
        fresh = fresh.join(stored.read("downloads"), ["owner_id", "n", "content"], "left_anti")
    fresh = materialise(fresh)
    if not (stored.runs() and fresh.isEmpty()):
        found = occurrences(responses.join(fresh, "owner_id", "left_semi"))
        stored.replace({"clean_sleep": flatten(newest_logs(found)), "sleep_rejects": rejects(found), "downloads": fresh}, fresh)
    return stored
