"""Where the jobs keep their stored tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from lifelog.session import work_dir

# Layout of the stored tables; a new layout gets new folders instead of mixing schemas.
STORE_LAYOUT = "v5"


def store_root(spark: SparkSession, root: str, label: str) -> str:
    """The stored tables that a job of kind ``label`` derives from the inputs at ``root``.

    It lies in the shared folder; one input folder always maps to the same
    store, so a rerun finds what the previous run wrote.
    """
    token = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "store", STORE_LAYOUT, label, token)
