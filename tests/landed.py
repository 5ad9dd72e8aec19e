"""Small folders of landed tables and backup files, made up for the tests."""

from __future__ import annotations

import base64
import io
import json
import os
import zipfile
from datetime import datetime

from pyspark.sql import SparkSession

from lifelog import schemas

PREFS = [{"key": "AUTO_BACKUP_IS_ON", "value": True}, {"key": "LAST_DAYS_IN_ROWS_NUMBER", "value": 3},
         {"key": "DAYS_IN_ROW_LONGEST_CHAIN", "value": 9}, {"key": "LAST_ENTRY_CREATION_TIME", "value": 1704067200000}]


def ms(day: str) -> int:
    """Noon of a day as UTC epoch milliseconds."""
    return int(datetime.fromisoformat(f"{day}T12:00:00+00:00").timestamp() * 1000)


def backup(**collections) -> bytes:
    """A journal backup holding the given collections; the others are empty."""
    doc = {key: [] for key in schemas.COLLECTION_TABLES} | {"prefs": PREFS} | collections
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("backup.journal", base64.b64encode(json.dumps(doc).encode()))
    return buffer.getvalue()


def backup_row(owner: int, name: str, content: bytes, changed: str = "2024-06-30") -> dict:
    return {"path": f"/landing/journal/owner_id={owner}/{name}", "owner_id": owner, "content": content,
            "modification_time": datetime.fromisoformat(changed), "length": len(content)}


def write_landed(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write every landed table under ``folder``, those not given without rows."""
    for name, schema in schemas.LANDED.items():
        rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
