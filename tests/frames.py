"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from lifelog.sources.tables import table_path

TABLES = ["journal_entries", "journal_moods", "journal_tag_groups", "journal_tags", "journal_goals",
          "goal_checkins", "journal_prefs", "backup_files", "sleep_responses"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            if not isinstance(x, tuple) else (False, "t", str(x))
                                            for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, _rows(df.toPandas())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), _rows(pdf)


def assert_same(df, con, sql: str):
    cols, got = spark_rows(df)
    ocols, want = duck_rows(con, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in ocols], (cols, ocols)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}")
