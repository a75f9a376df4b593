"""Compare a Spark DataFrame with a DuckDB query over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("regions", "object_listing", "fire_rows", "weather_docs", "fetch_responses")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _plain(value):
    """Timestamps as naive UTC, decimals as floats; everything else as is."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if value is not None and not isinstance(value, (bool, int, float, str, dt.date)) and hasattr(value, "__float__"):
        return float(value)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (2, round(v, 6)))
        else:
            key.append((3, v))
    return key


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, rel: float = 1e-9):
    """The Spark result and the SQL result hold the same rows (as multisets) and columns.

    Floats are compared with a relative tolerance, since sums taken in a
    different order differ in the last bits.
    """
    columns, expected = duckdb_rows(root, sql)
    assert list(df.columns) == columns, f"columns differ: {df.columns} vs {columns}"
    got = sorted((tuple(_plain(v) for v in r) for r in spark_rows(df)), key=_sort_key)
    want = sorted((tuple(_plain(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row {g} differs from {w}"
