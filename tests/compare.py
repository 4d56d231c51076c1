"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("readings", "places", "states", "landing_files", "landing_lines")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        if abs(v) < 1e-6:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(df: DataFrame, sql: str, data_dir: str, digits: int = 9,
                ordered: bool = False) -> None:
    """Same columns and the same multiset of rows (floats to ``digits`` significant
    digits; NaN equals NaN; None equals only None)."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = df.collect()
    assert len(actual) == len(expected), (len(actual), len(expected))
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in actual]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
        assert a == e
        return
    a, e = normalised(actual, digits), normalised(expected, digits)
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatches, mismatches[:5]
