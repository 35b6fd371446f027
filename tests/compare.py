"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ("raw_deals", "raw_products", "feed_payloads", "ingestion_runs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: DataFrame, sql: str, folder: str, drop: tuple[str, ...] = (), rel: float = 1e-9) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows."""
    con = duck(folder)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    keep = [c for c in expected_cols if c not in drop]
    assert [c for c in actual.columns if c not in drop] == keep, (actual.columns, expected_cols)
    idx = [expected_cols.index(c) for c in keep]
    expected = [tuple(r[i] for i in idx) for r in expected]
    got = [tuple(_norm(v) for v in r) for r in actual.select(*keep).collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        for c, a, b in zip(keep, g, e):
            assert _same(a, b, rel), f"column {c}: {a!r} != {b!r}\n got row {g}\n expected {e}"
    return len(got)
