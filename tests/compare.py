"""Comparing a Spark result with DuckDB reference SQL over the same Parquet exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("order_extract", "file_drop", "customer_profile", "region_daily", "region_product_daily")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(tables_dir, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        return [d[0] for d in cur.description], cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def _rounded(row, digits: int = 6):
    return tuple(round(v, digits) if isinstance(v, float) else v for v in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """The Spark result and the SQL return the same multiset of rows, column names included."""
    names, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == names, f"columns {spark_df.columns} != {names}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    got_sorted = sorted(got, key=lambda r: _key(_rounded(r)))
    want_sorted = sorted(want, key=lambda r: _key(_rounded(r)))
    for g, w in zip(got_sorted, want_sorted, strict=True):
        assert all(_close(a, b, rel) for a, b in zip(g, w, strict=True)), f"row {g} != {w}"
    return len(got)
