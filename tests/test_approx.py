"""Approximate reports against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import bisect
import os

from tallyhouse.plans import reports
from tallyhouse.plans.reference_sql import reference_sql
from tests.compare import duckdb_rows

SALES = "SELECT run_date, txn_id, customer_id, product_name, region, quantity, unit_price, txn_date, was_negative_qty, source_channel\nFROM sales"
REVENUE = "SELECT run_date, source_channel, txn_id, revenue FROM sales_rev"


def _folder(tables_small: str) -> str:
    return os.path.join(os.path.dirname(tables_small), "sf0.01")


def test_revenue_quantiles_within_rank_error(spark, tables_small):
    folder = _folder(tables_small)
    sql = reference_sql("line_revenue").replace(
        REVENUE,
        "SELECT product_name, list(CAST(revenue AS DOUBLE) ORDER BY revenue) FROM sales_rev "
        "WHERE revenue IS NOT NULL GROUP BY product_name",
    )
    _, lists = duckdb_rows(folder, sql)
    values = dict(lists)
    rows = reports.approx_revenue_quantiles_by_product(spark, folder).collect()
    assert {r["product_name"] for r in rows} == set(values)
    for r in rows:
        v = values[r["product_name"]]
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = bisect.bisect_left(v, got), bisect.bisect_right(v, got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
