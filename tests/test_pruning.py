"""Warehouse reports read only the partitions their date predicates select."""

from __future__ import annotations

import datetime as dt
from tallyhouse.sources import warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_table_columns(spark, tables_small):
    from tallyhouse.plans import runs

    rows = [tuple(r) for r in runs.ensure_partitioned_table(spark, tables_small).orderBy("position").collect()]
    assert rows == [
        (1, "region", "string", False),
        (2, "total_revenue", "double", False),
        (3, "total_units", "bigint", False),
        (4, "total_transactions", "bigint", False),
        (5, "txn_date", "string", True),
    ]
