"""Properties of validation and rollups on generated rows, checked against a plain-Python model.

The generated rows are made up: small pools of ids, customers, regions and
date texts, so that repeated keys, NULLs and sentinels are frequent.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.channels import DATABASE
from tallyhouse.operators import conform, quality, rollups
from tests import fixtures

DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
row = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from([10, 11, None]),
    st.sampled_from(["Bolt", "Nut ", None]),
    st.sampled_from(["North", " null ", "\\N", "East ", None]),
    st.sampled_from([-2, 0, 3, None]),
    st.sampled_from([Decimal("1.50"), Decimal("-0.25"), None]),
    st.sampled_from(["2026-01-01", "01/01/2026", "2026-1-1", None]),
    st.sampled_from(DAYS),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model(rows):
    """Expected (total, valid, rejected, dropped) per date, and the valid keys."""
    out = {d: [0, 0, 0, 0] for d in {r[7] for r in rows}}
    passing = Counter()
    for r in rows:
        out[r[7]][0] += 1
        sentinel = r[3] is not None and r[3].strip(" ").lower() in ("null", "\\n")
        if r[0] is None or r[1] is None or r[2] is None or r[3] is None or sentinel:
            out[r[7]][2] += 1
        else:
            passing[(r[7], r[0])] += 1
    valid = set()
    for (d, key), n in passing.items():
        if n == 1:
            out[d][1] += 1
            valid.add((d, key))
        else:
            out[d][2] += 1
            out[d][3] += n - 1
    return {d: tuple(v) for d, v in out.items()}, valid


def _orders(spark, rows, partitions):
    df = spark.createDataFrame([(*r[:7], fixtures.TS, r[7]) for r in rows], fixtures.ORDER_ARCHIVE)
    return df.repartition(partitions)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25), partitions=st.integers(1, 5))
def test_summary_matches_model(spark, rows, partitions):
    expected, valid = model(rows)
    classified = quality.classify(_orders(spark, rows, partitions), DATABASE)
    summary = quality.channel_summary(classified, DATABASE).collect()
    got = {r["run_date"]: (r["total_rows"], r["valid_rows"], r["rejected_rows"], r["dropped_rows"]) for r in summary}
    assert got == expected
    for t, v, rej, drop in got.values():
        assert t == v + rej + drop
    counts = quality.status_counts(classified, DATABASE).collect()
    assert sum(r["rows"] for r in counts) == len(rows)
    keys = [(r["run_date"], r["order_id"]) for r in quality.unique_key_rows(_orders(spark, rows, partitions), DATABASE).collect()]
    assert sorted(keys) == sorted(valid)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25), partitions=st.integers(1, 5))
def test_rollups_agree_and_ignore_partitioning(spark, rows, partitions):
    empty = spark.createDataFrame([], fixtures.FILE_ARCHIVE)
    fact = conform.conformed_sales(_orders(spark, rows, partitions), empty)
    one = conform.conformed_sales(_orders(spark, rows, 1), empty)
    by_region = sorted(map(tuple, rollups.sales_by_region(fact).collect()), key=str)
    assert by_region == sorted(map(tuple, rollups.sales_by_region(one).collect()), key=str)
    totals = {r["run_date"].isoformat(): r for r in rollups.batch_totals(fact).collect()}
    for name, df in (
        ("region", rollups.sales_by_region(fact)),
        ("product", rollups.sales_by_product(fact)),
        ("region_product", rollups.sales_by_region_product(fact)),
    ):
        sums = {}
        for r in df.collect():
            sums.setdefault(r["txn_date"], Decimal(0))
            if r["total_revenue"] is not None:
                sums[r["txn_date"]] += Decimal(str(r["total_revenue"]))
        for day, total in sums.items():
            assert abs(float(total) - totals[day]["total_revenue"]) < 1e-6, name
