"""The batch rules on hand-made rows: classification, conforming, rollups and the gate."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.channels import DATABASE, FILE
from tallyhouse.functions.dates import parse_iso_date, parse_mixed_date
from tallyhouse.functions.numbers import lenient_decimal, lenient_int, repair_negative
from tallyhouse.operators import conform, quality, rollups
from tests import fixtures


def _summary(spark):
    o, f = fixtures.orders(spark), fixtures.drops(spark)
    return quality.validation_summary(
        [
            quality.channel_summary(quality.classify(o, DATABASE), DATABASE),
            quality.channel_summary(quality.classify(f, FILE), FILE),
        ]
    )


def test_classification_counts(spark):
    rows = {r["source_channel"]: r for r in _summary(spark).collect()}
    assert (rows["mysql"]["total_rows"], rows["mysql"]["valid_rows"], rows["mysql"]["rejected_rows"], rows["mysql"]["dropped_rows"]) == (12, 6, 4, 2)
    assert (rows["csv"]["total_rows"], rows["csv"]["valid_rows"], rows["csv"]["rejected_rows"], rows["csv"]["dropped_rows"]) == (5, 2, 2, 1)
    assert rows[None]["total_rows"] == 17 and rows[None]["rejected_rows"] == 6


def test_gate_fails_on_hand_made_day(spark):
    gate = quality.quality_gate(_summary(spark)).first()
    assert gate["total_rows"] == 17 and gate["rejected_rows"] == 6
    assert gate["reject_pct"] == pytest.approx(100 * 6 / 17)
    assert gate["passed"] is False


@pytest.mark.parametrize(("rejected", "total", "passed"), [(5, 100, True), (6, 100, False), (0, 0, True)])
def test_gate_boundaries(spark, rejected, total, passed):
    summary = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "mysql", total, total - rejected, rejected, 0)],
        "run_date date, source_channel string, total_rows bigint, valid_rows bigint, rejected_rows bigint, dropped_rows bigint",
    )
    gate = quality.quality_gate(summary).first()
    assert gate["passed"] is passed
    assert gate["reject_pct"] == pytest.approx(100 * rejected / total if total else 0.0)


def test_statuses_per_key(spark):
    classified = quality.classify(fixtures.orders(spark), DATABASE)
    got = {(r["txn_id"], r["status"]): r["rows"] for r in quality.status_counts(classified, DATABASE).collect()}
    assert got[("7", "duplicate_order_id")] == 1 and got[("7", "dropped")] == 2
    assert got[("8", "null_required_field")] == 1 and got[("8", "valid")] == 1
    assert got[("5", "null_required_field")] == 1 and got[("6", "null_required_field")] == 1
    assert sum(got.values()) == 12


def test_duplicate_representative_is_first_copy(spark):
    reps = quality.duplicate_representatives(fixtures.drops(spark), FILE).collect()
    assert [(r["txn_id"], r["qty"], r["reject_reason"]) for r in reps] == [("C-3", "1", "duplicate_txn_id")]


def test_region_rollup_of_hand_made_day(spark):
    fact = conform.conformed_sales(fixtures.orders(spark), fixtures.drops(spark))
    got = {r["region"]: (r["total_revenue"], r["total_units"], r["total_transactions"]) for r in rollups.sales_by_region(fact).collect()}
    assert got == {"North": (130.0, 4, 3), "South": (25.5, 7, 2), "East": (5.0, 5, 2), "null": (8.0, 2, 1)}


def test_conformed_values(spark):
    fact = conform.conformed_sales(fixtures.orders(spark), fixtures.drops(spark))
    rows = {(r["source_channel"], r["txn_id"]): r for r in fact.collect()}
    for key in ("1", "2", "3", "4"):
        assert rows[("mysql", key)]["txn_date"] == dt.date(2026, 3, 4)
    assert rows[("mysql", "2")]["quantity"] == 3 and rows[("mysql", "2")]["was_negative_qty"] is True
    nine = rows[("mysql", "9")]
    assert nine["quantity"] is None and nine["was_negative_qty"] is None and nine["txn_date"] is None
    assert ("csv", "1") in rows
    four = rows[("csv", "C-4")]
    assert four["region"] == "null" and four["txn_date"] is None and four["was_negative_qty"] is True


def test_mixed_date_forms(spark):
    texts = ["04/03/2026", "03-04-2026", "04-Mar-2026", "2026-03-04", "2026-3-4", "2026/03/04", "31/02/2026", "TBD",
             " 2026-03-04", "04-mar-2026", "2026-03-04x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_mixed_date("t").alias("d")).collect())
    day = dt.date(2026, 3, 4)
    assert [got[t] for t in texts[:4]] == [day] * 4
    assert all(got[t] is None for t in texts[4:])


def test_iso_date_only(spark):
    df = spark.createDataFrame([("2026-09-03",), ("03/09/2026",), ("2026-09-03 ",), ("2026-02-30",)], "t string")
    got = dict(df.select("t", parse_iso_date("t").alias("d")).collect())
    assert got == {"2026-09-03": dt.date(2026, 9, 3), "03/09/2026": None, "2026-09-03 ": None, "2026-02-30": None}


def test_lenient_numbers(spark):
    texts = ["3.5", "1e2", "two", "12,50", "$30.00", "+4", "12.345", " 7 ", "-0.005", "99999999.994", "99999999.995",
             "0000000012.50", ".5", "１２", "9223372036854775808", "0.0049999", "+12.345"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = {r["t"]: r for r in df.select("t", lenient_int("t", "int").alias("i"), lenient_decimal("t").alias("d")).collect()}
    assert rows["3.5"]["i"] is None and rows["1e2"]["i"] is None and rows["two"]["i"] is None
    assert rows["+4"]["i"] == 4 and rows[" 7 "]["i"] == 7 and rows["１２"]["i"] is None
    assert rows["12.345"]["d"] == Decimal("12.35")
    assert rows["0.0049999"]["d"] == Decimal("0.00") and rows["+12.345"]["d"] == Decimal("12.35")
    assert rows["-0.005"]["d"] == Decimal("-0.01")
    assert rows["12,50"]["d"] is None and rows["$30.00"]["d"] is None and rows["1e2"]["d"] is None
    assert rows["99999999.994"]["d"] == Decimal("99999999.99") and rows["99999999.995"]["d"] is None
    assert rows["0000000012.50"]["d"] == Decimal("12.50") and rows[".5"]["d"] == Decimal("0.50")
    big = spark.createDataFrame([("9223372036854775808",), ("9223372036854775807",)], "t string")
    assert [r[0] for r in big.select(lenient_int("t", "bigint")).collect()] == [None, 9223372036854775807]


def test_repair_negative(spark):
    df = spark.createDataFrame([(-3,), (0,), (5,), (None,), (-(2**31),)], "q int")
    repaired, negative = repair_negative("q")
    got = {r[0]: (r[1], r[2]) for r in df.select("q", repaired, negative).collect()}
    assert got == {-3: (3, True), 0: (0, False), 5: (5, False), None: (None, None), -(2**31): (None, True)}


def test_revenue_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("0.10"))] * 10, "quantity int, unit_price decimal(10,2)")
    fact = df.withColumn("run_date", F.lit(dt.date(2026, 1, 1)))
    total = rollups.rollup_by(fact, ()).first()["revenue_exact"]
    assert total == Decimal("3.00")


def test_rollups_agree(spark):
    fact = conform.conformed_sales(fixtures.orders(spark), fixtures.drops(spark))
    by_region = rollups.sales_by_region(fact).agg(F.sum("total_revenue"), F.sum("total_units")).first()
    by_product = rollups.sales_by_product(fact).agg(F.sum("total_revenue"), F.sum("total_units_sold")).first()
    totals = rollups.batch_totals(fact).first()
    assert by_region[0] == pytest.approx(by_product[0]) == pytest.approx(totals["total_revenue"])
    assert by_region[1] == by_product[1]


def test_top_k_keeps_all_when_fewer(spark):
    fact = conform.conformed_sales(fixtures.orders(spark), fixtures.drops(spark))
    ranked = rollups.top_k_products(rollups.sales_by_product(fact), 10).orderBy("position").collect()
    assert [r["product_name"] for r in ranked] == ["Nut", "Bolt"]
    assert [r["position"] for r in ranked] == [1, 2]


def test_rows_are_dealt_by_key_before_they_are_grouped(spark):
    """Tasks that read a file keep no groups, whose memory would follow the size of the file."""
    orders, drops = fixtures.orders(spark), fixtures.drops(spark)
    for grouped in (quality.unique_key_rows(orders, DATABASE), quality.key_groups(drops, FILE)):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]
