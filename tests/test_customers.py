"""Customer and intake reports on a few hand-worked rows, made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.operators import customers, intake, rollups
from tests import fixtures


def day(month: int, day_of_month: int = 1) -> dt.date:
    return dt.date(2026, month, day_of_month)


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        (day(5), "1", 1, "Bolt", 2, "10.00", day(1, 5)),
        (day(5), "2", 1, "Nut", 1, "5.00", day(1, 5)),
        (day(6), "1", 1, "Bolt", 2, "10.00", day(1, 5)),
        (day(5), "3", 2, "Bolt", 1, "10.00", day(1, 31)),
        (day(5), "4", 2, "Nut", 1, None, day(3, 1)),
        (day(5), "5", 3, "Nut", 4, "5.00", day(3, 2)),
        (day(5), "6", None, "Saw", 1, "99.00", day(3, 2)),
        (day(5), "7", 4, "Saw", 1, None, None),
    ]
    typed = [(*r[:5], Decimal(r[5]) if r[5] else None, r[6]) for r in rows]
    return spark.createDataFrame(
        typed, "run_date date, txn_id string, customer_id long, product_name string, quantity int, unit_price decimal(10,2), txn_date date"
    )


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cohorts(fact):
    assert rows_of(customers.customer_retention_cohorts(fact)) == [(day(1), 0, 2, 1.0), (day(1), 2, 1, 0.5), (day(3), 0, 1, 1.0)]


def test_segments(spark, fact):
    profiles = spark.createDataFrame([(1, "Ann", " Retail"), (2, "Bo", "Retail "), (3, "Cy", " ")], "customer_id long, customer_name string, segment string")
    found = {r["segment"]: tuple(r)[1:] for r in customers.revenue_by_customer_segment(fact, profiles).collect()}
    assert found == {"Retail": (2, 55.0, 55 / 75, 1, "Ann", 45 / 55), None: (2, 20.0, 20 / 75, 3, "Cy", 1.0)}


@pytest.mark.parametrize("part", [1, 2, 256])
def test_products_bought_together(spark, fact, part):
    """Four baskets: Bolt and Nut, Bolt, Nut, Nut. Small parts split even these baskets."""
    assert rows_of(customers.products_bought_together(fact, part)) == [("Bolt", "Nut", 1, 1 * 4 / (2 * 3))]
    many = spark.createDataFrame([(1, day(1), f"p{i}") for i in range(7)], "customer_id long, txn_date date, product_name string")
    assert len(rows_of(customers.products_bought_together(many, part))) == 21


def test_sales_never_loaded(spark):
    """One date fails its gate; a second one passes and loads order 1, which the first date held too."""
    good = [(i, 1, "Bolt", "North", 1, Decimal("1.00"), "x") for i in [1, *range(50, 80)]]
    orders = fixtures.orders(spark).unionByName(fixtures.orders(spark, good, day(3, 9)))
    found = {r["txn_id"]: tuple(r)[2:] for r in intake.sales_never_loaded(orders, fixtures.drops(spark, [])).collect()}
    run = fixtures.RUN
    assert found == {
        "2": ("gate_failed", run, run, 1, 16.5),
        "3": ("gate_failed", run, run, 1, 100.0),
        "4": ("gate_failed", run, run, 1, 9.0),
        "5": ("null_required_field", run, run, 1, 1.0),
        "6": ("null_required_field", run, run, 1, 1.0),
        "7": ("duplicate_order_id", run, run, 3, 7.0),
        "8": ("gate_failed", run, run, 2, 5.0),
        "9": ("gate_failed", run, run, 1, None),
    }


def test_customer_value_scores(spark, fact):
    """Sale 1 is seen on two run dates and counts once; customer 4's day and revenue are unknown."""
    assert rows_of(customers.customer_value_scores(fact.selectExpr("*", "'csv' AS source_channel"))) == [
        (1, day(1, 5), 2, 25.0, 2, 3, 4),
        (2, day(3, 1), 2, 10.0, 3, 3, 2),
        (3, day(3, 2), 1, 20.0, 4, 1, 3),
        (4, None, 1, None, 1, 1, 1),
    ]


@pytest.mark.parametrize("ranges", [2, 3, 200])
def test_scores_match_ranks(spark, monkeypatch, ranges):
    """Many customers, a third of them alike: scores follow from counting the smaller values, however values are cut."""
    monkeypatch.setattr(customers, "RANGES", ranges)
    spent = {c: 7 if c % 3 == 0 else c * 37 % 101 for c in range(200)}
    rows = [(day(5), "csv", str(c), c, 1, Decimal(v), day(1)) for c, v in spent.items()]
    sales = spark.createDataFrame(
        rows, "run_date date, source_channel string, txn_id string, customer_id long, quantity int, unit_price decimal(10,2), txn_date date"
    )
    found = {r["customer_id"]: r["revenue_score"] for r in customers.customer_value_scores(sales).collect()}
    assert found == {c: 1 + 5 * sum(o < v for o in spent.values()) // len(spent) for c, v in spent.items()}


def test_suspicious_prices(spark):
    """Usual price 10.005; exactly three times a usual price is not listed, one cent more is."""
    prices = [("Bolt", p) for p in ("10.00", "10.01", "30.01", "30.02", "3.33", "-1.00")] + [("Nut", p) for p in ("1.00", "1.00", "3.00", None)]
    rows = [(day(5), "csv", str(i), name, 2, Decimal(p) if p else None) for i, (name, p) in enumerate([*prices, ("Saw", "0.00")])]
    sales = spark.createDataFrame(
        rows, "run_date date, source_channel string, txn_id string, product_name string, quantity int, unit_price decimal(10,2)"
    )
    found = [(r["txn_id"], r["usual_price"], r["revenue_effect"]) for r in rollups.suspicious_prices(sales).orderBy("txn_id").collect()]
    assert found == [("10", None, None), ("4", 10.01, -13.36), ("5", 10.01, -22.02)]


def test_incomplete_intake_days(spark):
    """The file channel delivers 4 rows, nothing, 1 row, then 9; the database channel only one row on the first day."""
    files = [(day(1, d),) for d, n in ((1, 4), (3, 1), (4, 9)) for _ in range(n)]
    found = intake.incomplete_intake_days(
        spark.createDataFrame([(day(1, 1),), (None,)], "run_date date"), spark.createDataFrame(files, "drop_date date")
    )
    assert rows_of(found.where("source_channel = 'csv'").drop("source_channel")) == [
        (day(1, 1), 4, None, "ok"),
        (day(1, 2), 0, 4.0, "missing"),
        (day(1, 3), 1, 4.0, "low"),
        (day(1, 4), 9, 2.5, "high"),
    ]
    assert found.where("source_channel = 'mysql' AND status = 'missing'").count() == 3
    assert intake.incomplete_intake_days(spark.createDataFrame([], "run_date date"), spark.createDataFrame([], "drop_date date")).count() == 0


def test_latest_sales_are_found_without_sorting(spark, fact):
    scores = customers.customer_value_scores(fact.selectExpr("*", "'csv' AS source_channel"))
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
