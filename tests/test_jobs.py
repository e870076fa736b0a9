"""The daily batch end to end: gate, idempotency, resumption, merging and backfill on hand-made days."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.channels import DATABASE, FILE
from tallyhouse.operators import conform, intake, quality
from tallyhouse.operators.corrections import CORRECTIONS
from tallyhouse.plans import daily, merge
from tallyhouse.plans.config import BatchConfig, Warehouse, archived_sources
from tallyhouse.schemas import REGION_DAILY_SCHEMA, REGION_PRODUCT_DAILY_SCHEMA
from tallyhouse.sources import warehouse
from tallyhouse.sources.zones import Zones
from tests import fixtures

GOOD = dt.date(2026, 3, 5)
BAD = fixtures.RUN
GOOD_ROWS = [
    (100, 1, "Bolt", "North", 2, Decimal("10.00"), "2026-03-05"),
    (101, 2, "Nut", " South", 3, Decimal("1.50"), "05/03/2026"),
    (102, 3, "Nut", "South", -1, Decimal("4.00"), "2026-03-01"),
]
HISTORY = [
    ("North", 1.0, 1, 1, "2026-03-01"),
    ("North", 1.0, 1, 1, "2026-03-01"),
    ("West", 9.0, 9, 9, BAD.isoformat()),
    ("West", 7.0, 7, 7, GOOD.isoformat()),
]


@pytest.fixture()
def setup(spark, tmp_path):
    orders = fixtures.orders(spark).unionByName(fixtures.orders(spark, GOOD_ROWS, GOOD))
    drops = fixtures.drops(spark)
    database = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/warehouse'")
    cfg = BatchConfig(zones=Zones(str(tmp_path / "zones")), warehouse=Warehouse(database))
    daily.ensure_tables(spark, cfg)
    warehouse.append_rows(spark, spark.createDataFrame(HISTORY, REGION_DAILY_SCHEMA), cfg.warehouse.region_table)
    rp = [("West", "Bolt", 9.0, 9, BAD.isoformat())]
    warehouse.append_rows(spark, spark.createDataFrame(rp, REGION_PRODUCT_DAILY_SCHEMA), cfg.warehouse.region_product_table)
    return cfg, archived_sources(orders, drops), orders, drops


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_passing_day_replaces_only_its_date(spark, setup):
    cfg, sources, _, _ = setup
    once = _rows(daily.daily_run(spark, cfg, sources, GOOD))
    twice = _rows(daily.daily_run(spark, cfg, sources, GOOD))
    assert once == twice
    good = [r for r in once if r[4] == GOOD.isoformat()]
    assert sorted(good) == [("North", 20.0, 2, 1, "2026-03-05"), ("South", 8.5, 4, 2, "2026-03-05")]
    assert [r for r in once if r[4] != GOOD.isoformat()] == sorted([tuple(h) for h in HISTORY if h[4] != GOOD.isoformat()], key=str)


def test_run_log_holds_what_the_set_based_log_computes(spark, setup):
    cfg, sources, orders, drops = setup
    summary = quality.validation_summary([quality.channel_summary(quality.classify(x, ch), ch) for x, ch in ((orders, DATABASE), (drops, FILE))])
    expected = _rows(intake.run_log(summary, conform.conformed_sales(orders, drops)))
    daily.daily_run(spark, cfg, sources, GOOD)
    daily.daily_run(spark, cfg, sources, GOOD, start_at="aggregate")
    with pytest.raises(daily.QualityGateFailed):
        daily.daily_run(spark, cfg, sources, BAD)
    logs = [daily.read_run_log(spark, cfg, day) for day in (GOOD, BAD)]
    assert _rows(logs[0].unionByName(logs[1])) == expected
    assert (GOOD, "validate", "csv", "total_rows", 0.0) in expected and (GOOD, "aggregate", None, "total_revenue", 28.5) in expected
    assert len(expected) == 16 + 9


def test_failing_gate_stops_and_keeps_tables(spark, setup):
    cfg, sources, _, _ = setup
    before = _rows(spark.table(cfg.warehouse.region_table))
    with pytest.raises(daily.QualityGateFailed):
        daily.daily_run(spark, cfg, sources, BAD)
    assert _rows(spark.table(cfg.warehouse.region_table)) == before
    counts = {(r["source_channel"], r["reject_reason"]): r["rows"] for r in daily.read_quarantine(spark, cfg, BAD).collect()}
    assert counts == {
        ("mysql", "null_required_field"): 3,
        ("mysql", "duplicate_order_id"): 1,
        ("csv", "null_required_field"): 1,
        ("csv", "duplicate_txn_id"): 1,
    }
    assert not os.path.exists(cfg.zones.validated("mysql", BAD))


@pytest.mark.parametrize("stage", daily.STAGES[1:])
def test_resume_from_any_stage_equals_clean_run(spark, setup, stage):
    """The stopped run starts from the original history and leaves the stage it died in half written."""
    cfg, sources, _, _ = setup
    before = _rows(spark.table(cfg.warehouse.region_table))
    daily.daily_run(spark, cfg, sources, GOOD, stop_after=daily.STAGES[daily.STAGES.index(stage) - 1])
    halves = {"validate": cfg.zones.validated("mysql", GOOD), "transform": cfg.zones.transformed(GOOD), "aggregate": cfg.zones.aggregated("by_region", GOOD)}
    if stage in halves:
        spark.createDataFrame([("half", "written")], "region string, product_name string").write.mode("overwrite").parquet(halves[stage])
    if stage != "load_region_product":
        assert _rows(spark.table(cfg.warehouse.region_table)) == before
    resumed = _rows(daily.daily_run(spark, cfg, sources, GOOD, start_at=stage))
    other_days = [r for r in before if r[4] != GOOD.isoformat()]
    assert resumed == sorted([*other_days, ("North", 20.0, 2, 1, GOOD.isoformat()), ("South", 8.5, 4, 2, GOOD.isoformat())], key=str)
    products = [r for r in _rows(spark.table(cfg.warehouse.region_product_table)) if r[4] == GOOD.isoformat()]
    assert products == [("North", "Bolt", 20.0, 2, GOOD.isoformat()), ("South", "Nut", 8.5, 4, GOOD.isoformat())]


@pytest.mark.parametrize("validated", [False, True])
def test_later_stages_refuse_rows_that_have_not_passed_the_gate(spark, setup, validated):
    cfg, sources, orders, drops = setup
    daily.daily_run(spark, cfg, sources, GOOD)
    before = _rows(spark.table(cfg.warehouse.region_table))
    bad = dataclasses.replace(sources, orders=lambda spark, day: sources.orders(spark, day).withColumn("region", F.lit(None).cast("string")))
    if validated:
        with pytest.raises(daily.QualityGateFailed):
            daily.daily_run(spark, cfg, bad, GOOD)
    else:
        daily.daily_run(spark, cfg, bad, GOOD, stop_after="land")
    with pytest.raises(RuntimeError):
        daily.daily_run(spark, cfg, bad, GOOD, start_at="transform")
    assert _rows(spark.table(cfg.warehouse.region_table)) == before


def test_corrected_rows_pass_the_gate(spark, setup):
    """Correcting both copies of order 8 makes them duplicates; a correction without a match changes nothing."""
    cfg, sources, _, _ = setup
    cfg = dataclasses.replace(cfg, max_reject_pct=20.0)
    before = _rows(spark.table(cfg.warehouse.region_table))
    fixes = [
        ("mysql", "5", "customer_id", "99"),
        ("mysql", "6", "region", "East"),
        ("mysql", "8", "region", "East"),
        ("csv", "C-2", "cust_id", "5"),
        ("csv", "c-3", "region", "North"),
        ("mysql", "1", "no_such_column", "x"),
    ]
    with pytest.raises(daily.QualityGateFailed):
        daily.rerun_with_corrections(spark, cfg, sources, BAD, spark.createDataFrame(fixes[4:], CORRECTIONS))
    assert _rows(spark.table(cfg.warehouse.region_table)) == before
    after = _rows(daily.rerun_with_corrections(spark, cfg, sources, BAD, spark.createDataFrame(fixes, CORRECTIONS)))
    day = BAD.isoformat()
    assert [r for r in after if r[4] == day] == [("East", 1.0, 1, 2, day), ("North", 131.0, 5, 4, day), ("South", 26.5, 8, 3, day), ("null", 8.0, 2, 1, day)]
    assert [r for r in after if r[4] != day] == [r for r in before if r[4] != day]
    rejects = {(r["source_channel"], r["reject_reason"]): r["rows"] for r in daily.read_quarantine(spark, cfg, BAD).collect()}
    assert rejects == {("mysql", "duplicate_order_id"): 2, ("csv", "duplicate_txn_id"): 1}


def test_empty_day_passes_and_clears_date(spark, setup):
    cfg, sources, _, _ = setup
    empty_day = dt.date(2026, 3, 1)
    after = _rows(daily.daily_run(spark, cfg, sources, empty_day))
    assert [r for r in after if r[4] == "2026-03-01"] == []
    assert daily.load_summary(spark, cfg, empty_day).collect()[0]["rows"] == 0


def test_merge_is_idempotent_and_skips_failing_dates(spark, setup):
    cfg, _, orders, drops = setup
    first = merge.merge_runs_into_warehouse(spark, cfg, orders, drops)
    assert first.failed_dates == [BAD.isoformat()] and first.passed_dates == [GOOD.isoformat()]
    once = _rows(first.region_daily)
    twice = _rows(merge.merge_runs_into_warehouse(spark, cfg, orders, drops).region_daily)
    assert once == twice
    assert ("West", 9.0, 9, 9, BAD.isoformat()) in once
    assert sorted(r for r in once if r[4] == GOOD.isoformat()) == [("North", 20.0, 2, 1, "2026-03-05"), ("South", 8.5, 4, 2, "2026-03-05")]


def test_backfill_matches_merge(spark, setup, tmp_path):
    cfg, sources, orders, drops = setup
    result = daily.backfill_run_dates(spark, cfg, sources, BAD, GOOD)
    assert result.failed_dates == [BAD.isoformat()]
    backfilled = _rows(result.region_daily)
    assert backfilled == _rows(merge.merge_runs_into_warehouse(spark, cfg, orders, drops).region_daily)


def test_set_based_backfill_matches_replay(spark, setup, tmp_path):
    cfg, sources, orders, drops = setup
    result = merge.backfill_range(spark, cfg, orders, drops, dt.date(2026, 3, 1), GOOD)
    assert result.failed_dates == [BAD.isoformat()]
    rows = _rows(result.region_daily)
    assert [r for r in rows if r[4] == "2026-03-01"] == []
    assert ("West", 9.0, 9, 9, BAD.isoformat()) in rows
    replay = daily.backfill_run_dates(spark, cfg, sources, dt.date(2026, 3, 1), GOOD)
    assert _rows(replay.region_daily) == rows
    counts = {(r["source_channel"], r["reject_reason"]): r["rows"] for r in daily.read_quarantine(spark, cfg, BAD).collect()}
    assert counts[("mysql", "duplicate_order_id")] == 1
