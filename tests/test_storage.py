"""Round trips through the raw zone, stages, reports and warehouse tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.schemas import FILE_DROP_COLUMNS, FILE_DROP_SCHEMA, ORDER_SOURCE_SCHEMA, REGION_DAILY_SCHEMA
from tallyhouse.sources import stages, text_files, warehouse

# Made-up texts that stress the CSV format: separators, quotes, backslashes,
# the NULL marker itself, line breaks, empty text and surrounding spaces.
AWKWARD = ["a\nb", "\r\n", "\\n", "\\\n", "\\\\\\r\n\\", "a,b", '"quoted"', " padded ", "", "\\N", "back\\slash", "\\\\N", "tab\there", "ünï"]


def test_extract_round_trip_keeps_every_value(spark, tmp_path):
    ts = dt.datetime(2026, 1, 1, 7, 51, 13, 513790)
    rows = [(i, i, t, t, i, Decimal("1.25"), t, ts) for i, t in enumerate(AWKWARD)]
    rows.append((None, None, None, None, None, None, None, None))
    df = spark.createDataFrame(rows, ORDER_SOURCE_SCHEMA)
    path = str(tmp_path / "extract")
    text_files.land_extract(df, path)
    back = text_files.read_headerless_extract(spark, path, ORDER_SOURCE_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_header_csv_round_trip_and_positional_names(spark, tmp_path):
    rows = [(t, *(f"{t}{i}" for i in range(6))) for t in AWKWARD] + [tuple([None] * 7)]
    df = spark.createDataFrame(rows, FILE_DROP_SCHEMA).toDF("a", "b", "c", "d", "e", "f", "g")
    path = str(tmp_path / "drop")
    text_files.write_header_csv(df, path)
    back = text_files.read_header_csv(spark, path, FILE_DROP_COLUMNS)
    assert back.columns == list(FILE_DROP_COLUMNS)
    assert sorted(back.collect(), key=str) == sorted(df.toDF(*FILE_DROP_COLUMNS).collect(), key=str)


def test_delivered_file_with_line_breaks_in_fields(spark, tmp_path):
    (tmp_path / "drop.csv").write_text('id,cust,item,region,qty,price,date\n1,2,"two\nlines \\n",,"",6,7\n')
    read = text_files.read_delivered_csv(spark, str(tmp_path / "drop.csv"), FILE_DROP_COLUMNS)
    assert [tuple(r) for r in read.collect()] == [("1", "2", "two\nlines \\n", None, None, "6", "7")]


@pytest.mark.parametrize("line", ["1,2,3,4,5,6,7,8", "1,2,3,4,5,6"])
def test_wrong_field_count_fails(spark, tmp_path, line):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "part-0.csv").write_text("txn_id,cust_id,item,region,qty,price,txn_date\n1,2,3,4,5,6,7\n" + line + "\n")
    with pytest.raises(Exception):
        text_files.read_header_csv(spark, str(folder), FILE_DROP_COLUMNS).collect()
    with pytest.raises(Exception):
        text_files.read_header_csv(spark, str(folder), FILE_DROP_COLUMNS).select("txn_id").collect()


def test_stage_replaced_and_read_by_name(spark, tmp_path):
    path = str(tmp_path / "stage" / "run_date=2026-01-01")
    stages.write_stage(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    stages.write_stage(spark.createDataFrame([("y", 2), ("z", 3)], "b string, a int"), path)
    assert stages.read_stage(spark, path, ["a", "b"]).orderBy("a").collect() == [(2, "y"), (3, "z")]
    with pytest.raises(Exception):
        stages.read_stage(spark, str(tmp_path / "stage" / "run_date=2026-01-02")).collect()


def test_report_is_one_file_in_order(spark, tmp_path):
    df = spark.createDataFrame(
        [(f"p{i}", float(i % 7), i, "2026-01-01") for i in range(50)] + [("a,\"b\"", None, 1, "2026-01-01")],
        "product_name string, total_revenue double, total_units_sold bigint, txn_date string",
    ).repartition(5)
    path = str(tmp_path / "report")
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()]
    text_files.export_report(df, path, order)
    text_files.export_report(df, path, order)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    from tallyhouse.schemas import PRODUCT_DAILY_SCHEMA

    back = text_files.read_report(spark, path, PRODUCT_DAILY_SCHEMA).collect()
    expected = df.orderBy(*order).collect()
    assert [r["line_no"] for r in back] == list(range(1, 52))
    assert [tuple(r)[1:] for r in back] == [tuple(r) for r in expected]


def _table(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    warehouse.ensure_partitioned_table(spark, name, REGION_DAILY_SCHEMA, location=str(tmp_path / name))
    return name


def test_overwrite_partition_spares_other_dates(spark, tmp_path):
    t = _table(spark, tmp_path)
    rows = [("North", 1.0, 1, 1, "2026-01-01"), ("North", 1.0, 1, 1, "2026-01-01"), ("South", 2.0, 2, 2, "2026-01-02")]
    warehouse.append_rows(spark, spark.createDataFrame(rows, REGION_DAILY_SCHEMA), t)
    new = spark.createDataFrame([("East", 5.0, 5, 5, "ignored")], REGION_DAILY_SCHEMA)
    for _ in range(2):
        warehouse.overwrite_partition(spark, new, t, "2026-01-01")
    got = sorted(tuple(r) for r in spark.table(t).collect())
    assert got == [("East", 5.0, 5, 5, "2026-01-01"), ("South", 2.0, 2, 2, "2026-01-02")]
    warehouse.overwrite_partition(spark, new.limit(0), t, "2026-01-02")
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [("East", 5.0, 5, 5, "2026-01-01")]


def test_ensure_leaves_existing_rows(spark, tmp_path):
    t = _table(spark, tmp_path)
    warehouse.append_rows(spark, spark.createDataFrame([("N", 1.0, 1, 1, "2026-01-01")], REGION_DAILY_SCHEMA), t)
    cols = warehouse.ensure_partitioned_table(spark, t, REGION_DAILY_SCHEMA).collect()
    assert [(c["position"], c["column_name"], c["is_partition"]) for c in cols][-1] == (5, "txn_date", True)
    assert spark.table(t).count() == 1


def test_scan_prunes_partitions(spark, tmp_path):
    t = _table(spark, tmp_path)
    rows = [("N", float(d), 1, 1, f"2026-01-{d:02d}") for d in range(1, 11)]
    warehouse.append_rows(spark, spark.createDataFrame(rows, REGION_DAILY_SCHEMA), t)
    scan = warehouse.scan_partitions(spark, t, "2026-01-03", "2026-01-05")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_date" in plan and "2026-01-03" in plan
    assert sorted(r["txn_date"] for r in scan.collect()) == ["2026-01-03", "2026-01-04", "2026-01-05"]
    flat = warehouse.copy_unpartitioned(spark, t, f"{t}_flat", str(tmp_path / f"{t}_flat"))
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, spark.table(t).collect()))


def test_missing_drop_is_empty(spark, tmp_path):
    from tallyhouse.plans.config import csv_drop_source

    read = csv_drop_source(lambda day: str(tmp_path / f"{day:%Y-%m-%d}.csv"))
    assert read(spark, dt.date(2026, 2, 3)).count() == 0
    (tmp_path / "2026-02-04.csv").write_text("txn_id,cust_id,item,region,qty,price,txn_date\nC-1,1,Nut,East,1,2.00,2026-02-04\n")
    assert read(spark, dt.date(2026, 2, 4)).count() == 1
