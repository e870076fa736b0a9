"""Batch jobs run against a folder of exported tables.

Single-stage jobs run their stage on any date, failing gate or not (the
gate is computed and logged); the daily run, its resumption and the
backfill enforce it. Each function restores the folder's warehouse history into a fresh run
folder under the session's shared scratch area (``spark.checkpoint.dir``),
replays the raw channels as that day's sources, runs the job and returns
what it left behind, read back from storage. Single-date jobs default to the
last loaded date, the date a re-run replaces.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import DATABASE
from tallyhouse.operators import conform, quality, rollups
from tallyhouse.plans import daily, merge
from tallyhouse.plans.config import BatchConfig
from tallyhouse.plans.tables import TableFolder, fresh_run
from tallyhouse.schemas import (
    FILE_DROP_COLUMNS,
    ORDER_SOURCE_COLUMNS,
    ORDER_SOURCE_SCHEMA,
    REGION_DAILY_SCHEMA,
    REGION_PRODUCT_DAILY_SCHEMA,
    SALES_FACT_COLUMNS,
)
from tallyhouse.sources import stages, text_files, warehouse
from tallyhouse.sources.zones import iso


def _start(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None, enforce_gate: bool = False
) -> tuple[TableFolder, BatchConfig, str]:
    """Tables, a fresh run folder and the run date; single stages run without enforcing the gate."""
    tables, cfg = fresh_run(spark, tables_dir)
    return tables, replace(cfg, enforce_gate=enforce_gate), iso(run_date or tables.latest_loaded_date())


def _validated(spark: SparkSession, tables: TableFolder, cfg: BatchConfig, day: str) -> daily.Validation:
    daily.land_database_extract(spark, cfg, tables.sources(), day)
    daily.land_file_drop(spark, cfg, tables.sources(), day)
    return daily.validate_batch(spark, cfg, day, raise_on_failure=False)


def _through(spark: SparkSession, tables: TableFolder, cfg: BatchConfig, day: str, stage: str) -> None:
    daily.daily_run(spark, cfg, tables.sources(), day, stop_after=stage)


# ------------------------------------------------------------ sources and sinks


def ingest_database_extract(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Land the date's database snapshot as headerless text (twice, to show the replace) and read it back typed."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    for _ in range(2):
        daily.land_database_extract(spark, cfg, tables.sources(), day)
    return text_files.read_headerless_extract(spark, cfg.zones.raw(DATABASE.name, day), ORDER_SOURCE_SCHEMA)


def read_headerless_extract(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The landed database extract of a date, columns named by position with declared types."""
    return ingest_database_extract(spark, tables_dir, run_date).select(*ORDER_SOURCE_COLUMNS)


def land_extract(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The text lines of the date's landed database extract, as written."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    path = daily.land_database_extract(spark, cfg, tables.sources(), day)
    return spark.read.text(path).withColumnRenamed("value", "line")


def ingest_file_drop(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Copy the date's CSV drop into the raw zone (twice, to show the replace) and read it back by position."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    for _ in range(2):
        path = daily.land_file_drop(spark, cfg, tables.sources(), day)
    return text_files.read_header_csv(spark, path, FILE_DROP_COLUMNS)


def read_header_csv(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The date's CSV drop as written to the raw zone, read with its header, by position."""
    return ingest_file_drop(spark, tables_dir, run_date)


def write_stage(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Stage the date's conformed rows (twice, to show the replace) and read the stage back."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    _through(spark, tables, cfg, day, "transform")
    daily.transform_batch(spark, cfg, day)
    return stages.read_stage(spark, cfg.zones.transformed(day), SALES_FACT_COLUMNS)


def read_stage(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Read a stage by column name: the date's fact is staged with its columns reversed, then read back."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    _through(spark, tables, cfg, day, "transform")
    fact = daily.read_transformed(spark, cfg, day).select(*reversed(SALES_FACT_COLUMNS))
    path = cfg.zones.zone(f"reordered/run_date={day}")
    stages.write_stage(fact, path)
    return stages.read_stage(spark, path, SALES_FACT_COLUMNS)


def write_quarantine(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Validate the date and count the quarantine as written, per channel and reason."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    _validated(spark, tables, cfg, day)
    return daily.read_quarantine(spark, cfg, day)


def export_report(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Export the date's product rollup as one CSV report and read it back with line numbers."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    _through(spark, tables, cfg, day, "aggregate")
    daily.aggregate_batch(spark, cfg, day)
    return daily.read_report(spark, cfg, day, "top_products")


def ensure_partitioned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the region table if absent (here it exists, restored from the folder) and list its columns."""
    _, cfg = fresh_run(spark, tables_dir)
    return warehouse.ensure_partitioned_table(spark, cfg.warehouse.region_table, REGION_DAILY_SCHEMA)


def overwrite_partition(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Replace the date's partition of the region table with that date's region rollup, twice."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    fact = conform.conformed_sales(
        tables.orders.where(F.col("run_date") == F.lit(dt.date.fromisoformat(day))),
        tables.drops.where(F.col("drop_date") == F.lit(dt.date.fromisoformat(day))),
    )
    rows = rollups.sales_by_region(fact)
    for _ in range(2):
        warehouse.overwrite_partition(spark, rows, cfg.warehouse.region_table, day)
    return spark.table(cfg.warehouse.region_table)


def scan_partitions(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Region-product rows from ``start`` (default: first of the last loaded month) to ``end``."""
    tables, cfg = fresh_run(spark, tables_dir)
    first = iso(start or tables.latest_loaded_date().replace(day=1))
    return warehouse.scan_partitions(spark, cfg.warehouse.region_product_table, first, iso(end) if end else None)


def copy_unpartitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A flat copy of the region table with ``txn_date`` as an ordinary column."""
    _, cfg = fresh_run(spark, tables_dir)
    flat = cfg.warehouse.qualified(f"{cfg.warehouse.region}_flat")
    return warehouse.copy_unpartitioned(spark, cfg.warehouse.region_table, flat)


# ------------------------------------------------------------ stages of the daily run


def validate_batch(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Validate the date: status counts per channel and key; quarantine, gate and valid rows written."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    return _validated(spark, tables, cfg, day).statuses()


def quality_gate(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, max_reject_pct: float = 5.0) -> DataFrame:
    """The date's pooled gate decision as one row."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    result = _validated(spark, tables, cfg, day)
    return quality.quality_gate(result.summary, max_reject_pct)


def transform_batch(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Conform the date's valid rows into the sales fact, staged and read back."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    _through(spark, tables, cfg, day, "transform")
    return stages.read_stage(spark, cfg.zones.transformed(day), SALES_FACT_COLUMNS)


def aggregate_batch(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Roll the date up; returns the staged region x product rollup."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    _through(spark, tables, cfg, day, "aggregate")
    columns = [f.name for f in REGION_PRODUCT_DAILY_SCHEMA.fields]
    return stages.read_stage(spark, cfg.zones.aggregated("by_region_product", day), columns)


def stamp_run_date(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The date's region rollup labelled with the run date, whatever the rows' own dates."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    _through(spark, tables, cfg, day, "aggregate")
    staged = stages.read_stage(spark, cfg.zones.aggregated("by_region", day))
    return rollups.stamp_run_date(staged.drop("txn_date"), day)


def load_batch(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Replace the date in both warehouse tables; returns the region-product table afterwards."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    _through(spark, tables, cfg, day, "aggregate")
    daily.load_batch(spark, cfg, day)
    return spark.table(cfg.warehouse.region_product_table)


def load_summary(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Rows stored in the date's partition of each table after loading it."""
    tables, cfg, day = _start(spark, tables_dir, run_date)
    _through(spark, tables, cfg, day, "aggregate")
    return daily.load_batch(spark, cfg, day)


def daily_run(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Run the date end to end, twice; returns the region table afterwards."""
    tables, cfg, day = _start(spark, tables_dir, run_date, enforce_gate=True)
    daily.daily_run(spark, cfg, tables.sources(), day)
    return daily.daily_run(spark, cfg, tables.sources(), day)


def resume_after_stop(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, stopped_at: str = "aggregate"
) -> DataFrame:
    """A run stopped before ``stopped_at`` is restarted from that stage; returns the region table."""
    tables, cfg, day = _start(spark, tables_dir, run_date, enforce_gate=True)
    previous = daily.STAGES[daily.STAGES.index(stopped_at) - 1]
    daily.daily_run(spark, cfg, tables.sources(), day, stop_after=previous)
    return daily.daily_run(spark, cfg, tables.sources(), day, start_at=stopped_at)


def backfill_run_dates(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Run every date of a range (default: every run date of the raw channels); returns the region table.

    Runs as one set-based job (``merge.backfill_range``), which leaves the
    tables as replaying ``daily_run`` date by date would.
    """
    tables, cfg = fresh_run(spark, tables_dir)
    if start is None or end is None:
        span = (
            tables.orders.select(F.col("run_date").alias("d"))
            .unionByName(tables.drops.select(F.col("drop_date").alias("d")))
            .agg(F.min("d"), F.max("d"))
            .first()
        )
        start, end = start or span[0], end or span[1]
    return merge.backfill_range(spark, cfg, tables.orders, tables.drops, start, end).region_daily


def merge_runs_into_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every run date whose gate passes into the warehouse; returns the region table."""
    tables, cfg = fresh_run(spark, tables_dir)
    return merge.merge_runs_into_warehouse(spark, cfg, tables.orders, tables.drops).region_daily
