"""Validating and loading many run dates in one set-based job.

Where ``daily.backfill_run_dates`` replays dates one after another, these
jobs validate every run date at once (each date is just another grouping
key), decide every date's gate from one aggregate, write every date's
quarantine with one partitioned write per channel, and replace the
partitions of all passing dates with one dynamic-overwrite insert per table.
The work is a fixed number of shuffles however many dates there are.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import CHANNELS, DATABASE, FILE
from tallyhouse.operators import conform, quality, rollups
from tallyhouse.plans.config import BatchConfig
from tallyhouse.plans.daily import ensure_tables
from tallyhouse.sources import stages, text_files, warehouse
from tallyhouse.sources.zones import iso


log = logging.getLogger("tallyhouse.merge")


@dataclass
class Merge:
    passed_dates: list[str]
    failed_dates: list[str]
    gates: DataFrame
    region_daily: DataFrame
    region_product_daily: DataFrame


def _write_quarantine(spark: SparkSession, cfg: BatchConfig, classified: DataFrame, channel, days: list[str]) -> None:
    """Every date's quarantine of one channel in one write; dates without rejects get an empty file."""
    cols = [f"`{c}`" for c in (*channel.source_columns, quality.REJECT_REASON)]
    rows = quality.quarantine_rows(classified, channel).selectExpr(
        *cols, f"date_format(`{channel.date_column}`, 'yyyy-MM-dd') AS run_date"
    )
    (
        rows.hint("rebalance", F.col("run_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**text_files.CSV_WRITE_OPTIONS)
        .option("header", "true")
        .partitionBy("run_date")
        .csv(cfg.zones.rejected_root(channel.name))
    )
    with_rejects = {r[0] for r in rows.select("run_date").distinct().collect()}
    empty = rows.drop("run_date").limit(0)
    for day in sorted(set(days) - with_rejects):
        text_files.write_header_csv(empty, cfg.zones.rejected(channel.name, day))


def _replay(
    spark: SparkSession, cfg: BatchConfig, orders: DataFrame, drops: DataFrame, folder: str, range_days: list[str]
) -> Merge:
    """Validate, quarantine, gate and load every date of the inputs.

    Passing dates are replaced by their rollups. Dates of ``range_days``
    without any raw row pass with nothing to load and are emptied; dates that
    fail keep their stored rows.
    """
    classified = {}
    for ch, df in ((DATABASE, orders), (FILE, drops)):
        path = cfg.zones.zone(f"{folder}/classified/{ch.name}")
        stages.write_stage(quality.classify(df, ch), path)
        classified[ch.name] = stages.read_stage(spark, path)
    summary = quality.validation_summary([quality.channel_summary(classified[ch.name], ch) for ch in CHANNELS])
    gates_path = cfg.zones.zone(f"{folder}/gates")
    stages.write_stage(quality.quality_gate_by_date(summary, cfg.max_reject_pct), gates_path)
    gates = stages.read_stage(spark, gates_path)
    decided = gates.select(F.date_format("run_date", "yyyy-MM-dd").alias("d"), "passed").collect()
    passed = sorted(r["d"] for r in decided if r["passed"])
    failed = sorted(r["d"] for r in decided if not r["passed"])
    log.info("merge: %d dates pass the gate, %d fail: %s", len(passed), len(failed), ", ".join(failed) or "none")
    for ch in CHANNELS:
        _write_quarantine(spark, cfg, classified[ch.name], ch, [r["d"] for r in decided])

    ok = gates.where("passed").select("run_date")
    valid_orders = quality.valid_rows(classified[DATABASE.name], DATABASE).join(
        ok.withColumnRenamed("run_date", DATABASE.date_column), DATABASE.date_column, "left_semi"
    )
    valid_drops = quality.valid_rows(classified[FILE.name], FILE).join(
        ok.withColumnRenamed("run_date", FILE.date_column), FILE.date_column, "left_semi"
    )
    fact = conform.union_channels(
        conform.conform_db_channel(valid_orders), conform.dedupe_by_key(conform.conform_file_channel(valid_drops))
    )
    fine_path = cfg.zones.zone(f"{folder}/region_product_exact")
    stages.write_stage(rollups.rollup_by(fact, ("region", "product_name")), fine_path)
    fine = stages.read_stage(spark, fine_path)

    ensure_tables(spark, cfg)
    replaced = sorted(set(passed) | (set(range_days) - set(passed) - set(failed)))
    region_rows = rollups.region_rows(rollups.reroll(fine, ("region",)))
    warehouse.overwrite_partitions(spark, region_rows, cfg.warehouse.region_table, replaced)
    warehouse.overwrite_partitions(spark, rollups.region_product_rows(fine), cfg.warehouse.region_product_table, replaced)
    return Merge(
        passed, failed, gates, spark.table(cfg.warehouse.region_table), spark.table(cfg.warehouse.region_product_table)
    )


def merge_runs_into_warehouse(spark: SparkSession, cfg: BatchConfig, orders: DataFrame, drops: DataFrame) -> Merge:
    """Replace the warehouse rows of every run date whose gate passes with that date's rollups.

    ``orders`` and ``drops`` hold every run date's raw rows with their
    ``run_date`` / ``drop_date``. Failing dates, and dates without raw rows,
    keep their stored rows. Merging twice equals merging once.
    """
    return _replay(spark, cfg, orders, drops, "merge", range_days=[])


def backfill_range(
    spark: SparkSession, cfg: BatchConfig, orders: DataFrame, drops: DataFrame, start: str | dt.date, end: str | dt.date
) -> Merge:
    """The daily run of every date from ``start`` to ``end`` (inclusive), as one job.

    Gives the tables a run of each date would leave: passing dates hold their
    rollups, failing dates keep their stored rows and are reported, and dates
    in the range without raw rows pass with nothing to load, so they end up
    empty. Every date's quarantine is written. Dates outside the range are
    untouched.
    """
    first, last = dt.date.fromisoformat(iso(start)), dt.date.fromisoformat(iso(end))
    in_range = [iso(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]
    orders_r = orders.where(F.col(DATABASE.date_column).between(F.lit(first), F.lit(last)))
    drops_r = drops.where(F.col(FILE.date_column).between(F.lit(first), F.lit(last)))
    return _replay(spark, cfg, orders_r, drops_r, f"backfill-{first}-{last}", range_days=in_range)
