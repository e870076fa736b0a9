"""The daily batch: land, validate, transform, aggregate and load one run date.

Each stage reads only what earlier stages wrote for the date and replaces
only its own output for the date, so any stage can be re-run, a run can be
resumed from the stage that failed, and running a date twice gives the same
tables as running it once.

Stages hand over Parquet, which doubles as the lineage cut: every stage
starts from files in the shared zone root, so a lost executor costs at most
the current stage's tasks, never a recomputation of earlier stages.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import CHANNELS, DATABASE, FILE, Channel
from tallyhouse.operators import conform, intake, quality, rollups
from tallyhouse.operators.corrections import apply_corrections
from tallyhouse.plans.config import BatchConfig, Sources
from tallyhouse.schemas import (
    FILE_DROP_COLUMNS,
    ORDER_SOURCE_SCHEMA,
    PRODUCT_DAILY_SCHEMA,
    REGION_DAILY_SCHEMA,
    REGION_PRODUCT_DAILY_SCHEMA,
    SALES_FACT_COLUMNS,
)
from tallyhouse.sources import stages, text_files, warehouse
from tallyhouse.sources.zones import iso

log = logging.getLogger("tallyhouse.daily")

STAGES = ("land", "validate", "transform", "aggregate", "load_region", "load_region_product")


class QualityGateFailed(RuntimeError):
    """The pooled reject rate of a run date is above the threshold; nothing downstream ran."""

    def __init__(self, run_date: str, reject_pct: float, max_reject_pct: float):
        super().__init__(f"run date {run_date}: reject rate {reject_pct:.2f}% is above {max_reject_pct:.2f}%")
        self.run_date = run_date
        self.reject_pct = reject_pct
        self.max_reject_pct = max_reject_pct


def _day(run_date: str | dt.date) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)


def _record_gate(spark: SparkSession, cfg: BatchConfig, day: str, passed: bool, reject_pct: float | None) -> None:
    """Keeps the date's latest gate decision; a null rate means that its raw rows are not validated yet."""
    stages.write_stage(spark.createDataFrame([(passed, reject_pct)], "passed boolean, reject_pct double"), cfg.zones.gate(day))


def require_passed_gate(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> None:
    """Raises unless the date's latest landed rows have passed the gate."""
    gate = stages.read_stage(spark, cfg.zones.gate(run_date)).first()
    if gate["reject_pct"] is None:
        raise RuntimeError(f"run date {iso(run_date)}: the landed rows are not validated; start at validate")
    if not gate["passed"]:
        raise QualityGateFailed(iso(run_date), gate["reject_pct"], cfg.max_reject_pct)


# ---------------------------------------------------------------- run log

LOGGED_STAGES = tuple(intake.STAGE_METRICS)


def _report(spark: SparkSession, cfg: BatchConfig, day: str, stage: str, figures: list[tuple[str | None, str, float]]) -> None:
    """Logs a stage's figures (channel, metric, value) and keeps them in the date's run log.

    Figures of earlier stages stay; those that an earlier run left for this
    stage or later ones go.
    """
    log.info("%s %s: %s", stage, day, ", ".join(f"{f'{c} ' if c else ''}{m} {v:g}" for c, m, v in figures))
    new = [(stage, channel, metric, float(value)) for channel, metric, value in figures]
    replaced = {metric for _, _, metric, _ in new}
    position = LOGGED_STAGES.index
    before = [] if stage == LOGGED_STAGES[0] else [tuple(r) for r in read_run_log(spark, cfg, day).drop(quality.RUN_DATE).collect()]
    kept = [r for r in before if position(r[0]) < position(stage) or r[0] == stage and r[2] not in replaced]
    stages.write_stage(spark.createDataFrame(kept + new, intake.FIGURES).coalesce(1), cfg.zones.run_log(day))


def read_run_log(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> DataFrame:
    """What the stages of the date's latest run reported, one figure per row."""
    figures = stages.read_stage(spark, cfg.zones.run_log(run_date))
    return figures.select(F.lit(_day(run_date)).alias(quality.RUN_DATE), "*")


# ---------------------------------------------------------------- land


def land_database_extract(spark: SparkSession, cfg: BatchConfig, sources: Sources, run_date: str | dt.date) -> str:
    """Snapshot the order table for the date into the raw zone as headerless text; returns the path."""
    path = cfg.zones.raw(DATABASE.name, run_date)
    text_files.land_extract(sources.orders(spark, _day(run_date)), path)
    return path


def land_file_drop(spark: SparkSession, cfg: BatchConfig, sources: Sources, run_date: str | dt.date) -> str:
    """Copy the day's CSV drop into the raw zone (header kept, nothing trimmed); returns the path."""
    path = cfg.zones.raw(FILE.name, run_date)
    text_files.write_header_csv(sources.drops(spark, _day(run_date)).select(*FILE_DROP_COLUMNS), path)
    return path


def read_raw_orders(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> DataFrame:
    rows = text_files.read_headerless_extract(spark, cfg.zones.raw(DATABASE.name, run_date), ORDER_SOURCE_SCHEMA)
    return rows.withColumn(DATABASE.date_column, F.lit(_day(run_date)))


def read_raw_drops(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> DataFrame:
    rows = text_files.read_header_csv(spark, cfg.zones.raw(FILE.name, run_date), FILE_DROP_COLUMNS)
    return rows.withColumn(FILE.date_column, F.lit(_day(run_date)))


# ---------------------------------------------------------------- validate


@dataclass
class Validation:
    run_date: str
    classified: dict[str, DataFrame]
    summary: DataFrame
    total_rows: int
    rejected_rows: int
    reject_pct: float
    passed: bool

    def statuses(self) -> DataFrame:
        """One row per channel, key and status with the number of rows that got it."""
        by_channel = [quality.status_counts(self.classified[ch.name], ch) for ch in CHANNELS]
        return by_channel[0].unionByName(by_channel[1]).drop(quality.RUN_DATE)


def validate_batch(
    spark: SparkSession,
    cfg: BatchConfig,
    run_date: str | dt.date,
    orders: DataFrame | None = None,
    drops: DataFrame | None = None,
    raise_on_failure: bool = True,
) -> Validation:
    """Classify the date's raw rows, write the quarantine, decide the gate, then write the valid rows.

    The classification is computed once per channel (one shuffle each) and
    staged; the gate's counts are observed while that stage is written, and
    quarantine and valid rows are read back from it.
    The quarantine is written before the gate is decided, so a failing date
    still leaves its rejects for inspection; the valid rows are written only
    when the gate passes (or the configuration does not enforce it). With
    ``raise_on_failure`` a failing, enforced gate raises ``QualityGateFailed``
    after the quarantine is written.
    """
    day = iso(run_date)
    _record_gate(spark, cfg, day, False, None)
    raw = {
        DATABASE.name: orders if orders is not None else read_raw_orders(spark, cfg, day),
        FILE.name: drops if drops is not None else read_raw_drops(spark, cfg, day),
    }
    classified: dict[str, DataFrame] = {}
    total = rejected = 0
    figures: list[tuple[str | None, str, float]] = []
    for ch in CHANNELS:
        path = cfg.zones.classified(ch.name, day)
        counts = Observation(f"classified_{ch.name}_{uuid.uuid4().hex[:8]}")
        rows = quality.classify(raw[ch.name], ch).observe(
            counts,
            F.expr(f"coalesce(sum({quality.COPIES}), 0)").alias("total"),
            F.expr(f"count_if({quality.STATUS} = 'valid')").alias("valid"),
            F.expr(f"count_if({quality.STATUS} <> 'valid')").alias("rejected"),
        )
        stages.write_stage(rows, path)
        total += int(counts.get["total"])
        rejected += int(counts.get["rejected"])
        figures += [(ch.name, metric, counts.get[metric.removesuffix("_rows")]) for metric in intake.VALIDATED]
        classified[ch.name] = stages.read_stage(spark, path)
        quarantine = quality.quarantine_rows(classified[ch.name], ch).drop(ch.date_column)
        text_files.write_header_csv(quarantine, cfg.zones.rejected(ch.name, day))
    summary = quality.validation_summary([quality.channel_summary(classified[ch.name], ch) for ch in CHANNELS])
    pct = 100.0 * rejected / total if total else 0.0
    result = Validation(day, classified, summary, total, rejected, pct, pct <= cfg.max_reject_pct)
    _report(spark, cfg, day, "validate", [*figures, *zip([None] * 3, intake.STAGE_METRICS["validate"], (total, rejected, pct), strict=True)])
    log.info("gate %s: %s", day, "passed" if result.passed else "failed")
    if result.passed or not cfg.enforce_gate:
        for ch in CHANNELS:
            stages.write_stage(quality.valid_rows(classified[ch.name], ch), cfg.zones.validated(ch.name, day))
    _record_gate(spark, cfg, day, result.passed, pct)
    if not result.passed and cfg.enforce_gate and raise_on_failure:
        raise QualityGateFailed(day, result.reject_pct, cfg.max_reject_pct)
    return result


def read_quarantine(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> DataFrame:
    """The date's quarantine as written, counted per channel and reason."""
    parts = []
    for ch in CHANNELS:
        cols = (*ch.source_columns, quality.REJECT_REASON)
        rows = text_files.read_header_csv(spark, cfg.zones.rejected(ch.name, run_date), cols)
        parts.append(rows.groupBy(quality.REJECT_REASON).count().select(
            F.lit(ch.name).alias("source_channel"), quality.REJECT_REASON, F.col("count").alias("rows")
        ))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- transform


@dataclass
class Transform:
    run_date: str
    fact: DataFrame
    summary: DataFrame
    rows_before: int
    rows_after: int
    negatives_fixed: int


def read_validated(spark: SparkSession, cfg: BatchConfig, channel: Channel, run_date: str | dt.date) -> DataFrame:
    cols = (*channel.source_columns, channel.date_column)
    return stages.read_stage(spark, cfg.zones.validated(channel.name, run_date), cols)


def transform_batch(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> Transform:
    """Conform the date's valid rows of both channels into one fact, de-duplicated, and stage it."""
    day = iso(run_date)
    orders = read_validated(spark, cfg, DATABASE, day)
    drops = read_validated(spark, cfg, FILE, day)
    tag = uuid.uuid4().hex[:8]
    seen = {ch.name: Observation(f"valid_{ch.name}_{tag}") for ch in CHANNELS}
    kept = Observation(f"transformed_{tag}")
    fact = conform.union_channels(
        conform.conform_db_channel(orders.observe(seen[DATABASE.name], F.expr("count(1)").alias("rows"))),
        conform.dedupe_by_key(conform.conform_file_channel(drops.observe(seen[FILE.name], F.expr("count(1)").alias("rows")))),
    ).observe(kept, F.expr("count(1)").alias("rows"), F.expr("count_if(was_negative_qty)").alias("negatives"))
    path = cfg.zones.transformed(day)
    stages.write_stage(fact.drop(quality.RUN_DATE), path)
    before = sum(int(o.get["rows"]) for o in seen.values())
    after, negatives = int(kept.get["rows"]), int(kept.get["negatives"])
    _report(spark, cfg, day, "transform", [(None, "rows_before", before), (None, "rows_after", after), (None, "negatives_fixed", negatives)])
    staged = stages.read_stage(spark, path, SALES_FACT_COLUMNS)
    dated = staged.withColumn(quality.RUN_DATE, F.lit(_day(day)))
    return Transform(day, staged, conform.transform_summary(orders, drops, dated), before, after, negatives)


def read_transformed(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> DataFrame:
    """The staged fact of a date, columns by name, with ``run_date`` added."""
    staged = stages.read_stage(spark, cfg.zones.transformed(run_date), SALES_FACT_COLUMNS)
    return staged.withColumn(quality.RUN_DATE, F.lit(_day(run_date)))


# ---------------------------------------------------------------- aggregate


@dataclass
class Aggregation:
    run_date: str
    by_region: DataFrame
    top_products: DataFrame
    by_region_product: DataFrame
    totals: DataFrame


ROLLUP_SCHEMAS = {
    "by_region": REGION_DAILY_SCHEMA,
    "top_products": PRODUCT_DAILY_SCHEMA,
    "by_region_product": REGION_PRODUCT_DAILY_SCHEMA,
}


def aggregate_batch(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> Aggregation:
    """Roll the date's fact up by region, product and region x product, stage and export them.

    The fact is aggregated once, to region x product with exact sums; the
    other rollups and the totals are re-aggregated from that small result,
    so they agree to the cent.
    """
    day = iso(run_date)
    fact = read_transformed(spark, cfg, day)
    totals_seen = Observation(f"totals_{uuid.uuid4().hex[:8]}")
    fine_rows = rollups.rollup_by(fact, ("region", "product_name")).observe(
        totals_seen,
        F.expr("coalesce(sum(transactions), 0)").alias("transactions"),
        F.expr("coalesce(CAST(sum(revenue_exact) AS DOUBLE), 0.0)").alias("revenue"),
    )
    # The region x product rollup is staged with its exact sums next to the
    # table columns; the coarser rollups are re-aggregated from it.
    fine_path = cfg.zones.aggregated("by_region_product", day)
    stages.write_stage(_with_exact(fine_rows), fine_path)
    totals = [(None, f"total_{name}", totals_seen.get[name]) for name in ("transactions", "revenue")]
    _report(spark, cfg, day, "aggregate", totals)
    fine = stages.read_stage(spark, fine_path).withColumn(quality.RUN_DATE, F.lit(_day(day)))
    staged = {"by_region_product": fine.select(*[f.name for f in ROLLUP_SCHEMAS["by_region_product"].fields])}
    derived = {
        "by_region": rollups.region_rows(rollups.reroll(fine, ("region",))),
        "top_products": rollups.product_rows(rollups.reroll(fine, ("product_name",))),
    }
    for name, df in derived.items():
        path = cfg.zones.aggregated(name, day)
        stages.write_stage(df, path)
        staged[name] = stages.read_stage(spark, path, [f.name for f in ROLLUP_SCHEMAS[name].fields])
    orders = {
        "by_region": rollups.revenue_rank_order("total_revenue", "region"),
        "top_products": rollups.revenue_rank_order("total_revenue", "product_name"),
        "by_region_product": [F.col("region").asc_nulls_last(), *rollups.revenue_rank_order("total_revenue", "product_name")],
    }
    for name in ROLLUP_SCHEMAS:
        text_files.export_report(staged[name], cfg.zones.report(day, name), orders[name])
    totals = rollups.totals_rows(rollups.reroll(fine, ()))
    return Aggregation(day, staged["by_region"], staged["top_products"], staged["by_region_product"], totals)


def _with_exact(fine: DataFrame) -> DataFrame:
    """Region x product rows in table form plus the exact sums they were rounded from."""
    return fine.selectExpr(
        "region",
        "product_name",
        "CAST(revenue_exact AS DOUBLE) AS total_revenue",
        "CAST(units AS BIGINT) AS total_units",
        f"date_format({quality.RUN_DATE}, 'yyyy-MM-dd') AS txn_date",
        "revenue_exact",
        "units",
        "transactions",
    )


def read_report(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date, rollup: str = "top_products") -> DataFrame:
    """An exported rollup read back with ``line_no`` in file order."""
    path = cfg.zones.report(run_date, rollup)
    return text_files.read_report(spark, path, ROLLUP_SCHEMAS[rollup])


# ---------------------------------------------------------------- load


def ensure_tables(spark: SparkSession, cfg: BatchConfig) -> None:
    house = cfg.warehouse
    if house.database and not spark.catalog.databaseExists(house.database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {house.database}")
    warehouse.ensure_partitioned_table(spark, house.region_table, REGION_DAILY_SCHEMA, location=house.folder(house.region))
    warehouse.ensure_partitioned_table(
        spark, house.region_product_table, REGION_PRODUCT_DAILY_SCHEMA, location=house.folder(house.region_product)
    )


def load_region(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> None:
    day = iso(run_date)
    ensure_tables(spark, cfg)
    rows = stages.read_stage(spark, cfg.zones.aggregated("by_region", day))
    warehouse.overwrite_partition(spark, rows, cfg.warehouse.region_table, day)
    _report(spark, cfg, day, "load", [(None, "region_daily_rows", rows.count())])


def load_region_product(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> None:
    day = iso(run_date)
    ensure_tables(spark, cfg)
    rows = stages.read_stage(spark, cfg.zones.aggregated("by_region_product", day))
    warehouse.overwrite_partition(spark, rows, cfg.warehouse.region_product_table, day)
    _report(spark, cfg, day, "load", [(None, "region_product_daily_rows", rows.count())])


def load_summary(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> DataFrame:
    """Rows now stored in the date's partition of each warehouse table."""
    return warehouse.load_summary(
        spark,
        [cfg.warehouse.region_table, cfg.warehouse.region_product_table],
        iso(run_date),
        [cfg.warehouse.region, cfg.warehouse.region_product],
    )


def load_batch(spark: SparkSession, cfg: BatchConfig, run_date: str | dt.date) -> DataFrame:
    """Create both tables if absent and replace the date's partition of each; returns the load summary."""
    load_region(spark, cfg, run_date)
    load_region_product(spark, cfg, run_date)
    return load_summary(spark, cfg, run_date)


# ---------------------------------------------------------------- whole run


def daily_run(
    spark: SparkSession,
    cfg: BatchConfig,
    sources: Sources,
    run_date: str | dt.date,
    start_at: str = STAGES[0],
    stop_after: str = STAGES[-1],
) -> DataFrame:
    """Run the date's stages in order, from ``start_at`` through ``stop_after``.

    Stops with ``QualityGateFailed`` when the gate fails (the quarantine is
    written, the warehouse untouched). Starting at a later stage resumes a run
    that stopped there: every stage replaces its own output for the date, so
    the result equals one uninterrupted run. Stages after the validation only
    start if the date's latest landed rows have passed the gate. Returns the region table.
    """
    first, last = STAGES.index(start_at), STAGES.index(stop_after)
    day = iso(run_date)
    steps = {
        "land": lambda: (_record_gate(spark, cfg, day, False, None), land_database_extract(spark, cfg, sources, day), land_file_drop(spark, cfg, sources, day)),
        "validate": lambda: validate_batch(spark, cfg, day),
        "transform": lambda: transform_batch(spark, cfg, day),
        "aggregate": lambda: aggregate_batch(spark, cfg, day),
        "load_region": lambda: load_region(spark, cfg, day),
        "load_region_product": lambda: load_region_product(spark, cfg, day),
    }
    if first > STAGES.index("validate") and cfg.enforce_gate:
        require_passed_gate(spark, cfg, day)
    for name in STAGES[first : last + 1]:
        steps[name]()
    ensure_tables(spark, cfg)
    return spark.table(cfg.warehouse.region_table)


def rerun_with_corrections(
    spark: SparkSession, cfg: BatchConfig, sources: Sources, run_date: str | dt.date, corrections: DataFrame
) -> DataFrame:
    """Run a date again on its rows with ``corrections`` applied (see ``apply_corrections``).

    All rules of the daily run hold: the gate is decided on the corrected
    rows, and if it still fails, the warehouse stays as it was. The date's
    quarantine is replaced by what is still rejected.
    """
    corrected = Sources(
        orders=lambda session, day: apply_corrections(sources.orders(session, day), corrections, DATABASE),
        drops=lambda session, day: apply_corrections(sources.drops(session, day), corrections, FILE),
    )
    return daily_run(spark, cfg, corrected, run_date)


@dataclass
class Backfill:
    failed_dates: list[str]
    region_daily: DataFrame


def backfill_run_dates(
    spark: SparkSession, cfg: BatchConfig, sources: Sources, start: str | dt.date, end: str | dt.date
) -> Backfill:
    """Run every date from ``start`` to ``end`` (inclusive) oldest first; failing dates are skipped and reported."""
    failed: list[str] = []
    day, last = _day(start), _day(end)
    while day <= last:
        try:
            daily_run(spark, cfg, sources, day)
        except QualityGateFailed:
            failed.append(day.isoformat())
        day += dt.timedelta(days=1)
    ensure_tables(spark, cfg)
    return Backfill(failed, spark.table(cfg.warehouse.region_table))
