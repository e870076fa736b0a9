"""Read-only reports over a folder of exported tables.

Each function takes a Spark session and the folder and returns a lazy
DataFrame over the whole tables; parameters have defaults so a report can be
run as is. Reports on the sales fact rebuild it from the raw channels with
the same validation and conforming as the daily batch, for every run date
at once (the run date is just another grouping key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.channels import DATABASE, FILE
from tallyhouse.functions.dates import parse_iso_date, parse_mixed_date
from tallyhouse.functions.numbers import lenient_decimal, lenient_int, repair_negative
from tallyhouse.functions.text import is_null_sentinel
from tallyhouse.operators import conform, customers, intake, quality, rollups
from tallyhouse.operators import warehouse as wh
from tallyhouse.plans.tables import REGION_DAILY, REGION_PRODUCT_DAILY, TableFolder, fresh_run
from tallyhouse.schemas import FILE_DROP_COLUMNS


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed, de-duplicated sales of every run date, with ``run_date``."""
    t = _tables(spark, tables_dir)
    return conform.conformed_sales(t.orders, t.drops)


# ------------------------------------------------------------ column functions


def parse_mixed_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order date text of the database channel with the date it reads as."""
    texts = _tables(spark, tables_dir).orders.select("order_date").distinct()
    return texts.select("order_date", parse_mixed_date("order_date").alias("order_day"))


def parse_iso_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct transaction date text of the file channel with the ISO date it reads as."""
    texts = _tables(spark, tables_dir).drops.select("txn_date").distinct()
    return texts.select("txn_date", parse_iso_date("txn_date").alias("txn_day"))


def lenient_cast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct text of the file channel's number columns with the number it reads as."""
    drops = _tables(spark, tables_dir).drops
    texts = drops.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in ("cust_id", "qty", "price")]
            )
        )
    ).where(F.col("raw_text").isNotNull()).distinct()
    name = F.col("column_name")
    return texts.select(
        "column_name",
        "raw_text",
        F.when(name == "cust_id", lenient_int("raw_text", "bigint"))
        .when(name == "qty", lenient_int("raw_text", "int").cast("bigint"))
        .alias("int_value"),
        F.when(name == "price", lenient_decimal("raw_text")).alias("decimal_value"),
    )


def repair_negative_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct database quantity with its repaired value and negative flag."""
    q = _tables(spark, tables_dir).orders.select("quantity").distinct()
    repaired, negative = repair_negative("quantity")
    return q.select("quantity", repaired.alias("repaired_quantity"), negative.alias("was_negative"))


def line_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every conformed sale of every run date."""
    fact = rollups.with_revenue(sales_fact(spark, tables_dir))
    return fact.select("run_date", "source_channel", "txn_id", "revenue")


# ------------------------------------------------------------ validation


def missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database rows lacking the order id, customer, product or region."""
    return quality.missing_required(_tables(spark, tables_dir).orders, DATABASE)


def is_null_sentinel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored region texts of the database channel that stand for a missing value, with row counts."""
    orders = _tables(spark, tables_dir).orders
    return orders.where(is_null_sentinel("region")).groupBy("region").agg(F.count(F.lit(1)).alias("rows"))


def split_on_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and date: rows kept and rejected by the null check."""
    t = _tables(spark, tables_dir)
    return quality.split_on_rule(t.orders, DATABASE).unionByName(quality.split_on_rule(t.drops, FILE))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys seen more than once per channel and date among rows passing the null check."""
    t = _tables(spark, tables_dir)
    return quality.duplicate_keys(t.orders, DATABASE).unionByName(quality.duplicate_keys(t.drops, FILE))


def duplicate_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined copy of every duplicated database order per run date."""
    return quality.duplicate_representatives(_tables(spark, tables_dir).orders, DATABASE)


def unique_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database rows whose order id occurs once in their run date after the null check."""
    return quality.unique_key_rows(_tables(spark, tables_dir).orders, DATABASE)


def collect_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file channel's quarantine for every drop date."""
    return quality.collect_rejects(_tables(spark, tables_dir).drops, FILE)


def _summary(t: TableFolder) -> DataFrame:
    return quality.validation_summary(
        [
            quality.channel_summary(quality.classify(t.orders, DATABASE), DATABASE),
            quality.channel_summary(quality.classify(t.drops, FILE), FILE),
        ]
    )


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid, rejected and dropped rows per date and channel, plus a pooled row per date."""
    return _summary(_tables(spark, tables_dir))


def quality_gate_by_run_date(spark: SparkSession, tables_dir: str, max_reject_pct: float = 5.0) -> DataFrame:
    """The pooled gate of every run date at once."""
    return quality.quality_gate_by_date(_summary(_tables(spark, tables_dir)), max_reject_pct)


def reject_reason_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per run date, channel and reason, over every date."""
    t = _tables(spark, tables_dir)
    return quality.reject_reason_profile(quality.classify(t.orders, DATABASE), DATABASE).unionByName(
        quality.reject_reason_profile(quality.classify(t.drops, FILE), FILE)
    )


def null_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and sentinel values per date, channel and source column."""
    t = _tables(spark, tables_dir)
    db = quality.null_field_profile(t.orders, DATABASE, ("product_name", "region", "order_date"))
    files = quality.null_field_profile(t.drops, FILE, FILE_DROP_COLUMNS)
    return db.unionByName(files)


# ------------------------------------------------------------ conforming


def conform_db_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid database rows of every run date in the unified schema."""
    orders = _tables(spark, tables_dir).orders
    return conform.conform_db_channel(quality.unique_key_rows(orders, DATABASE))


def conform_file_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid file rows of every drop date in the unified schema, one per trimmed id."""
    drops = _tables(spark, tables_dir).drops
    return conform.dedupe_by_key(conform.conform_file_channel(quality.unique_key_rows(drops, FILE)))


def union_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both conformed channels stacked into one fact for every run date."""
    return conform.union_channels(conform_db_channel(spark, tables_dir), conform_file_channel(spark, tables_dir))


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row of both channels conformed without validation, one kept per key and date."""
    t = _tables(spark, tables_dir)
    fact = conform.union_channels(conform.conform_db_channel(t.orders), conform.conform_file_channel(t.drops))
    return conform.dedupe_by_key(fact)


def transform_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: valid rows before de-duplication, fact rows after, repaired quantities."""
    t = _tables(spark, tables_dir)
    valid_orders = quality.unique_key_rows(t.orders, DATABASE)
    valid_drops = quality.unique_key_rows(t.drops, FILE)
    fact = conform.union_channels(
        conform.conform_db_channel(valid_orders), conform.dedupe_by_key(conform.conform_file_channel(valid_drops))
    )
    return conform.transform_summary(valid_orders, valid_drops, fact)


# ------------------------------------------------------------ rollups and fact reports


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and transactions per run date and region."""
    return rollups.sales_by_region(sales_fact(spark, tables_dir))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units sold per run date and product."""
    return rollups.sales_by_product(sales_fact(spark, tables_dir))


def sales_by_region_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per run date, region and product."""
    return rollups.sales_by_region_product(sales_fact(spark, tables_dir))


def batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and revenue per run date."""
    return rollups.batch_totals(sales_fact(spark, tables_dir))


def order_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run date's product rollup ranked by revenue, with no cut-off."""
    return rollups.order_by_revenue(sales_by_product(spark, tables_dir))


def top_k_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products of each run date."""
    return rollups.top_k_products(sales_by_product(spark, tables_dir), k)


def region_product_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's share of its region's revenue per run date."""
    return rollups.region_product_share(sales_fact(spark, tables_dir))


def channel_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, revenue and revenue share of each channel per run date."""
    return rollups.channel_mix_by_day(sales_fact(spark, tables_dir))


def late_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and channel: sales dated before the run, undated sales, worst lag and late revenue."""
    return rollups.late_order_report(sales_fact(spark, tables_dir))


def cross_run_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders valid on several run dates and the revenue those extra runs add to the rollups."""
    return rollups.cross_run_duplicates(conform_db_channel(spark, tables_dir))


def sales_by_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by each transaction's own day and region, every transaction counted once."""
    return rollups.sales_by_order_date(sales_fact(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most revenue over all runs and their share of it."""
    return rollups.top_customers_by_revenue(sales_fact(spark, tables_dir), k)


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names spelled several ways across both channels."""
    t = _tables(spark, tables_dir)
    return rollups.product_name_variants(t.orders, t.drops)


def suspicious_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales priced far from their product's usual price, likely typing errors."""
    return rollups.suspicious_prices(sales_fact(spark, tables_dir))


def region_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region texts spelled several ways across both channels, with row counts per channel."""
    t = _tables(spark, tables_dir)
    return rollups.region_spelling_variants(t.orders, t.drops)


def approx_distinct_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per region over all run dates."""
    return rollups.approx_distinct_customers_by_region(sales_fact(spark, tables_dir))


def approx_revenue_quantiles_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 line revenue per product over all run dates."""
    return rollups.approx_revenue_quantiles_by_product(sales_fact(spark, tables_dir))


# ------------------------------------------------------------ customers


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each month's new customers that buys again in each later month."""
    return customers.customer_retention_cohorts(sales_fact(spark, tables_dir))


def revenue_by_customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer segment and how much of it hangs on the segment's largest customer."""
    return customers.revenue_by_customer_segment(sales_fact(spark, tables_dir), _tables(spark, tables_dir).profiles)


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer rated by how recently, how often and for how much they bought."""
    return customers.customer_value_scores(sales_fact(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that customers buy on the same day, and how much more often than chance."""
    return customers.products_bought_together(sales_fact(spark, tables_dir))


# ------------------------------------------------------------ intake


def sales_never_loaded(spark: SparkSession, tables_dir: str, max_reject_pct: float = 5.0) -> DataFrame:
    """Sales that arrived but that no passing run loaded, with the reason and the revenue at stake."""
    t = _tables(spark, tables_dir)
    return intake.sales_never_loaded(t.orders, t.drops, max_reject_pct)


def incomplete_intake_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a channel delivered nothing, or far fewer or more rows than usual."""
    t = _tables(spark, tables_dir)
    return intake.incomplete_intake_days(t.orders, t.drops)


def run_log(spark: SparkSession, tables_dir: str, max_reject_pct: float = 5.0) -> DataFrame:
    """What every stage of every date's daily run reports."""
    return intake.run_log(_summary(_tables(spark, tables_dir)), sales_fact(spark, tables_dir), max_reject_pct)


# ------------------------------------------------------------ warehouse


def monthly_sales_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue by region and product with subtotals, beside the month before."""
    return wh.monthly_sales_statement(_tables(spark, tables_dir).region_product_daily)


def trailing_revenue_by_region(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, days: int = 7
) -> DataFrame:
    """Revenue per region over the dates from ``as_of - days`` on (default: the last loaded date)."""
    tables = _tables(spark, tables_dir)
    return wh.trailing_revenue_by_region(tables.region_daily, as_of or tables.latest_loaded_date(), days)


def top_products_since(spark: SparkSession, tables_dir: str, since: dt.date | None = None, k: int = 10) -> DataFrame:
    """Top products from ``since`` on (default: January 1 of the last loaded date's year)."""
    tables = _tables(spark, tables_dir)
    start = since or tables.latest_loaded_date().replace(month=1, day=1)
    return wh.top_products_since(tables.region_product_daily, start, k)


def top_products_in_month(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, k: int = 10) -> DataFrame:
    """Top products for the month of ``as_of`` in every year (default: the month before the last loaded date's)."""
    tables = _tables(spark, tables_dir)
    previous_month = tables.latest_loaded_date().replace(day=1) - dt.timedelta(days=1)
    return wh.top_products_in_month(tables.region_product_daily, as_of or previous_month, k)


def revenue_on_date(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Revenue of one warehouse date (default: the last loaded date), reading only its partition."""
    tables, cfg = fresh_run(spark, tables_dir)
    return wh.revenue_on_date(spark.table(cfg.warehouse.region_table), day or tables.latest_loaded_date())


def reconcile_partition(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """A loaded date's totals against the raw rows that arrived for it."""
    tables = _tables(spark, tables_dir)
    d = day or tables.latest_loaded_date()
    raw = (
        tables.orders.where(F.col("run_date") == F.lit(d)).select(F.lit(1).alias("x"))
        .unionByName(tables.drops.where(F.col("drop_date") == F.lit(d)).select(F.lit(1).alias("x")))
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    return wh.reconcile_partition(tables.region_daily, raw, d)


def partition_fingerprint(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Row count and revenue of one date in both warehouse tables."""
    tables = _tables(spark, tables_dir)
    d = day or tables.latest_loaded_date()
    return wh.partition_fingerprint({REGION_DAILY: tables.region_daily, REGION_PRODUCT_DAILY: tables.region_product_daily}, d)


def warehouse_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which the two warehouse tables disagree."""
    tables = _tables(spark, tables_dir)
    return wh.warehouse_consistency_check(tables.region_daily, tables.region_product_daily)


def daily_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue with a trailing seven-day mean and the change from the previous loaded date."""
    tables = _tables(spark, tables_dir)
    return wh.daily_revenue_trend(tables.region_daily)


def warehouse_date_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day of the history: missing, loaded more than once, or ok."""
    tables = _tables(spark, tables_dir)
    return wh.warehouse_date_audit(tables.region_daily)


def warehouse_gap_backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run dates with raw rows that the warehouse lacks or holds twice: what a backfill should rerun."""
    tables = _tables(spark, tables_dir)
    raw = (
        tables.orders.groupBy("run_date").agg(F.count(F.lit(1)).alias("n"))
        .unionByName(tables.drops.groupBy(F.col("drop_date").alias("run_date")).agg(F.count(F.lit(1)).alias("n")))
        .groupBy("run_date")
        .agg(F.sum("n").alias("raw_rows"))
    )
    return wh.backfill_candidates(tables.region_daily, raw)


def forecast_region_revenue(spark: SparkSession, tables_dir: str, horizon_days: int = 28) -> DataFrame:
    """Per region, a daily revenue forecast for the weeks after the last loaded date."""
    tables = _tables(spark, tables_dir)
    return wh.forecast_region_revenue(tables.region_daily, horizon_days)
