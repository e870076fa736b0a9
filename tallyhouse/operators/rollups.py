"""Rollups of the sales fact and reports over it.

Revenue is computed and summed as an exact DECIMAL and turned into DOUBLE
only after summing, so totals do not depend on row order and every rollup
of a run adds up to the same figures. Rollups carry the run date as their
``txn_date`` whatever the rows' own dates: a partition summarizes what that
run was given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import line_revenue_sql
from tallyhouse.functions.text import strip_white_space_sql
from tallyhouse.operators.quality import RUN_DATE

REVENUE = "revenue"
ISO_RUN_DATE = f"date_format({RUN_DATE}, 'yyyy-MM-dd') AS txn_date"


def with_revenue(fact: DataFrame) -> DataFrame:
    """Adds ``revenue`` = quantity x unit price, exact DECIMAL(21,2), NULL if either is NULL."""
    return fact.selectExpr("*", f"{line_revenue_sql('quantity', 'unit_price')} AS {REVENUE}")


def rollup_by(fact: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per run date and ``keys``: exact revenue sum, unit sum and row count (NULL keys group)."""
    return with_revenue(fact).groupBy(RUN_DATE, *keys).agg(
        F.expr(f"sum({REVENUE})").alias("revenue_exact"),
        F.expr("sum(quantity)").alias("units"),
        F.expr("count(1)").alias("transactions"),
    )


def reroll(fine: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Re-aggregate a finer ``rollup_by`` result to coarser keys; exact, so totals agree."""
    return fine.groupBy(RUN_DATE, *keys).agg(
        F.expr("sum(revenue_exact)").alias("revenue_exact"),
        F.expr("sum(units)").alias("units"),
        F.expr("sum(transactions)").alias("transactions"),
    )


def region_rows(rolled: DataFrame) -> DataFrame:
    return rolled.selectExpr(
        "region",
        "CAST(revenue_exact AS DOUBLE) AS total_revenue",
        "CAST(units AS BIGINT) AS total_units",
        "CAST(transactions AS BIGINT) AS total_transactions",
        ISO_RUN_DATE,
    )


def product_rows(rolled: DataFrame) -> DataFrame:
    return rolled.selectExpr(
        "product_name",
        "CAST(revenue_exact AS DOUBLE) AS total_revenue",
        "CAST(units AS BIGINT) AS total_units_sold",
        ISO_RUN_DATE,
    )


def region_product_rows(rolled: DataFrame) -> DataFrame:
    return rolled.selectExpr(
        "region",
        "product_name",
        "CAST(revenue_exact AS DOUBLE) AS total_revenue",
        "CAST(units AS BIGINT) AS total_units",
        ISO_RUN_DATE,
    )


def totals_rows(rolled: DataFrame) -> DataFrame:
    return rolled.selectExpr(
        RUN_DATE,
        "CAST(transactions AS BIGINT) AS total_transactions",
        "coalesce(CAST(revenue_exact AS DOUBLE), 0.0) AS total_revenue",
    )


def sales_by_region(fact: DataFrame) -> DataFrame:
    """Per run date and region: revenue, units and transactions (rows with NULL revenue count)."""
    return region_rows(rollup_by(fact, ("region",)))


def sales_by_product(fact: DataFrame) -> DataFrame:
    """Per run date and product: revenue and units sold."""
    return product_rows(rollup_by(fact, ("product_name",)))


def sales_by_region_product(fact: DataFrame) -> DataFrame:
    """Per run date, region and product: revenue and units."""
    return region_product_rows(rollup_by(fact, ("region", "product_name")))


def batch_totals(fact: DataFrame) -> DataFrame:
    """Per run date: transaction count and total revenue, 0 when no revenue is known."""
    return totals_rows(rollup_by(fact, ()))


def stamp_run_date(rollup: DataFrame, run_date: str) -> DataFrame:
    """Label a rollup with the run date it was computed for, as ``yyyy-MM-dd`` text."""
    return rollup.withColumn("txn_date", F.lit(run_date))


def revenue_rank_order(revenue: str, name: str) -> list[Column]:
    """Highest revenue first, NULL revenue last; ties by name in code-point order, NULL last."""
    return [F.col(revenue).desc_nulls_last(), F.col(name).asc_nulls_last()]


def order_by_revenue(products: DataFrame) -> DataFrame:
    """Adds ``position`` 1.. per txn_date by revenue; every product is kept.

    The window is partitioned by date over an already aggregated rollup, so
    each partition holds one date's products.
    """
    return products.selectExpr(
        "*",
        "CAST(row_number() OVER (PARTITION BY txn_date ORDER BY total_revenue DESC NULLS LAST, "
        "product_name ASC NULLS LAST) AS INT) AS position",
    )


def top_k_products(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products of each date (all of them if fewer)."""
    return order_by_revenue(products).where(F.col("position") <= k)


def region_product_share(fact: DataFrame) -> DataFrame:
    """Each product's share of its region's revenue per run date; NULL when undefined.

    The denominator is summed exactly, over the region x product rollup of
    the same date (a window over an aggregated, per-date partition).
    """
    rolled = rollup_by(fact, ("region", "product_name"))
    return rolled.selectExpr(
        "*", f"sum(revenue_exact) OVER (PARTITION BY {RUN_DATE}, region) AS region_total"
    ).selectExpr(
        "region",
        "product_name",
        "CAST(revenue_exact AS DOUBLE) AS total_revenue",
        "CASE WHEN revenue_exact IS NOT NULL AND region_total <> 0 "
        "THEN CAST(revenue_exact AS DOUBLE) / CAST(region_total AS DOUBLE) END AS region_share",
        ISO_RUN_DATE,
    )


def channel_mix_by_day(fact: DataFrame) -> DataFrame:
    """Per run date and channel: transactions, revenue and the channel's share of the day's revenue."""
    rolled = rollup_by(fact, ("source_channel",))
    return rolled.selectExpr("*", f"sum(revenue_exact) OVER (PARTITION BY {RUN_DATE}) AS day_total").selectExpr(
        RUN_DATE,
        "source_channel",
        "CAST(transactions AS BIGINT) AS transactions",
        "CAST(revenue_exact AS DOUBLE) AS revenue",
        "CASE WHEN revenue_exact IS NOT NULL AND day_total IS NOT NULL AND day_total <> 0 "
        "THEN CAST(revenue_exact AS DOUBLE) / CAST(day_total AS DOUBLE) END AS revenue_share",
    )


def late_order_report(fact: DataFrame) -> DataFrame:
    """Per run date and channel: rows dated before the run, undated rows, worst lag and late revenue."""
    late = f"txn_date < {RUN_DATE}"
    return with_revenue(fact).groupBy(RUN_DATE, "source_channel").agg(
        F.expr(f"count_if({late})").alias("late_rows"),
        F.expr("count_if(txn_date IS NULL)").alias("undated_rows"),
        F.expr(f"max(CASE WHEN {late} THEN datediff({RUN_DATE}, txn_date) END)").alias("max_lag_days"),
        F.expr(f"CAST(sum(CASE WHEN {late} THEN {REVENUE} END) AS DOUBLE)").alias("late_revenue"),
    )


def sales_by_order_date(fact: DataFrame) -> DataFrame:
    """Sales restated by each transaction's own day, each (channel, txn_id) counted once.

    Only the row of the latest run date that carried a transaction counts. The
    latest copy is found with a grouped ``max`` (bounded by the number of run
    dates per key and combined map-side), then rolled up by day and region.
    """
    latest = (
        with_revenue(fact)
        .groupBy("source_channel", "txn_id")
        .agg(F.expr(f"max(named_struct('d', {RUN_DATE}, 'txn_date', txn_date, 'region', region, "
                    f"'quantity', quantity, 'revenue', {REVENUE}))").alias("l"))
        .selectExpr("l.txn_date AS txn_date", "l.region AS region", "l.quantity AS quantity", "l.revenue AS revenue")
    )
    return latest.groupBy("txn_date", "region").agg(
        F.expr(f"CAST(sum({REVENUE}) AS DOUBLE)").alias("total_revenue"),
        F.expr("CAST(sum(quantity) AS BIGINT)").alias("total_units"),
        F.expr("count(1)").alias("total_transactions"),
    )


def top_customers_by_revenue(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most revenue over all runs, with their share of all customer revenue.

    The share's denominator is a scalar subquery over the per-customer sums,
    so no join or single-partition window over all customers is needed; only
    the top ``k`` rows reach the final sort.
    """
    per_customer = (
        with_revenue(fact)
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr(f"sum({REVENUE})").alias("revenue_exact"), F.expr("count(1)").alias("transactions"))
    )
    total = per_customer.agg(F.expr("sum(revenue_exact)").alias("t")).scalar()
    top = per_customer.orderBy(F.col("revenue_exact").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    share = F.when(total != 0, F.col("revenue_exact").cast("double") / total.cast("double"))
    w = Window.orderBy(F.col("revenue_exact").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).alias("position"),
        "customer_id",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("transactions").cast("bigint").alias("transactions"),
        share.alias("share"),
    )


def cross_run_duplicates(db_fact: DataFrame) -> DataFrame:
    """Orders valid on two or more run dates, with the revenue counted again after the first run.

    A key can be valid at most once per run date, so each group is bounded by
    the number of run dates.
    """
    per_id = with_revenue(db_fact).groupBy("txn_id").agg(
        F.expr("count(1)").alias("run_dates"),
        F.expr(f"min({RUN_DATE})").alias("first_run"),
        F.expr(f"max({RUN_DATE})").alias("last_run"),
        F.expr(f"sum({REVENUE})").alias("all_revenue"),
        F.expr(f"count({REVENUE})").alias("known"),
        F.expr(f"min_by({REVENUE}, {RUN_DATE})").alias("first_revenue"),
    )
    later = "CASE WHEN first_revenue IS NULL THEN all_revenue WHEN known > 1 THEN all_revenue - first_revenue END"
    return per_id.where("run_dates >= 2").selectExpr(
        "txn_id", "run_dates", "first_run", "last_run", f"CAST({later} AS DOUBLE) AS double_revenue"
    )


def product_name_variants(orders: DataFrame, drops: DataFrame) -> DataFrame:
    """Product names spelled several ways that differ only in case or surrounding white space."""
    names = (
        orders.selectExpr("product_name AS raw_name")
        .unionByName(drops.selectExpr("item AS raw_name"))
        .where("raw_name IS NOT NULL")
        .groupBy("raw_name")
        .agg(F.expr("count(1)").alias("rows"))
        .selectExpr("raw_name", "rows", f"lower({strip_white_space_sql('raw_name')}) AS base_name")
    )
    return (
        names.selectExpr("*", "count(1) OVER (PARTITION BY base_name) AS spellings")
        .where("spellings >= 2")
        .select("base_name", "raw_name", "rows")
    )


def approx_distinct_customers_by_region(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per region (HyperLogLog++; relative standard deviation ``rsd``)."""
    return fact.groupBy("region").agg(F.expr(f"CAST(approx_count_distinct(customer_id, {rsd!r}) AS DOUBLE)").alias("customers"))


def approx_revenue_quantiles_by_product(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of line revenue per product; rank error about n / accuracy."""
    rev = with_revenue(fact).where(f"{REVENUE} IS NOT NULL")
    q = f"percentile_approx(CAST({REVENUE} AS DOUBLE), array(0.5, 0.9, 0.99), {accuracy})"
    return rev.groupBy("product_name").agg(F.expr("count(1)").alias("n"), F.expr(q).alias("q")).selectExpr(
        "product_name", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def region_spelling_variants(orders: DataFrame, drops: DataFrame) -> DataFrame:
    """Region texts spelled several ways that differ only in case or surrounding white space.

    One row per spelling of such a region, with how many rows of each channel
    carry it; a sentinel like ``' Null '`` shows up next to ``NULL`` and ``null``.
    """
    texts = (
        orders.selectExpr("region AS raw_region", "1 AS db", "0 AS file")
        .unionByName(drops.selectExpr("region AS raw_region", "0 AS db", "1 AS file"))
        .where("raw_region IS NOT NULL")
        .groupBy("raw_region")
        .agg(F.expr("sum(db)").alias("database_rows"), F.expr("sum(file)").alias("file_rows"))
        .selectExpr("*", f"lower({strip_white_space_sql('raw_region')}) AS base_region")
    )
    return (
        texts.selectExpr("*", "count(1) OVER (PARTITION BY base_region) AS spellings")
        .where("spellings >= 2")
        .selectExpr("base_region", "raw_region", "CAST(database_rows AS BIGINT) AS database_rows",
                    "CAST(file_rows AS BIGINT) AS file_rows")
    )


def suspicious_prices(fact: DataFrame) -> DataFrame:
    """Sales priced at zero or less, or over three times or under a third of their product's usual price.

    The usual price is the median of the product's positive prices over all
    run dates. Each distinct price is counted first, so a product that sells
    most of all is still a short list. ``revenue_effect`` is what the sale
    adds to revenue compared with the usual price.
    """
    priced = fact.where("product_name IS NOT NULL AND unit_price IS NOT NULL")
    usual = (
        priced.where("unit_price > 0")
        .groupBy("product_name", "unit_price")
        .agg(F.expr("count(1)").alias("n"))
        .groupBy("product_name")
        .agg(F.expr("CAST(percentile(unit_price, 0.5, n) AS DECIMAL(12,3))").alias("usual"))
    )
    return (
        priced.join(usual, "product_name", "left")
        .where("unit_price <= 0 OR unit_price > 3 * usual OR 3 * unit_price < usual")
        .selectExpr(
            RUN_DATE,
            "source_channel",
            "txn_id",
            "product_name",
            "unit_price",
            "CAST(usual AS DOUBLE) AS usual_price",
            "CAST(quantity * (unit_price - usual) AS DOUBLE) AS revenue_effect",
        )
    )
