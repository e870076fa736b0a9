"""Following up on what arrived: sales that never reached the warehouse, and the figures of every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import DATABASE, FILE, NULL_REQUIRED, Channel
from tallyhouse.functions.numbers import lenient_decimal_sql, lenient_int_sql, line_revenue_sql, repair_negative_sql
from tallyhouse.functions.sql import ident, literal
from tallyhouse.operators.quality import RUN_DATE, SOURCE_CHANNEL, TXN_ID, gate_sql, null_rule_sql
from tallyhouse.operators.rollups import REVENUE, with_revenue

#: Quantity and unit price of a raw row, read as conforming reads them.
AMOUNTS = {
    DATABASE.name: ("quantity", "CAST(unit_price AS DECIMAL(10,2))"),
    FILE.name: (lenient_int_sql("qty", "int"), lenient_decimal_sql("price")),
}

#: A run log without its date.
FIGURES = "stage string, source_channel string, metric string, value double"
#: What validation counts for each channel.
VALIDATED = ("total_rows", "valid_rows", "rejected_rows")
#: What each stage reports for both channels together.
STAGE_METRICS = {
    "validate": ("total_rows", "rejected_rows", "reject_pct"),
    "transform": ("rows_before", "rows_after", "negatives_fixed"),
    "aggregate": ("total_transactions", "total_revenue"),
    "load": ("region_daily_rows", "region_product_daily_rows"),
}


def _arrivals(raw: DataFrame, channel: Channel) -> DataFrame:
    """Per date and key (NULL being one) how many rows the null check passed and rejected, and the highest revenue of a row."""
    quantity, price = AMOUNTS[channel.name]
    rows = raw.selectExpr(
        f"{ident(channel.date_column)} AS {RUN_DATE}",
        f"CAST({ident(channel.key_column)} AS STRING) AS {TXN_ID}",
        f"{null_rule_sql(channel)} AS rejected",
        f"{quantity} AS quantity",
        f"{price} AS unit_price",
    )
    revenue = line_revenue_sql(repair_negative_sql("quantity")[0], "unit_price")
    return rows.groupBy(RUN_DATE, TXN_ID).agg(
        F.expr("count_if(NOT rejected)").alias("passing"),
        F.expr("count_if(rejected)").alias("rejected"),
        F.expr(f"max({revenue})").alias(REVENUE),
        F.expr(literal(channel.name)).alias(SOURCE_CHANNEL),
        F.expr(literal(channel.duplicate_reason)).alias("duplicate_reason"),
    )


def sales_never_loaded(orders: DataFrame, drops: DataFrame, max_reject_pct: float = 5.0) -> DataFrame:
    """Sales that no run ever loaded: why, when they arrived, and the revenue at stake.

    A sale counts as loaded if it was valid on a date whose gate passed. Else
    the reason closest to loading is given: valid but on failing dates only,
    then duplicated, then lacking a required field. The revenue is that of its
    most valuable row. Rows without a key can't be followed.
    """
    arrived = _arrivals(orders, DATABASE).unionByName(_arrivals(drops, FILE))
    totals = arrived.groupBy(RUN_DATE).agg(
        F.expr("sum(passing + rejected)").alias("n"), F.expr("sum(rejected + CAST(passing > 1 AS INT))").alias("r")
    )
    gates = totals.selectExpr(RUN_DATE, *gate_sql("n", "r", max_reject_pct)).select(RUN_DATE, "passed")
    sales = (
        arrived.where(f"{TXN_ID} IS NOT NULL")
        .join(gates, RUN_DATE)
        .groupBy(SOURCE_CHANNEL, TXN_ID)
        .agg(
            F.expr("bool_or(passing = 1 AND passed)").alias("loaded"),
            F.expr(
                f"CASE WHEN bool_or(passing = 1) THEN 'gate_failed' WHEN bool_or(passing > 1) THEN max(duplicate_reason) ELSE {literal(NULL_REQUIRED)} END"
            ).alias("reason"),
            F.expr(f"min({RUN_DATE})").alias("first_run"),
            F.expr(f"max({RUN_DATE})").alias("last_run"),
            F.expr("sum(passing + rejected)").alias("rows"),
            F.expr(f"CAST(max({REVENUE}) AS DOUBLE)").alias("revenue_at_stake"),
        )
    )
    return sales.where("NOT loaded").select(SOURCE_CHANNEL, TXN_ID, "reason", "first_run", "last_run", "rows", "revenue_at_stake")


def run_log(summary: DataFrame, fact: DataFrame, max_reject_pct: float = 5.0) -> DataFrame:
    """The figures that every date's run reports, one per row: ``run_date``, ``stage``, ``source_channel``, ``metric``, ``value``.

    ``summary`` is the validation summary and ``fact`` the sales fact of all
    dates. Validation reports both channels, also one that delivered nothing;
    the later stages report only for dates whose gate passed.
    """
    per_channel = {f"{m}_{c}": f"sum(CASE WHEN {SOURCE_CHANNEL} = '{c}' THEN {m} END)" for c in (DATABASE.name, FILE.name) for m in VALIDATED}
    days = summary.groupBy(RUN_DATE).agg(
        *[F.expr(f"coalesce({sql}, 0)").alias(name) for name, sql in per_channel.items()]
    )
    both = [f"{m}_{DATABASE.name} + {m}_{FILE.name}" for m in VALIDATED]
    days = days.selectExpr("*", f"{both[1]} AS rows_before", *gate_sql(both[0], both[2], max_reject_pct))
    lines = (
        with_revenue(fact)
        .groupBy(RUN_DATE, "region", "product_name")
        .agg(F.expr("count(1)").alias("n"), F.expr("count_if(was_negative_qty)").alias("negatives"), F.expr(f"sum({REVENUE})").alias(REVENUE))
        .groupBy(RUN_DATE)
        .agg(
            F.expr("sum(n)").alias("rows_after"),
            F.expr("sum(negatives)").alias("negatives_fixed"),
            F.expr("sum(n)").alias("total_transactions"),
            F.expr(f"sum({REVENUE})").alias("total_revenue"),
            F.expr("count(DISTINCT named_struct('region', region))").alias("region_daily_rows"),
            F.expr("count(1)").alias("region_product_daily_rows"),
        )
    )
    figures = [("validate", c, m, f"{m}_{c}") for c in (DATABASE.name, FILE.name) for m in VALIDATED]
    figures += [(stage, None, m, m) for stage, metrics in STAGE_METRICS.items() for m in metrics]
    cells = ", ".join(
        f"named_struct('stage', '{stage}', 'source_channel', {literal(c) if c else 'CAST(NULL AS STRING)'}, 'metric', '{metric}', "
        f"'value', coalesce(CAST({column} AS DOUBLE), 0.0D))"
        for stage, c, metric, column in figures
    )
    rows = days.join(lines, RUN_DATE, "left").selectExpr(RUN_DATE, "passed", f"inline(array({cells}))")
    return rows.where("passed OR stage = 'validate'").drop("passed")


def incomplete_intake_days(orders: DataFrame, drops: DataFrame, days: int = 28) -> DataFrame:
    """Each channel's rows on every calendar day beside its usual number: missing, low, high or ok.

    The usual number is the median of the ``days`` calendar days before,
    leaving out days without rows. Low is under half of it, high over twice.
    The windows run over one row per channel and day.
    """
    arrived = orders.selectExpr(f"'{DATABASE.name}' AS {SOURCE_CHANNEL}", f"{ident(DATABASE.date_column)} AS {RUN_DATE}").unionByName(
        drops.selectExpr(f"'{FILE.name}' AS {SOURCE_CHANNEL}", f"{ident(FILE.date_column)} AS {RUN_DATE}")
    )
    counted = arrived.groupBy(SOURCE_CHANNEL, RUN_DATE).agg(F.expr("count(1)").alias("n"))
    calendar = (
        counted.agg(F.expr(f"sequence(min({RUN_DATE}), max({RUN_DATE}))").alias("days"))
        .selectExpr(f"explode(days) AS {RUN_DATE}")
        .selectExpr(RUN_DATE, f"explode(array('{DATABASE.name}', '{FILE.name}')) AS {SOURCE_CHANNEL}")
    )
    before = f"PARTITION BY {SOURCE_CHANNEL} ORDER BY unix_date({RUN_DATE}) RANGE BETWEEN {int(days)} PRECEDING AND 1 PRECEDING"
    return (
        calendar.join(counted, [SOURCE_CHANNEL, RUN_DATE], "left")
        .selectExpr(SOURCE_CHANNEL, RUN_DATE, "coalesce(n, 0) AS rows", f"percentile(n, 0.5) OVER ({before}) AS usual_rows")
        .selectExpr(
            "*",
            "CASE WHEN rows = 0 THEN 'missing' WHEN rows * 2 < usual_rows THEN 'low' WHEN rows > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status",
        )
    )
