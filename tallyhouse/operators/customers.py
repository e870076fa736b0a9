"""Reports on who buys what: cohorts, segments and products bought together.

All take the sales fact of every run date. Each first reduces it to one small
row per customer (or basket) with an aggregate that Spark combines before the
shuffle, so a customer holding a large share of all sales stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.rollups import REVENUE, with_revenue

#: Larger baskets are cut into parts of so many products, whose pairs are formed in different tasks.
BASKET_PART = 256


def customer_retention_cohorts(fact: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later month, and their share of the cohort.

    Months are those of the sales' own days. Sales without a customer or a
    day are left out.
    """
    months = (
        fact.where("customer_id IS NOT NULL AND txn_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr("collect_set(trunc(txn_date, 'MM'))").alias("months"))
    )
    bought = months.selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
    counted = bought.groupBy("cohort_month", "month").agg(F.expr("count(1)").alias("customers"))
    return counted.selectExpr(
        "cohort_month",
        "CAST(months_between(month, cohort_month) AS INT) AS months_later",
        "customers",
        "customers / max(CASE WHEN month = cohort_month THEN customers END) OVER (PARTITION BY cohort_month) AS retention",
    )


def revenue_by_customer_segment(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per customer segment: customers, revenue, share of all revenue, and the largest customer with its share.

    ``profiles`` has one row per customer. Customers without a profile or a
    segment form the segment NULL. Sales are summed per customer before they
    meet the profiles. Ties for the largest customer go to the lowest id.
    """
    spent = with_revenue(fact).where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.expr(f"sum({REVENUE})").alias("spent"))
    known = profiles.selectExpr("customer_id", "nullif(trim(segment), '') AS segment", "customer_name")
    segments = (
        spent.join(known, "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.expr("count(1)").alias("customers"),
            F.expr("sum(spent)").alias("total"),
            F.expr(
                "min(named_struct('unknown', spent IS NULL, 'order', -spent, 'id', customer_id, 'name', customer_name, 'spent', spent))"
            ).alias("top"),
        )
    )
    return segments.selectExpr("*", "sum(total) OVER () AS everything").selectExpr(
        "segment",
        "customers",
        "CAST(total AS DOUBLE) AS revenue",
        "try_divide(CAST(total AS DOUBLE), CAST(everything AS DOUBLE)) AS revenue_share",
        "top.id AS top_customer_id",
        "top.name AS top_customer_name",
        "try_divide(CAST(top.spent AS DOUBLE), CAST(total AS DOUBLE)) AS top_customer_share",
    )


def products_bought_together(fact: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Pairs of products that share baskets, with how many they share and how much more often than chance.

    A basket is what one customer bought on one day over all run dates and
    both channels. Baskets are cut into parts; equal pairs of parts are
    counted together and spread over tasks before they unfold into product
    pairs, so neither common baskets nor very large ones weigh on one task.
    """
    bought = fact.where("customer_id IS NOT NULL AND txn_date IS NOT NULL AND product_name IS NOT NULL")
    bought = bought.select("customer_id", "txn_date", "product_name").distinct()
    baskets = bought.groupBy("customer_id", "txn_date").agg(F.expr("array_sort(collect_list(product_name))").alias("products"))
    parts = f"transform(sequence(0, (size(products) - 1) DIV {part}), i -> slice(products, i * {part} + 1, {part}))"
    cut = baskets.where("size(products) > 1").selectExpr(f"{parts} AS parts").selectExpr("parts", "posexplode(parts) AS (n, first)")
    met = cut.selectExpr("first", "explode(slice(parts, n + 1, size(parts))) AS second").groupBy("first", "second").count()
    pairs = (
        met.selectExpr("explode(first) AS product_a", "second", "count")
        .selectExpr("product_a", "explode(second) AS product_b", "count")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.expr("sum(count)").alias("baskets"))
    )
    total = baskets.agg(F.expr("CAST(count(1) AS DOUBLE)")).scalar()
    single = bought.groupBy("product_name").agg(F.expr("CAST(count(1) AS DOUBLE)").alias("n"))
    return (
        pairs.join(single.selectExpr("product_name AS product_a", "n AS n_a"), "product_a")
        .join(single.selectExpr("product_name AS product_b", "n AS n_b"), "product_b")
        .select("product_a", "product_b", "baskets", (F.col("baskets") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))
    )


#: The measures that customers are rated by, as numbers.
RATED = {"recency": "unix_date(last_day)", "frequency": "sales", "revenue": "revenue_exact"}
#: Values are ranked in so many ranges of each measure, side by side.
RANGES = 200


def _score_floors(per_customer: DataFrame) -> DataFrame:
    """For each measure and score the smallest value that earns it: at most 15 rows.

    Customers are first counted per distinct value, so a value that many share
    is one row. The values are cut into ranges by approximate percentiles and
    ranked inside them, and the customers below each range are added, so ranks
    are exact and no task sorts all values.
    """
    measures = ", ".join(f"named_struct('measure', '{m}', 'value', CAST({sql} AS DECIMAL(38,2)))" for m, sql in RATED.items())
    values = per_customer.selectExpr(f"inline(array({measures}))").groupBy("measure", "value").agg(F.expr("count(1)").alias("n"))
    shares = ", ".join(str(i / RANGES) for i in range(1, RANGES))
    cuts = values.groupBy("measure").agg(F.expr(f"percentile_approx(value, array({shares}))").alias("cuts"))
    placed = values.join(cuts, "measure").selectExpr(
        "measure", "value", "n", "CASE WHEN value IS NULL THEN -1 ELSE size(filter(cuts, c -> c < value)) END AS part"
    )
    parts = placed.groupBy("measure", "part").agg(F.expr("sum(n)").alias("rows")).selectExpr(
        "measure",
        "part",
        "sum(rows) OVER (PARTITION BY measure ORDER BY part) - rows AS before",
        "sum(rows) OVER (PARTITION BY measure) AS total",
    )
    ranked = placed.selectExpr("*", "sum(n) OVER (PARTITION BY measure, part ORDER BY value) - n AS within")
    scored = ranked.join(parts, ["measure", "part"]).selectExpr("measure", "value", "1 + 5 * (before + within) DIV total AS score")
    return scored.where("value IS NOT NULL").groupBy("measure", "score").agg(F.expr("min(value)").alias("floor"))


def customer_value_scores(fact: DataFrame) -> DataFrame:
    """Every customer's last purchase day, sales and revenue, each rated from 1 (lowest fifth) to 5.

    A sale seen on several run dates counts once, as its latest run has it;
    sales without a key or a customer are left out. Equal values earn equal
    scores, and an unknown day or revenue ranks below all known ones.
    """
    latest = (
        with_revenue(fact)
        .where("txn_id IS NOT NULL")
        .groupBy("source_channel", "txn_id")
        .agg(*[F.expr(f"max_by({x}, run_date)").alias(x) for x in ("customer_id", "txn_date", REVENUE)])
    )
    per_customer = (
        latest.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr("max(txn_date)").alias("last_day"), F.expr("count(1)").alias("sales"), F.expr(f"sum({REVENUE})").alias("revenue_exact"))
    )
    floors = _score_floors(per_customer).groupBy().agg(F.expr("collect_list(struct(measure, score, floor))").alias("floors")).scalar()
    rated = per_customer.select("*", floors.alias("floors"))
    scores = [
        f"CAST(coalesce(array_max(transform(filter(floors, f -> f.measure = '{m}' AND f.floor <= {sql}), f -> f.score)), 1) AS INT) AS {m}_score"
        for m, sql in RATED.items()
    ]
    return rated.selectExpr("customer_id", "last_day", "sales", "CAST(revenue_exact AS DOUBLE) AS revenue", *scores)
