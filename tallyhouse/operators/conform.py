"""Conforming both channels to the unified sales fact.

The database channel already has typed columns; the file channel is all text
and is parsed leniently. Text fields are trimmed and empty text becomes NULL,
so values that differ only by surrounding spaces group together downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import DATABASE, FILE
from tallyhouse.functions.dates import parse_iso_date_sql, parse_mixed_date_sql
from tallyhouse.functions.numbers import lenient_decimal_sql, lenient_int_sql, repair_negative_sql
from tallyhouse.functions.sql import ident, literal
from tallyhouse.functions.text import nulls_last_key_sql, trim_to_null_sql
from tallyhouse.operators.quality import RUN_DATE, unique_key_rows
from tallyhouse.schemas import SALES_FACT_COLUMNS

FACT_KEY = (RUN_DATE, "source_channel", "txn_id")
# Order that picks the surviving copy of a repeated key, NULLs last.
DEDUPE_ORDER = ("customer_id", "product_name", "region", "quantity", "unit_price", "txn_date", "was_negative_qty")
FACT_COLUMNS = (RUN_DATE, *SALES_FACT_COLUMNS)


def conform_db_channel(rows: DataFrame) -> DataFrame:
    """Database rows (with ``run_date``) in the unified schema; ``created_at`` is dropped."""
    quantity, negative = repair_negative_sql("quantity")
    return rows.selectExpr(
        f"{ident(DATABASE.date_column)} AS {RUN_DATE}",
        "CAST(order_id AS STRING) AS txn_id",
        "CAST(customer_id AS BIGINT) AS customer_id",
        f"{trim_to_null_sql('product_name')} AS product_name",
        f"{trim_to_null_sql('region')} AS region",
        f"{quantity} AS quantity",
        "CAST(unit_price AS DECIMAL(10,2)) AS unit_price",
        f"{parse_mixed_date_sql('order_date')} AS txn_date",
        f"{negative} AS was_negative_qty",
        f"{literal(DATABASE.name)} AS source_channel",
    )


def conform_file_channel(rows: DataFrame) -> DataFrame:
    """File rows (with ``drop_date``) in the unified schema, numbers parsed leniently."""
    parsed = rows.selectExpr(
        f"{ident(FILE.date_column)} AS {RUN_DATE}",
        f"{trim_to_null_sql('txn_id')} AS txn_id",
        f"{lenient_int_sql('cust_id', 'bigint')} AS customer_id",
        f"{trim_to_null_sql('item')} AS product_name",
        f"{trim_to_null_sql('region')} AS region",
        f"{lenient_int_sql('qty', 'int')} AS qty_value",
        f"{lenient_decimal_sql('price')} AS unit_price",
        f"{parse_iso_date_sql('txn_date')} AS txn_date",
    )
    quantity, negative = repair_negative_sql("qty_value")
    return parsed.selectExpr(
        RUN_DATE,
        "txn_id",
        "customer_id",
        "product_name",
        "region",
        f"{quantity} AS quantity",
        "unit_price",
        "txn_date",
        f"{negative} AS was_negative_qty",
        f"{literal(FILE.name)} AS source_channel",
    )


def union_channels(*conformed: DataFrame) -> DataFrame:
    """UNION ALL of conformed channels, matching columns by name."""
    return reduce(DataFrame.unionByName, conformed).select(*FACT_COLUMNS)


def dedupe_by_key(fact: DataFrame, keys: tuple[str, ...] = FACT_KEY, order: tuple[str, ...] = DEDUPE_ORDER) -> DataFrame:
    """One row per key: the first in ``order``, NULLs last, text by code point.

    A NULL key is one key. Implemented as a grouped ``min`` over an ordering
    struct, so repeated keys are combined map-side before the shuffle.
    """
    columns = fact.columns
    grouped = fact.groupBy(*keys).agg(F.expr(f"min({nulls_last_key_sql(order)})").alias("_first"))
    position = {name: i for i, name in enumerate(order)}
    return grouped.selectExpr(*[f"_first.v{position[c]} AS {ident(c)}" if c in position else ident(c) for c in columns])


def conformed_sales(orders: DataFrame, drops: DataFrame) -> DataFrame:
    """The sales fact for every run date: valid rows of both channels, conformed and de-duplicated.

    Database keys are unique per run date after validation and ``order_id`` to
    text is injective, so that channel needs no second de-duplication. The
    file channel does: trimming can make distinct stored ids equal.
    """
    db = conform_db_channel(unique_key_rows(orders, DATABASE))
    files = dedupe_by_key(conform_file_channel(unique_key_rows(drops, FILE)))
    return union_channels(db, files)


def transform_summary(valid_orders: DataFrame, valid_drops: DataFrame, fact: DataFrame) -> DataFrame:
    """Per run date: valid rows before de-duplication, fact rows after, and repaired quantities."""
    before = (
        valid_orders.selectExpr(f"{ident(DATABASE.date_column)} AS {RUN_DATE}")
        .unionByName(valid_drops.selectExpr(f"{ident(FILE.date_column)} AS {RUN_DATE}"))
        .groupBy(RUN_DATE)
        .agg(F.expr("count(1)").alias("rows_before"))
    )
    after = fact.groupBy(RUN_DATE).agg(
        F.expr("count(1)").alias("rows_after"), F.expr("count_if(was_negative_qty)").alias("negatives_fixed")
    )
    return before.join(after, RUN_DATE, "left").selectExpr(
        RUN_DATE,
        "rows_before",
        "CAST(coalesce(rows_after, 0) AS BIGINT) AS rows_after",
        "CAST(coalesce(negatives_fixed, 0) AS BIGINT) AS negatives_fixed",
    )
