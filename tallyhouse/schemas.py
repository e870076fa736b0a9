"""Schemas of every dataset the batch touches, declared once.

Nothing is inferred: each reader and writer takes its types from here, so a
stage never re-guesses what an earlier stage produced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)

# Database channel: the order table's columns in their declared order.
ORDER_SOURCE_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_name", StringType()),
        StructField("region", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("order_date", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)
ORDER_SOURCE_COLUMNS = tuple(f.name for f in ORDER_SOURCE_SCHEMA.fields)

# File channel: a day's CSV drop, every field kept as text.
FILE_DROP_COLUMNS = ("txn_id", "cust_id", "item", "region", "qty", "price", "txn_date")
FILE_DROP_SCHEMA = StructType([StructField(c, StringType()) for c in FILE_DROP_COLUMNS])

# The unified sales fact both channels are conformed to.
SALES_FACT_SCHEMA = StructType(
    [
        StructField("txn_id", StringType()),
        StructField("customer_id", LongType()),
        StructField("product_name", StringType()),
        StructField("region", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("txn_date", DateType()),
        StructField("was_negative_qty", BooleanType()),
        StructField("source_channel", StringType()),
    ]
)
SALES_FACT_COLUMNS = tuple(f.name for f in SALES_FACT_SCHEMA.fields)

# Warehouse tables; txn_date (the run date as ISO text) is the partition column.
REGION_DAILY_SCHEMA = StructType(
    [
        StructField("region", StringType()),
        StructField("total_revenue", DoubleType()),
        StructField("total_units", LongType()),
        StructField("total_transactions", LongType()),
        StructField("txn_date", StringType()),
    ]
)
REGION_PRODUCT_DAILY_SCHEMA = StructType(
    [
        StructField("region", StringType()),
        StructField("product_name", StringType()),
        StructField("total_revenue", DoubleType()),
        StructField("total_units", LongType()),
        StructField("txn_date", StringType()),
    ]
)
PRODUCT_DAILY_SCHEMA = StructType(
    [
        StructField("product_name", StringType()),
        StructField("total_revenue", DoubleType()),
        StructField("total_units_sold", LongType()),
        StructField("txn_date", StringType()),
    ]
)
PARTITION_COLUMN = "txn_date"
