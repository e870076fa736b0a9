"""Small hand-made channel inputs with one case per rule of the batch.

The rows are made up for the tests: a few orders and file lines covering
parsing forms, NULLs, sentinels, repeated keys and negative quantities.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from tallyhouse.schemas import FILE_DROP_SCHEMA, ORDER_SOURCE_SCHEMA

RUN = dt.date(2026, 3, 4)
DROP = dt.date(2026, 9, 3)
TS = dt.datetime(2026, 3, 4, 8, 0, 0)

ORDER_ROWS = [
    (1, 10, "Bolt", "North", 2, Decimal("10.00"), "2026-03-04"),
    (2, 11, "Bolt", "South", -3, Decimal("5.50"), "04/03/2026"),
    (3, 12, "Nut", "North", 1, Decimal("100.00"), "03-04-2026"),
    (4, 13, "Nut", "South", 4, Decimal("2.25"), "04-Mar-2026"),
    (5, None, "Bolt", "North", 1, Decimal("1.00"), "2026-03-04"),
    (6, 14, "Bolt", " NULL ", 1, Decimal("1.00"), "2026-03-04"),
    (7, 15, "Nut", "East", 1, Decimal("7.00"), "2026-03-04"),
    (7, 15, "Nut", "East", 1, Decimal("7.00"), "2026-03-04"),
    (7, 15, "Nut", "East", 1, Decimal("7.00"), "2026-03-04"),
    (8, 16, "Nut", None, 5, Decimal("1.00"), "2026-03-04"),
    (8, 16, "Nut", "East", 5, Decimal("1.00"), "2026-03-04"),
    (9, 17, "Bolt", "East", None, Decimal("3.00"), "junk"),
]

FILE_ROWS = [
    ("1", "20", "Bolt", "North", "1", "10.00", "2026-09-03"),
    ("C-2", None, "Nut", "South", "1", "1.00", "2026-09-03"),
    ("C-3", "21", "Nut", "West", "1", "2.00", "2026-09-03"),
    ("C-3", "21", "Nut", "West", "9", "2.00", "2026-09-03"),
    ("C-4", "22", "Nut", "null", "-2", "4.00", "03/09/2026"),
]

ORDER_ARCHIVE = StructType([*ORDER_SOURCE_SCHEMA.fields, StructField("run_date", DateType())])
FILE_ARCHIVE = StructType([*FILE_DROP_SCHEMA.fields, StructField("drop_date", DateType())])


def orders(spark: SparkSession, rows=ORDER_ROWS, run_date: dt.date = RUN):
    return spark.createDataFrame([(*r, TS, run_date) for r in rows], ORDER_ARCHIVE)


def drops(spark: SparkSession, rows=FILE_ROWS, drop_date: dt.date = RUN):
    return spark.createDataFrame([(*r, drop_date) for r in rows], FILE_ARCHIVE)
