"""The two sales channels as configuration.

Both channels run through one code path; everything that differs between
them (key, required fields, sentinel checks, ordering used to pick a
representative copy, the quarantine reason) lives in a ``Channel``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import FILE_DROP_COLUMNS, ORDER_SOURCE_COLUMNS


@dataclass(frozen=True)
class Channel:
    name: str
    date_column: str
    key_column: str
    source_columns: tuple[str, ...]
    required_columns: tuple[str, ...]
    sentinel_columns: tuple[str, ...]
    duplicate_reason: str

    @property
    def order_columns(self) -> tuple[str, ...]:
        """Columns that order the copies of one key, the key itself excluded."""
        return tuple(c for c in self.source_columns if c != self.key_column)

    def key_text(self) -> Column:
        """The channel key as text: decimal digits for numeric keys, as stored otherwise."""
        return F.col(self.key_column).cast("string")


DATABASE = Channel(
    name="mysql",
    date_column="run_date",
    key_column="order_id",
    source_columns=ORDER_SOURCE_COLUMNS,
    required_columns=("order_id", "customer_id", "product_name", "region"),
    sentinel_columns=("region",),
    duplicate_reason="duplicate_order_id",
)

FILE = Channel(
    name="csv",
    date_column="drop_date",
    key_column="txn_id",
    source_columns=FILE_DROP_COLUMNS,
    required_columns=("txn_id", "cust_id", "item", "region"),
    sentinel_columns=(),
    duplicate_reason="duplicate_txn_id",
)

CHANNELS = (DATABASE, FILE)

VALID = "valid"
NULL_REQUIRED = "null_required_field"
DROPPED = "dropped"
