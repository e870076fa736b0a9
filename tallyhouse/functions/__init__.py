"""Column-level functions: all built from Spark SQL expressions, no UDFs."""

from tallyhouse.functions.dates import parse_iso_date, parse_mixed_date
from tallyhouse.functions.numbers import (
    lenient_decimal,
    lenient_int,
    line_revenue,
    repair_negative,
)
from tallyhouse.functions.text import is_null_sentinel, missing_any, trim_to_null

__all__ = [
    "parse_iso_date",
    "parse_mixed_date",
    "lenient_decimal",
    "lenient_int",
    "line_revenue",
    "repair_negative",
    "is_null_sentinel",
    "missing_any",
    "trim_to_null",
]
