"""Lenient number parsing, quantity repair and line revenue.

Parsing never fails a job: text that is not a plain number gives NULL. The
accepted shapes are checked with ASCII-only patterns before casting, because
Spark's cast also accepts forms the file channel must reject (full-width
digits, ``1.0`` as an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.sql import ident, literal

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Sign, integer digits without leading zeros, and the first three fractional digits.
DECIMAL_PARTS = r"^([+-]?)0*([0-9]*)(\.([0-9]{0,3})[0-9]*)?\z"
INT_MIN = -(2**31)


def lenient_int_sql(expr: str, data_type: str = "bigint") -> str:
    """Trimmed text as an optionally signed run of decimal digits, else NULL (also outside ``data_type``)."""
    text = f"trim({expr})"
    return f"CASE WHEN {text} RLIKE {literal(INTEGER_TEXT)} THEN try_cast({text} AS {data_type}) END"


def lenient_decimal_sql(expr: str, integer_digits: int = 8) -> str:
    """Trimmed text as a decimal number rounded half away from zero to cents, else NULL.

    The text may carry a sign and at most one decimal point. Rounding to two
    places depends only on the third fractional digit, so the text is cut
    after it before casting; the cast is then exact whatever the text's
    length. Results whose size is not below ``10 ** integer_digits`` are NULL.
    """
    text = f"trim({expr})"
    parts = literal(DECIMAL_PARTS)
    sign = f"regexp_extract({text}, {parts}, 1)"
    whole = f"regexp_extract({text}, {parts}, 2)"
    frac = f"regexp_extract({text}, {parts}, 4)"
    cut = f"concat({sign}, CASE WHEN {whole} = '' THEN '0' ELSE {whole} END, '.', rpad({frac}, 3, '0'))"
    rounded = f"round(try_cast({cut} AS DECIMAL({integer_digits + 3},3)), 2)"
    return (
        f"CASE WHEN {text} RLIKE {literal(DECIMAL_TEXT)} AND length({whole}) <= {integer_digits} "
        f"AND abs({rounded}) < {10**integer_digits} "
        f"THEN CAST({rounded} AS DECIMAL({integer_digits + 2},2)) END"
    )


def repair_negative_sql(expr: str) -> tuple[str, str]:
    """Absolute quantity and the flag ``quantity < 0``, both NULL for NULL.

    Negative quantities are sales typed with the wrong sign, not returns. The
    smallest INT has no absolute value in INT and gives NULL.
    """
    return f"CASE WHEN {expr} <> {INT_MIN} THEN abs({expr}) END", f"{expr} < 0"


def line_revenue_sql(quantity: str, unit_price: str) -> str:
    """Quantity times unit price as an exact DECIMAL(21,2); NULL if either is NULL."""
    return f"CAST({quantity} AS DECIMAL(10,0)) * {unit_price}"


def lenient_int(name: str, data_type: str = "bigint") -> Column:
    return F.expr(lenient_int_sql(ident(name), data_type))


def lenient_decimal(name: str, integer_digits: int = 8) -> Column:
    return F.expr(lenient_decimal_sql(ident(name), integer_digits))


def repair_negative(name: str) -> tuple[Column, Column]:
    repaired, negative = repair_negative_sql(ident(name))
    return F.expr(repaired), F.expr(negative)


def line_revenue(quantity: str, unit_price: str) -> Column:
    return F.expr(line_revenue_sql(ident(quantity), ident(unit_price)))
