"""Text predicates and clean-ups used by validation and conforming.

Each function has a ``*_sql`` form returning Spark SQL text, used by the
operators inside ``selectExpr``, and a Column form for direct use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.sql import any_of, ident, literal

# Texts that stand for a missing value once trimmed and lower-cased:
# the word null and the two-character NULL marker backslash-n.
NULL_SENTINELS = ("null", "\\n")


def is_null_sentinel_sql(expr: str, tokens: Iterable[str] = NULL_SENTINELS) -> str:
    """True when the value as text, trimmed of spaces and lower-cased, is a NULL sentinel; false for NULL."""
    options = ", ".join(literal(t) for t in tokens)
    return f"coalesce(lower(trim(CAST({expr} AS STRING))) IN ({options}), false)"


def is_null_sentinel(name: str, tokens: Iterable[str] = NULL_SENTINELS) -> Column:
    return F.expr(is_null_sentinel_sql(ident(name), tokens))


def missing_any_sql(columns: Iterable[str]) -> str:
    """True when any of the named columns is NULL."""
    return any_of(f"{ident(c)} IS NULL" for c in columns)


def missing_any(columns: Iterable[str]) -> Column:
    return F.expr(missing_any_sql(columns))


def trim_to_null_sql(expr: str) -> str:
    """Trim surrounding spaces; an empty result becomes NULL. Case is kept."""
    return f"nullif(trim({expr}), '')"


def trim_to_null(name: str) -> Column:
    return F.expr(trim_to_null_sql(ident(name)))


def strip_white_space_sql(expr: str) -> str:
    """Remove any surrounding white space (spaces, tabs, line breaks)."""
    return f"regexp_replace({expr}, {literal(r'^\s+|\s+$')}, '')"


def strip_white_space(name: str) -> Column:
    return F.expr(strip_white_space_sql(ident(name)))


def nulls_last_key_sql(columns: Iterable[str]) -> str:
    """A struct that sorts rows ascending by ``columns`` with NULLs last.

    Each column becomes an (is-null flag, value) pair, so ``min`` over the
    struct picks the first row in that order. Strings compare by code point.
    """
    fields = []
    for i, name in enumerate(columns):
        fields.append(f"'n{i}', {ident(name)} IS NULL, 'v{i}', {ident(name)}")
    return f"named_struct({', '.join(fields)})"


def nulls_last_key(columns: Iterable[str]) -> Column:
    return F.expr(nulls_last_key_sql(columns))
