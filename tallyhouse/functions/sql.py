"""Helpers for writing column expressions as Spark SQL text.

Building an expression through ``F.expr`` or ``selectExpr`` costs one call
into the JVM however large the expression, where the Column API costs a few
calls per node; for the wide predicates and parsers of the batch that is the
difference between milliseconds and seconds of driver time per stage.
"""

from __future__ import annotations

from collections.abc import Iterable


def ident(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A SQL string literal holding ``text`` exactly (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({c})" for c in conditions)
