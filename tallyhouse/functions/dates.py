"""Strict date parsing of the channels' date texts.

A text parses only when it matches one of the accepted forms exactly: full
width fields, no surrounding characters, and a day that exists. The shape is
checked with a regular expression first because Spark's parser is lenient
about field width and month-name case; the parse itself rejects impossible
days. Anything else gives NULL and the row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.sql import ident, literal

# Accepted forms of the database channel's order date, in order of preference:
# ISO, day-first with slashes, month-first with dashes, and day with an English
# month abbreviation in title case.
MONTH_ABBREVIATIONS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
ISO_DAY = ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
DAY_FIRST_SLASHES = ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
MONTH_FIRST_DASHES = ("MM-dd-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
DAY_MONTH_NAME = ("dd-MMM-yyyy", rf"^[0-9]{{2}}-({MONTH_ABBREVIATIONS})-[0-9]{{4}}$")

MIXED_DATE_FORMS = (ISO_DAY, DAY_FIRST_SLASHES, MONTH_FIRST_DASHES, DAY_MONTH_NAME)


def parse_date_forms_sql(expr: str, forms: Sequence[tuple[str, str]]) -> str:
    """The date given by the first form whose pattern matches the whole text, else NULL."""
    cases = " ".join(
        f"WHEN {expr} RLIKE {literal(shape)} THEN try_to_date({expr}, {literal(fmt)})" for fmt, shape in forms
    )
    return f"CASE {cases} END"


def parse_mixed_date_sql(expr: str) -> str:
    return parse_date_forms_sql(expr, MIXED_DATE_FORMS)


def parse_iso_date_sql(expr: str) -> str:
    return parse_date_forms_sql(expr, (ISO_DAY,))


def parse_mixed_date(name: str) -> Column:
    """Order date text in any of the four database-channel forms, as a DATE."""
    return F.expr(parse_mixed_date_sql(ident(name)))


def parse_iso_date(name: str) -> Column:
    """Transaction date text in ISO form only (``yyyy-MM-dd``), as a DATE."""
    return F.expr(parse_iso_date_sql(ident(name)))
