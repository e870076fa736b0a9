"""Validation of the raw channels: null checks, duplicate keys, quarantine and the gate.

Every raw row gets exactly one status per run date:

* ``null_required_field`` - a required field is NULL (or, on the database
  channel, the region is a NULL sentinel such as ``' Null '``);
* the channel's duplicate reason - one quarantined copy of a key that occurs
  more than once among the rows passing the null check;
* ``dropped`` - the other copies of such a key: they leave the valid set but
  are not counted as rejects;
* ``valid`` - the key occurs exactly once.

Duplicates are found with one grouped aggregation per (date, key) instead of a
count-and-join or a window; the representative copy (first in the channel's
column order, NULLs last) falls out of the same ``min``. Nearly all keys occur
once, so rows are dealt by (date, key) before they are grouped: a task's memory
follows its share of the keys, not the size of the file it reads. Rows failing
the null check never enter that shuffle, so NULL keys cannot pile up in one
partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import DROPPED, NULL_REQUIRED, VALID, Channel
from tallyhouse.functions.sql import any_of, ident, literal
from tallyhouse.functions.text import is_null_sentinel_sql, missing_any_sql, nulls_last_key_sql

RUN_DATE = "run_date"
SOURCE_CHANNEL = "source_channel"
TXN_ID = "txn_id"
STATUS = "status"
COPIES = "copies"
REJECT_REASON = "reject_reason"


def null_rule_sql(channel: Channel) -> str:
    """SQL that is true for rows the channel rejects as ``null_required_field``."""
    checks = [missing_any_sql(channel.required_columns)]
    checks += [is_null_sentinel_sql(ident(c)) for c in channel.sentinel_columns]
    return any_of(checks)


def _key_text(channel: Channel) -> str:
    return f"CAST({ident(channel.key_column)} AS STRING)"


def missing_required(df: DataFrame, channel: Channel) -> DataFrame:
    """Rows in which a required column is NULL, unchanged. Sentinel texts are not NULL here."""
    return df.where(missing_any_sql(channel.required_columns))


def split_on_rule(df: DataFrame, channel: Channel) -> DataFrame:
    """Per date, how many rows the null check keeps and how many it rejects."""
    rule = null_rule_sql(channel)
    return (
        df.groupBy(F.col(channel.date_column).alias(RUN_DATE))
        .agg(F.expr(f"count_if(NOT ({rule}))").alias("kept_rows"), F.expr(f"count_if({rule})").alias("rejected_rows"))
        .selectExpr(f"{literal(channel.name)} AS {SOURCE_CHANNEL}", RUN_DATE, "kept_rows", "rejected_rows")
    )


def passing_rows(df: DataFrame, channel: Channel) -> DataFrame:
    return df.where(f"NOT ({null_rule_sql(channel)})")


def null_rejects(df: DataFrame, channel: Channel) -> DataFrame:
    """Rows rejected by the null check, with their reason; repeated rows repeat."""
    return df.where(null_rule_sql(channel)).selectExpr("*", f"{literal(NULL_REQUIRED)} AS {REJECT_REASON}")


def _dealt_by_key(df: DataFrame, channel: Channel) -> DataFrame:
    """Rows passing the null check, those of one date and key together."""
    return passing_rows(df, channel).repartition(channel.date_column, channel.key_column)


def key_groups(df: DataFrame, channel: Channel) -> DataFrame:
    """One row per (date, key) among rows passing the null check.

    ``copies`` counts the rows carrying the key; the other columns are those of
    the copy that sorts first by the channel's remaining columns, NULLs last.
    Output columns: the channel's source columns, its date column, ``copies``.
    """
    order = channel.order_columns
    grouped = _dealt_by_key(df, channel).groupBy(channel.date_column, channel.key_column).agg(
        F.expr("count(1)").alias(COPIES), F.expr(f"min({nulls_last_key_sql(order)})").alias("_first")
    )
    position = {name: i for i, name in enumerate(order)}
    columns = [f"_first.v{position[c]} AS {ident(c)}" if c in position else ident(c) for c in channel.source_columns]
    return grouped.selectExpr(*columns, ident(channel.date_column), COPIES)


def duplicate_keys(df: DataFrame, channel: Channel) -> DataFrame:
    """Keys seen more than once per date among rows passing the null check, with their copy count."""
    counts = passing_rows(df, channel).groupBy(channel.date_column, channel.key_column).count()
    return counts.where("count > 1").selectExpr(
        f"{literal(channel.name)} AS {SOURCE_CHANNEL}",
        f"{ident(channel.date_column)} AS {RUN_DATE}",
        f"{_key_text(channel)} AS {TXN_ID}",
        f"count AS {COPIES}",
    )


def unique_key_rows(df: DataFrame, channel: Channel) -> DataFrame:
    """Rows whose key occurs exactly once in their date after the null check, unchanged.

    A group that survives holds a single row, so each column is taken with
    its own ``first``; unlike one struct-valued aggregate this lets Catalyst
    drop the columns a consumer never reads before the shuffle.
    """
    columns = df.columns
    others = [c for c in columns if c not in (channel.date_column, channel.key_column)]
    grouped = _dealt_by_key(df, channel).groupBy(channel.date_column, channel.key_column).agg(
        F.expr("count(1)").alias(COPIES), *[F.expr(f"first({ident(c)})").alias(c) for c in others]
    )
    return grouped.where(f"{COPIES} = 1").select(*columns)


def duplicate_representatives(df: DataFrame, channel: Channel) -> DataFrame:
    """The one quarantined copy of every duplicated key, tagged with the duplicate reason."""
    cols = [ident(c) for c in (*channel.source_columns, channel.date_column)]
    return key_groups(df, channel).where(f"{COPIES} > 1").selectExpr(
        *cols, f"{literal(channel.duplicate_reason)} AS {REJECT_REASON}"
    )


def collect_rejects(df: DataFrame, channel: Channel) -> DataFrame:
    """The channel's quarantine: null rejects plus one copy per duplicated key."""
    cols = [ident(c) for c in (*channel.source_columns, channel.date_column)]
    nulls = df.where(null_rule_sql(channel)).selectExpr(*cols, f"{literal(NULL_REQUIRED)} AS {REJECT_REASON}")
    return nulls.unionByName(duplicate_representatives(df, channel))


def classify(df: DataFrame, channel: Channel) -> DataFrame:
    """Every raw row accounted for once, in compact form.

    Null rejects stay as individual rows (``copies`` = 1). Passing rows are
    collapsed to one row per key: ``status`` is ``valid`` for a single copy,
    else the duplicate reason, and ``copies`` carries how many rows the key
    had, so the dropped copies are counted without being kept.
    """
    cols = [ident(c) for c in (*channel.source_columns, channel.date_column)]
    nulls = df.where(null_rule_sql(channel)).selectExpr(
        *cols, f"{literal(NULL_REQUIRED)} AS {STATUS}", f"CAST(1 AS BIGINT) AS {COPIES}"
    )
    status = f"CASE WHEN {COPIES} = 1 THEN {literal(VALID)} ELSE {literal(channel.duplicate_reason)} END AS {STATUS}"
    groups = key_groups(df, channel).selectExpr(*cols, status, COPIES)
    return nulls.unionByName(groups)


def valid_rows(classified: DataFrame, channel: Channel) -> DataFrame:
    """Source rows (with their date) classified as valid."""
    cols = [ident(c) for c in (*channel.source_columns, channel.date_column)]
    return classified.where(f"{STATUS} = {literal(VALID)}").selectExpr(*cols)


def quarantine_rows(classified: DataFrame, channel: Channel) -> DataFrame:
    """Source rows (with their date) that are quarantined, with ``reject_reason``."""
    cols = [ident(c) for c in (*channel.source_columns, channel.date_column)]
    return classified.where(f"{STATUS} <> {literal(VALID)}").selectExpr(*cols, f"{STATUS} AS {REJECT_REASON}")


def status_counts(classified: DataFrame, channel: Channel) -> DataFrame:
    """One row per date, key and status with how many input rows got that status.

    The key is the channel key as text; a NULL key is one key. The rows of a
    date add up to its input row count.
    """
    key = f"{_key_text(channel)} AS {TXN_ID}"
    date = f"{ident(channel.date_column)} AS {RUN_DATE}"
    nulls = (
        classified.where(f"{STATUS} = {literal(NULL_REQUIRED)}")
        .selectExpr(date, key)
        .groupBy(RUN_DATE, TXN_ID)
        .agg(F.expr("count(1)").alias("rows"))
        .selectExpr(RUN_DATE, TXN_ID, f"{literal(NULL_REQUIRED)} AS {STATUS}", "rows")
    )
    outcomes = (
        f"CASE WHEN {STATUS} = {literal(VALID)} THEN array(named_struct('s', {literal(VALID)}, 'r', CAST(1 AS BIGINT))) "
        f"ELSE array(named_struct('s', {STATUS}, 'r', CAST(1 AS BIGINT)), "
        f"named_struct('s', {literal(DROPPED)}, 'r', CAST({COPIES} - 1 AS BIGINT))) END"
    )
    kept = (
        classified.where(f"{STATUS} <> {literal(NULL_REQUIRED)}")
        .selectExpr(date, key, f"explode({outcomes}) AS o")
        .selectExpr(RUN_DATE, TXN_ID, f"o.s AS {STATUS}", "o.r AS rows")
    )
    return nulls.unionByName(kept).selectExpr(f"{literal(channel.name)} AS {SOURCE_CHANNEL}", RUN_DATE, TXN_ID, STATUS, "rows")


def channel_summary(classified: DataFrame, channel: Channel) -> DataFrame:
    """Per date: total, valid, rejected and dropped rows of one channel."""
    valid, nulls = literal(VALID), literal(NULL_REQUIRED)
    return classified.groupBy(F.col(channel.date_column).alias(RUN_DATE)).agg(
        F.expr(f"sum({COPIES})").alias("total_rows"),
        F.expr(f"count_if({STATUS} = {valid})").alias("valid_rows"),
        F.expr(f"count_if({STATUS} <> {valid})").alias("rejected_rows"),
        F.expr(f"coalesce(sum(CASE WHEN {STATUS} NOT IN ({valid}, {nulls}) THEN {COPIES} - 1 END), 0)").alias("dropped_rows"),
        F.expr(literal(channel.name)).alias(SOURCE_CHANNEL),
    )


MEASURES = ("total_rows", "valid_rows", "rejected_rows", "dropped_rows")


def validation_summary(channel_summaries: list[DataFrame]) -> DataFrame:
    """Channel rows per date plus a pooled row (``source_channel`` NULL) that sums them."""
    both = reduce(DataFrame.unionByName, channel_summaries)
    rolled = both.rollup(RUN_DATE, SOURCE_CHANNEL).agg(*[F.expr(f"sum({m})").alias(m) for m in MEASURES])
    return rolled.where(f"{RUN_DATE} IS NOT NULL").selectExpr(
        RUN_DATE, SOURCE_CHANNEL, *[f"CAST({m} AS BIGINT) AS {m}" for m in MEASURES]
    )


def gate_sql(total: str, rejected: str, max_reject_pct: float) -> list[str]:
    """Pooled reject percentage (0 for no rows) and whether it is within the threshold."""
    pct = f"coalesce(try_divide(CAST({rejected} AS DOUBLE) * 100.0, CAST({total} AS DOUBLE)), 0.0)"
    return [
        f"CAST({total} AS BIGINT) AS total_rows",
        f"CAST({rejected} AS BIGINT) AS rejected_rows",
        f"{pct} AS reject_pct",
        f"{pct} <= {float(max_reject_pct)!r} AS passed",
    ]


def quality_gate_by_date(summary: DataFrame, max_reject_pct: float = 5.0) -> DataFrame:
    """The gate for every date of a validation summary, from its pooled rows."""
    pooled = summary.where(f"{SOURCE_CHANNEL} IS NULL")
    return pooled.selectExpr(RUN_DATE, *gate_sql("total_rows", "rejected_rows", max_reject_pct))


def quality_gate(summary: DataFrame, max_reject_pct: float = 5.0) -> DataFrame:
    """One row: the gate pooled over every channel row of ``summary`` (zero rows give 0%)."""
    totals = summary.where(f"{SOURCE_CHANNEL} IS NOT NULL").agg(
        F.expr("coalesce(sum(total_rows), 0)").alias("t"), F.expr("coalesce(sum(rejected_rows), 0)").alias("r")
    )
    return totals.selectExpr(*gate_sql("t", "r", max_reject_pct))


def null_field_profile(df: DataFrame, channel: Channel, text_columns: tuple[str, ...]) -> DataFrame:
    """Per date and source column: NULL count, sentinel count (text columns only) and row count.

    One aggregation pass over the channel, unpivoted afterwards.
    """
    aggs = [F.expr("count(1)").alias("total_rows")]
    for i, name in enumerate(channel.source_columns):
        aggs.append(F.expr(f"count_if({ident(name)} IS NULL)").alias(f"n{i}"))
        sentinel = f"count_if({is_null_sentinel_sql(ident(name))})" if name in text_columns else "CAST(0 AS BIGINT)"
        aggs.append(F.expr(sentinel).alias(f"s{i}"))
    wide = df.groupBy(F.col(channel.date_column).alias(RUN_DATE)).agg(*aggs)
    cells = ", ".join(
        f"named_struct('column_name', {literal(name)}, 'null_rows', n{i}, 'sentinel_rows', s{i})"
        for i, name in enumerate(channel.source_columns)
    )
    return wide.selectExpr(RUN_DATE, "total_rows", f"inline(array({cells}))").selectExpr(
        RUN_DATE, f"{literal(channel.name)} AS {SOURCE_CHANNEL}", "column_name", "null_rows", "sentinel_rows", "total_rows"
    )


def reject_reason_profile(classified: DataFrame, channel: Channel) -> DataFrame:
    """Quarantined rows per date and reason of one channel (dropped copies are not quarantined)."""
    return (
        classified.where(f"{STATUS} <> {literal(VALID)}")
        .groupBy(F.col(channel.date_column).alias(RUN_DATE), F.col(STATUS).alias(REJECT_REASON))
        .agg(F.expr("count(1)").alias("rows"))
        .selectExpr(RUN_DATE, f"{literal(channel.name)} AS {SOURCE_CHANNEL}", REJECT_REASON, "rows")
    )
