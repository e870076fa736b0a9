"""Correcting raw rows that a run rejected, before the run is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.channels import Channel
from tallyhouse.functions.sql import ident, literal

CORRECTIONS = "source_channel string, key string, column string, value string"


def apply_corrections(rows: DataFrame, corrections: DataFrame, channel: Channel) -> DataFrame:
    """``rows`` of a channel with the corrected values in place; everything else stays as it is.

    A correction names the channel, the key as text, the column and its new
    value (NULL empties it), at most one for each column of a key. All rows
    with exactly that key take it, copies included. Corrections without a
    match, or for columns the channel lacks, change nothing. A value that
    the column's type can't hold is an error.
    """
    per_key = (
        corrections.where(F.col("source_channel") == channel.name)
        .where("key IS NOT NULL AND column IS NOT NULL")
        .groupBy(F.col("key").alias("_key"))
        .agg(F.expr("map_from_entries(collect_list(struct(column, value)))").alias("_new"))
    )
    columns = []
    for field in rows.schema.fields:
        name, new = ident(field.name), literal(field.name)
        if field.name in channel.source_columns:
            kind = field.dataType.simpleString()
            columns.append(f"CASE WHEN map_contains_key(_new, {new}) THEN CAST(_new[{new}] AS {kind}) ELSE {name} END AS {name}")
        else:
            columns.append(name)
    return rows.join(per_key, channel.key_text() == F.col("_key"), "left").selectExpr(*columns)
