"""Whole-table snapshots of the order database over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    split_column: str | None = None,
    num_ranges: int = 1,
    bounds: tuple[int, int] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read every row of ``table`` with its columns in the declared order; no row filter.

    With ``split_column`` and ``num_ranges`` > 1 the read is split into that
    many parallel range queries over the column. Spark's range split keeps
    rows whose split value is NULL (they go to the first range) and leaves
    the outer ranges open, so no row is lost whatever the bounds. Without
    ``bounds`` they are read from the table with one MIN/MAX query.
    """
    props = dict(properties or {})
    if split_column is None or num_ranges <= 1:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        if bounds is None:
            probe = spark.read.jdbc(
                url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds", properties=props
            ).first()
            lo, hi = (probe[0], probe[1]) if probe is not None and probe[0] is not None else (0, 0)
        else:
            lo, hi = bounds
        df = spark.read.jdbc(
            url,
            table,
            column=split_column,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=num_ranges,
            properties=props,
        )
    lookup = {c.lower(): c for c in df.columns}
    return df.select(*[df[lookup[c.lower()]].alias(c) for c in columns])
