"""Typed hand-offs between stages, as Parquet.

Parquet keeps types, NULLs, empty text and surrounding spaces exactly, so no
stage has to re-parse what an earlier one wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_stage(df: DataFrame, path: str) -> None:
    """Replace the stage at ``path`` (one run date's directory) with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stage, selecting ``columns`` by name in the given order.

    A missing stage is an error (Spark reports the missing path), never an
    empty result.
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns is not None else df
