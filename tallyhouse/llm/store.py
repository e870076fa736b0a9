"""Handing intermediate tables from one job to the next, and choosing join sides by size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.plans.config import new_run_folder

BROADCAST_ROWS = 2_000_000
#: Texts that Python code gets at once; some are very long.
TEXTS_PER_BATCH = 1000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder of the cluster's shared scratch space and reads it back.

    The result no longer depends on the executors that computed it.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hands at most ``rows`` rows at a time to Python code that runs inside the block.

    Bounds a task's memory where rows are large. Write results inside the
    block: a lazy table runs under the setting of the moment it is used.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved_texts(df: DataFrame, name: str) -> DataFrame:
    """``saved``, with few rows at a time in Python code, for work on whole texts."""
    with rows_per_batch(df.sparkSession, TEXTS_PER_BATCH):
        return saved(df, name)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a narrow table for broadcasting if it is counted to hold at most ``max_rows``.

    A larger table is returned as it is and joins by a shuffle. Pass only
    tables whose rows have a small fixed width.
    """
    few = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if few else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name, whatever its case."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def with_fields(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the fields of a schema text."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
