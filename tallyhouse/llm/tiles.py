"""Dealing rows into tiles of bounded size, for work on blocks of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt(rows: DataFrame, cell: str, by: str, size: int) -> DataFrame:
    """``rows`` with ``piece``: each cell's rows dealt by a hash of ``by`` into pieces of about ``size`` rows.

    Pass a ``cell`` with a bounded number of values: every task gets their counts.
    """
    pieces = rows.groupBy(cell).agg(F.ceil(F.count("*") / size).alias("pieces"))
    return rows.join(F.broadcast(pieces), cell).withColumn("piece", F.pmod(F.xxhash64(by), "pieces").cast("int")).drop("pieces")
