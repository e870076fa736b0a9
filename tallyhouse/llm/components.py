"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.store import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node linked to it, for every node of ``links`` (columns ``a`` and ``b``).

    Each pass takes the smallest root among a node's neighbours and then the
    root of that root, so paths shorten by half or more.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("low"))
        above = roots.select(F.col("node").alias("low"), F.col("root").alias("top"))
        moved = lower.join(above, "low", "left").select("node", F.least("low", "top").alias("root"), F.col("root").alias("old"))
        moved = saved(moved, "roots")
        roots = moved.select("node", "root")
        if moved.where("root < old").isEmpty():
            return roots
