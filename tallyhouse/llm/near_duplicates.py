"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

Repeats count: two documents are linked if the multiset overlap of their
shingles is at least 0.8. BagMinHash signatures, cut into bands, put similar
documents into common buckets. Within a bucket not all pairs are compared:
one member, the hub, meets all others, and linked documents merge into one
class. Buckets that still hold several classes go on with nine hubs, which
compares every two members of a bucket of up to ten.

Larger buckets that still hold several classes are mostly documents around a
common passage. Their members are dealt anew by their rarest shingles: two
documents of similarity 0.8 must share one of the rarest fifth of either. Each
member outside the largest class of such a bucket then meets every member of
another class that it can still be similar to, so no link inside a bucket is
lost. Two documents of similarity 0.8 share no bucket at all in about one case
in 14,000, and ever more rarely the closer they are.

Equal texts are copies whatever their length. A null text is a class of its
own. Texts of one to four words match only equal texts. Rows that repeat a
document's key must have equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.bagminhash import band_keys, numbered
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.shingles import shingle_hashes
from tallyhouse.llm.store import broadcast_if_small, saved, saved_texts
from tallyhouse.llm.worker_memory import forget

SIMILARITY = 0.8
HUB_ROUNDS = (1, 9)
#: Shingles are counted in so many cells, which bounds the counts that every task holds.
CELLS = 2**20
#: Absorbs rounding where a similarity is multiplied by a size.
SLACK = 1e-6


def _bags(batch: pa.RecordBatch, column: int) -> list[np.ndarray]:
    lists = batch.column(column)
    values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget()
    for batch in batches:
        bags = _bags(batch, 2)
        columns = [*batch.columns[:2], pa.array([len(x) for x in bags], pa.int32()), pa.array(band_keys(bags), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "content", "size", "bands"])


def _as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget()
    for batch in batches:
        sets = [numbered(x) for x in _bags(batch, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Per document its key, ``class_id`` (the smallest key of its class) and ``class_size``.

    Documents with a null key are left out.
    """
    hashed = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.sha2(F.col(text).cast("binary"), 256).alias("content"), shingle_hashes(text).alias("shingles")
    )
    key_type = hashed.schema["id"].dataType.simpleString()
    sketches = saved_texts(hashed.mapInArrow(_sketch, f"id {key_type}, content string, size int, bands array<bigint>"), "sketches")
    nodes = sketches.where("content is not null").groupBy("content")
    nodes = saved(nodes.agg(F.min("id").alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands")), "nodes")

    members = nodes.select("node", "size", F.lit(0).alias("place"), F.posexplode("bands").alias("band", "value"))
    shared = members.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(shared, ["band", "value"]), "members")
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    members = saved(members.drop("n").join(company, "node").withColumn("class", F.col("node")), "members")

    ids = broadcast_if_small(members.select("node").distinct())
    texts = docs.select(F.col(key).alias("node"), shingle_hashes(text).alias("shingles")).join(ids, "node", "left_semi")
    sets = saved_texts(texts.mapInArrow(_as_sets, f"node {key_type}, shingles array<bigint>"), "sets").dropDuplicates(["node"])

    classes = nodes.select("node", F.col("node").alias("class"))
    compared = 0
    for hubs in HUB_ROUNDS:
        roots = _merged(_pairs(members, _hubs(members, compared, hubs), similarity), sets, similarity)
        classes, members, compared = saved(_moved(classes, roots), "classes"), _moved(members, roots), hubs
        buckets = members.groupBy("band", "value").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"))
        buckets = buckets.where((F.col("low") != F.col("high")) & (F.col("n") > compared + 1)).select("band", "value")
        members = saved(members.join(buckets, ["band", "value"]), "members")
    if not members.isEmpty():
        members = saved(_by_rare_shingles(members, sets, similarity), "members")
        roots = _merged(_pairs(members, _outside_largest_class(members), similarity), sets, similarity)
        classes = saved(_moved(classes, roots), "classes")

    found = sketches.select("id", "content").join(nodes.select("content", "node"), "content", "left")
    found = saved(found.join(classes, "node", "left").select(F.col("id").alias(key), F.coalesce("class", "id").alias("class_id")), "found")
    sizes = broadcast_if_small(found.groupBy("class_id").agg(F.count("*").alias("class_size")).where("class_size > 1"))
    return found.join(sizes, "class_id", "left").select(key, "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"))


def _moved(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with each class replaced by its root, if it has one."""
    return rows.join(roots, "class", "left").withColumn("class", F.coalesce("root", "class")).drop("root").select(*rows.columns)


def _hubs(members: DataFrame, compared: int, hubs: int) -> DataFrame:
    """The first ``hubs`` members of every bucket, without the first ``compared``, which have met everyone before.

    Members that share buckets with the most others come first: the text that a
    group of copies was made from is closest to all of them.
    """
    order = Window.partitionBy("band", "value").orderBy(F.desc("company"), "node")
    ranked = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hubs)
    return ranked.where(F.col("rank") > compared).drop("rank")


def _by_rare_shingles(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The members dealt into one bucket for each of their rarest shingles, with the shingle's ``place`` in that order.

    A similar document shares at least ``similarity`` of a member's shingles,
    so it cannot lack all of the rarest ones taken here, whatever the order.
    """
    nodes = members.select("node", "size", "company", "class").distinct()
    bags = sets.join(nodes.select("node"), "node", "left_semi")
    cells = bags.select(F.explode("shingles").alias("shingle")).groupBy(F.pmod("shingle", F.lit(CELLS)).alias("cell")).count().toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[cells["cell"].to_numpy(np.int64)] = cells["count"]
    shared_counts = members.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = []
            for bag in _bags(batch, 1):
                order = np.lexsort((bag, shared_counts.value[bag % CELLS]))
                rare.append(bag[order[: len(bag) - int(np.ceil(similarity * len(bag) - SLACK)) + 1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rare, pa.list_(pa.int64()))], ["node", "rare"])

    node_type = sets.schema["node"].dataType.simpleString()
    rare = bags.select("node", "shingles").mapInArrow(rarest, f"node {node_type}, rare array<bigint>")
    return rare.select("node", F.posexplode("rare").alias("place", "value")).join(nodes, "node").withColumn("band", F.lit(0))


def _outside_largest_class(members: DataFrame) -> DataFrame:
    """The members of every bucket that are not in its largest class."""
    counted = members.groupBy("band", "value", "class").agg(F.count("*").alias("n"))
    largest = counted.groupBy("band", "value").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("classes"))
    return members.join(largest.where("classes > 1"), ["band", "value"]).where("class != largest").drop("largest", "classes")


def _pairs(members: DataFrame, chosen: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a member and a chosen member of its bucket that have different classes and may be similar.

    What two documents share from their places on bounds their overlap.
    """
    hubs = chosen.select("band", "value", *[F.col(x).alias(f"hub_{x}") for x in ("node", "class", "size", "place")])
    most = F.least(F.col("size") - F.col("place"), F.col("hub_size") - F.col("hub_place"))
    possible = most * (1 + similarity) >= similarity * (F.col("size") + F.col("hub_size")) - SLACK
    met = members.join(hubs, ["band", "value"]).where((F.col("class") != F.col("hub_class")) & possible)
    low, high = F.col("node") < F.col("hub_node"), F.col("class") < F.col("hub_class")
    return met.select(
        F.when(low, F.col("node")).otherwise(F.col("hub_node")).alias("a"),
        F.when(low, F.col("hub_node")).otherwise(F.col("node")).alias("b"),
        F.when(high, F.col("class")).otherwise(F.col("hub_class")).alias("class_a"),
        F.when(high, F.col("hub_class")).otherwise(F.col("class")).alias("class_b"),
    ).distinct()


def _merged(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``class`` and its new ``root`` for every class that a similar pair links to another."""
    links = saved(_similar(saved(pairs, "pairs"), sets, similarity), "links")
    return connected_components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))).withColumnRenamed("node", "class")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose multiset overlap reaches ``similarity``."""
    first, second = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(first, "a").join(second, "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= similarity * (F.size("x") + F.size("y") - shared)).select("class_a", "class_b")
