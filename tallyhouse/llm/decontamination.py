"""Finding benchmark items inside documents, with SQL functions only.

A benchmark item is short and a document may be long, so their similarity as
sets is tiny even when the item is copied whole. What counts is containment:
the share of the item's five-word shingles that the document holds. A MinHash
signature of an item is the item's own shingle with the smallest hash under
each of several hash functions; a document that contains the item holds about
the same share of that signature. Items are partitioned by size: each
size class has its own signature length, so that longer items are told apart
as surely as short ones. Candidates are then checked shingle by shingle.

Items of one to four words match where a document holds the whole phrase. Null
and empty texts never match. Rows that repeat a document's key count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shingles import SHINGLE_WORDS, shingle_hashes, word_hashes
from tallyhouse.llm.store import broadcast_if_small, saved

CONTAINMENT = 0.8
SIGNATURE = 8


def item_shingles(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item``, ``width``, ``shingle`` and the number of distinct shingles of the item in ``n``.

    Shingles have five words; that of a shorter item is the whole item.
    """
    width = F.least(F.size(word_hashes(text)), F.lit(SHINGLE_WORDS))
    by_width = [F.when(width == w, shingle_hashes(text, w)) for w in range(1, SHINGLE_WORDS + 1)]
    hashed = items.select(F.col(key).alias("item"), width.alias("width"), F.array_distinct(F.coalesce(*by_width)).alias("_all"))
    return hashed.select("item", "width", F.explode("_all").alias("shingle"), F.size("_all").alias("n")).dropDuplicates(["item", "shingle"])


def item_signatures(shingles: DataFrame, length: int = SIGNATURE) -> DataFrame:
    """The shingles that represent each item: one per hash function, all of them for the smallest items.

    The chance that a document with the share ``c`` of an item's shingles
    holds none of them is at most ``(1 - c) ** length``. Each doubling of the
    item's size adds a hash function.
    """
    drawn = F.greatest(F.lit(length), F.lit(length - 3) + F.floor(F.log2("n")).cast("int"))
    ranked = shingles.withColumn("seed", F.explode(F.sequence(F.lit(1), drawn)))
    return (
        ranked.groupBy("item", "n", "seed")
        .agg(F.min_by("shingle", F.xxhash64("shingle", "seed")).alias("shingle"))
        .select("item", "n", "shingle")
        .distinct()
    )


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Pairs of a document and an item it contains: both keys and the exact ``containment`` (the given share or more)."""
    shingles = saved(item_shingles(items, item_key, text), "item-shingles")
    signatures = broadcast_if_small(item_signatures(shingles))
    widths = sorted(r[0] for r in shingles.select("width").distinct().collect()) or [SHINGLE_WORDS]

    def all_shingles(name: str) -> Column:
        return F.concat(*[shingle_hashes(name, w) for w in widths]) if len(widths) > 1 else shingle_hashes(name, widths[0])

    hashed = docs.select(F.col(doc_key).alias("_doc"), all_shingles(text).alias("_all"))
    met = hashed.select("_doc", F.explode("_all").alias("shingle")).join(signatures, "shingle")
    candidates = saved(met.select("_doc", "item").distinct(), "candidates")

    met_docs = broadcast_if_small(candidates.select("_doc").distinct())
    again = docs.withColumnRenamed(doc_key, "_doc").select("_doc", F.col(text).alias("_text"))
    again = again.join(met_docs.withColumnRenamed("_doc", "_met"), F.col("_doc").eqNullSafe(F.col("_met")), "left_semi")
    held = again.select("_doc", F.explode(F.array_distinct(all_shingles("_text"))).alias("shingle"))
    shared = held.join(broadcast_if_small(shingles), "shingle").groupBy("_doc", "item", "n").agg(F.countDistinct("shingle").alias("_shared"))
    pairs = shared.where(F.col("_shared") >= containment * F.col("n"))
    pairs = pairs.join(
        candidates.withColumnsRenamed({"_doc": "_met", "item": "_found"}),
        F.col("_doc").eqNullSafe(F.col("_met")) & F.col("item").eqNullSafe(F.col("_found")),
        "left_semi",
    )
    return pairs.select(F.col("_doc").alias(doc_key), F.col("item").alias(item_key), (F.col("_shared") / F.col("n")).alias("containment"))
