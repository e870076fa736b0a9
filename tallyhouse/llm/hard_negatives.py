"""Hard negatives for contrastive training, found with bounds along a spanning tree of anchors.

A hard negative of an anchor and one of its positives is a row of another
label whose score (inner product with the anchor) lies in a window below the
positive's score. Anchors are dealt into blocks, and each block's anchors are
joined by a minimum spanning tree. Once a candidate's score at a parent is
known, its score at a child differs by no more than the distance between the
two anchors times the candidate's length. Only candidates whose bounds overlap
a window of the child are scored again; the others pass wider bounds on. The
closer the anchors, the fewer scores are worked out.

Components are scaled and rounded down to whole numbers, so scores are exact.
Rows take no part if their id, label or vector is null, a component is null or
not finite, or the vector has another length than most. Rows that repeat an id
count as one, the one with the smallest label, then vector. Ties go to the
smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.store import rows_per_batch, saved
from tallyhouse.llm.tiles import dealt

ANCHORS = 512
CANDIDATES = 8192
#: Pairs of blocks that a task holds in memory.
BLOCKS_AT_ONCE = 4
#: Blocks of candidates are dealt into at most so many groups. Each group gets one copy of every anchor.
GROUPS = 128
#: Anchors are grouped by at most so many comparisons of two components.
MOST_BITS = 16


@dataclass(frozen=True)
class AnchorTree:
    """A block of anchors in an order that puts parents before children; ``levels`` holds those of equal depth."""

    vectors: np.ndarray
    parent: np.ndarray
    distance: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray) -> AnchorTree:
        """Grows a minimum spanning tree from the first anchor."""
        n = len(vectors)
        squares = (vectors**2).sum(1)
        parent, depth, distance = np.zeros(n, int), np.zeros(n, int), np.full(n, np.inf)
        left, at = np.ones(n, bool), 0
        for _ in range(n):
            left[at] = False
            apart = np.sqrt(np.maximum(squares + squares[at] - 2 * vectors @ vectors[at], 0))
            closer = left & (apart < distance)
            distance[closer], parent[closer] = apart[closer], at
            if left.any():
                at = int(np.where(left, distance, np.inf).argmin())
                depth[at] = depth[parent[at]] + 1
        return cls(vectors, parent, distance, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)])

    def scores(self, others: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, int]:
        """Scores of all ``others`` at every anchor, NaN where they are surely outside ``low`` to ``high``; and how many were worked out."""
        length = np.sqrt((others**2).sum(1))
        least = np.empty((len(self.vectors), len(others)))
        most, worked = np.empty_like(least), 0
        for level in self.levels:
            if level[0] == 0:
                wanted = np.arange(len(others))
            else:
                reach = self.distance[level, None] * length + 0.5
                least[level], most[level] = least[self.parent[level]] - reach, most[self.parent[level]] + reach
                wanted = np.flatnonzero(((most[level] >= low[level, None]) & (least[level] <= high[level, None])).any(0))
            exact = self.vectors[level] @ others[wanted].T
            least[np.ix_(level, wanted)] = most[np.ix_(level, wanted)] = exact
            worked += exact.size
        return np.where(least == most, least, np.nan), worked


def labelled_vectors(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``v``, the usable vectors as whole numbers."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0) & F.coalesce(finite, F.lit(False)))
    rows = rows.select("id", "label", F.transform("x", lambda x: F.floor(x * float(scale))).alias("v"))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (usual["n"] if usual else 0))
    return rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")


def _packed(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per cell and piece, with each of ``columns`` (name and numpy type) as one array of bytes."""

    def pack(table: pa.Table) -> pa.Table:
        parts = {}
        for name, kind in columns.items():
            values = table.column(name).combine_chunks()
            values = values.flatten() if pa.types.is_list(values.type) else values
            parts[name] = pa.array([values.to_numpy(zero_copy_only=False).astype(kind).tobytes()], pa.binary())
        return pa.table({"cell": table.column("cell")[:1], "piece": table.column("piece")[:1], **parts})

    schema = "cell int, piece int, " + ", ".join(f"{x} binary" for x in columns)
    return rows.select("cell", "piece", *columns).groupBy("cell", "piece").applyInArrow(pack, schema)


def _near_blocks(anchors: DataFrame) -> DataFrame:
    """Deals anchors into blocks, those that point in similar directions together."""
    width = anchors.select(F.size("v")).first()
    bits = min(MOST_BITS, (width[0] if width else 0) // 2, max(0, int(np.ceil(np.log2(max(anchors.count(), 1) / ANCHORS)))))
    signs = [F.when(F.col("v")[2 * i] > F.col("v")[2 * i + 1], 2**i).otherwise(0) for i in range(bits)]
    return dealt(anchors.withColumn("cell", sum(signs, F.lit(0)).cast("int")), "cell", "id", ANCHORS)


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = found.sort_values(["anchor", "window", "score", "id"], ascending=[True, True, False, True])
    return ordered[ordered.groupby(["anchor", "window"]).cumcount() < k]


def _solve(k: int, share: tuple[int, int] | None):
    """Best rows of each block of candidates: of the anchor's label without ``share``, else of the others inside each window."""

    def windows(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        if share is None:
            return np.full((n, 1), -np.inf), np.full((n, 1), np.inf)
        scores = scores.reshape(n, -1)
        return scores * share[0], scores * share[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, others, other_labels = (np.frombuffer(row[x], np.int64) for x in ("a_id", "a_label", "id", "label"))
                tree = AnchorTree.of(np.frombuffer(row["a_v"]).reshape(len(ids), -1))
                low, high = windows(np.frombuffer(row["a_positives"]), len(ids))
                with np.errstate(invalid="ignore"):
                    scores, _ = tree.scores(
                        np.frombuffer(row["v"]).reshape(len(others), -1), np.nanmin(low, 1) / 100, np.nanmax(high, 1) / 100
                    )
                same = labels[:, None] == other_labels
                allowed = same & (ids[:, None] != others) if share is None else ~same
                for window in range(low.shape[1]):
                    fits = allowed & (100 * scores >= low[:, window, None]) & (100 * scores <= high[:, window, None])
                    anchor, at = np.nonzero(fits)
                    found = pd.DataFrame({"anchor": ids[anchor], "window": window, "id": others[at], "score": scores[anchor, at].astype(np.int64)})
                    yield pa.RecordBatch.from_pandas(_best(found, k), preserve_index=False)

    return run


def block_pairs(blocks: DataFrame, packs: DataFrame) -> DataFrame:
    """Every block of anchors (columns ``a_...``) beside every block of candidates.

    They meet in a shuffle: the copies of all anchors are too many for one process.
    """
    last = packs.agg(F.max("piece")).first()[0] or 0
    group = F.explode(F.sequence(F.lit(0), F.lit(min(last, GROUPS - 1)))).alias("group")
    copies = blocks.select(*[F.col(x).alias(f"a_{x}") for x in ("id", "label", "v", "positives")], group)
    return copies.join(packs.withColumn("group", F.col("piece") % GROUPS).hint("merge"), "group")


def _search(anchors: DataFrame, packs: DataFrame, k: int, share: tuple[int, int] | None = None) -> DataFrame:
    """The ``k`` best matches per anchor and window, over all blocks of candidates."""
    blocks = _packed(_near_blocks(saved(anchors, "anchors")), {"id": "i8", "label": "i8", "v": "f8", "positives": "f8"})
    met = block_pairs(blocks, packs)
    with rows_per_batch(packs.sparkSession, BLOCKS_AT_ONCE):
        found = saved(met.mapInArrow(_solve(k, share), "anchor long, window long, id long, score long"), "found")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    key: str = "id",
    vector: str = "vector",
    label: str = "label",
    scale: int = 256,
) -> DataFrame:
    """Per anchor and positive the first ``negatives`` hard negatives: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Anchors are the rows whose id, as column ``id``, satisfies ``is_anchor``.
    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores. A negative's score is at least ``share[0]`` and at most
    ``share[1]`` percent of the positive's.
    """
    rows = saved(labelled_vectors(vectors, key, vector, label, scale), "vectors")
    packs = _packed(dealt(rows.withColumn("cell", F.lit(0)), "cell", "id", CANDIDATES), {"id": "i8", "label": "i8", "v": "f8"})
    packs = saved(packs.drop("cell"), "packs")
    anchors = rows.where(is_anchor)
    best = _search(anchors.withColumn("positives", F.lit(0.0)), packs, positives)
    best = saved(best.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = best.groupBy("anchor").pivot("place", list(range(1, positives + 1))).agg(F.first("positive_score").cast("double"))
    scores = scores.select(F.col("anchor").alias("id"), F.array(*[F.coalesce(f"`{i}`", F.lit(float("nan"))) for i in range(1, positives + 1)]).alias("positives"))
    found = _search(anchors.join(scores, "id"), packs, negatives, share)
    named = found.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    chosen = best.join(named, ["anchor", "place"])
    return chosen.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
