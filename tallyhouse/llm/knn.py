"""Exact top-k search by inner product, as a Voronoi join.

Vectors are assigned to the nearest of a few pivots, queries and candidates
alike. A query is its pivot plus at most the radius of the cell's queries, so
its score with a candidate is the pivot's score give or take the radius times
the candidate's length. The best of these lower bounds tell what the k-th
match of every query in a cell scores at least. Whole cells of candidates, and
then single ones, that can't reach it are left out; the others are copied to
the cell of queries, packed into blocks, and each block meets the cell's
queries in one matrix product. A cell's blocks are dealt over several tasks.

Components are scaled and rounded down to whole numbers first, so scores are
exact integers. Vectors that are null, hold a null or non-finite component, or
have another length than most take no part. A query never meets rows with its
own id. Ties go to the smaller id.

Repeated rows count once: a match takes one rank for each different score that
the rows of its id reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.store import saved

PIVOTS = 16
#: Pivots are chosen among so many vectors.
SAMPLE = 1024
#: The blocks of a cell are dealt over so many tasks, each of which gets the cell's queries.
PIECES = 8
BLOCK = 4096
SAFE = 1e-6
PACKED = "cell int, ids binary, vectors binary"


@dataclass(frozen=True)
class Cells:
    """Pivots, the radius of each cell's queries, the score that their k-th matches reach, and which cells of candidates can reach it."""

    pivots: np.ndarray
    radius: np.ndarray
    least: np.ndarray
    within_reach: np.ndarray

    def needed(self, cell: int, v: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Places of the candidates in ``v``, of the cells ``own``, that can matter to a cell of queries."""
        at = np.flatnonzero(self.within_reach[cell, own])
        near = v[at]
        return at[near @ self.pivots[cell] + self.radius[cell] * np.sqrt((near**2).sum(1)) >= self.least[cell]]


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``v`` and ``is_query``: the usable vectors as whole numbers."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False)))
    rows = usable.select(F.col(key).cast("long").alias("id"), whole.alias("v"), "is_query")
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual[0] if usual else 0))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _nearest(v: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = np.maximum((v**2).sum(1)[:, None] - 2 * v @ pivots.T + (pivots**2).sum(1), 0)
    cell = apart.argmin(1)
    return cell, np.sqrt(apart[np.arange(len(v)), cell])


def _with_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell, distance = _nearest(_matrix(batch, "v"), pivots)
                added = [pa.array(cell, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "cell", "distance"])

    return rows.mapInArrow(assign, "id long, v array<bigint>, is_query boolean, cell int, distance double")


def far_apart(v: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different rows of ``v``, each as far as possible from those before it."""
    chosen, apart = [0], ((v - v[0]) ** 2).sum(1)
    while len(chosen) < n and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((v - v[chosen[-1]]) ** 2).sum(1))
    return v[chosen]


def _lower_bounds(pivots: np.ndarray, radius: np.ndarray, k: int):
    """The ``k + 1`` ids of each batch with the best lower bounds for each cell of queries."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, v = batch.column("id").to_numpy(), _matrix(batch, "v")
            length = np.sqrt((v**2).sum(1))
            for cell in np.flatnonzero(radius >= 0):
                low = v @ pivots[cell] - radius[cell] * length
                order = np.lexsort((-low, ids))
                first = order[np.unique(ids[order], return_index=True)[1]]
                best = first[np.argsort(-low[first])[: k + 1]]
                values = [np.full(len(best), cell, np.int32), ids[best], low[best]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], ["cell", "id", "low"])

    return bound


def _bounds(rows: DataFrame, pivots: np.ndarray, k: int) -> Cells:
    """What each cell of queries needs, from one summary row per cell."""
    n = len(pivots)
    radius, spread = np.full(n, -np.inf), np.zeros(n)
    for r in rows.groupBy("cell").agg(F.max(F.when(F.col("is_query"), F.col("distance"))).alias("queries"), F.max("distance").alias("all")).collect():
        spread[r["cell"]] = r["all"]
        if r["queries"] is not None:
            radius[r["cell"]] = r["queries"]
    lows = rows.select("id", "v").mapInArrow(_lower_bounds(pivots, radius, k), "cell int, id long, low double")
    best = Window.partitionBy("cell").orderBy(F.desc("low"), "id")
    ranked = lows.groupBy("cell", "id").agg(F.max("low").alias("low")).withColumn("rank", F.row_number().over(best))
    least = np.where(radius >= 0, -np.inf, np.inf)
    for r in ranked.where(F.col("rank") == k + 1).collect():
        least[r["cell"]] = r["low"] - SAFE * (1 + abs(r["low"]))
    size, reach = np.sqrt((pivots**2).sum(1)), np.maximum(radius, 0)
    highest = pivots @ pivots.T + size[:, None] * spread + reach[:, None] * (size + spread)
    return Cells(pivots, reach, least, highest >= least[:, None])


def _packed(rows: DataFrame, cells: Cells | None) -> DataFrame:
    """Blocks of vectors per cell; with ``cells``, of the candidates each cell of queries needs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(cell: int) -> pa.RecordBatch:
            ids, v = (np.concatenate(x) for x in zip(*waiting.pop(cell), strict=True))
            values = [[cell], [ids.tobytes()], [v.tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(values, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["cell", "ids", "vectors"])

        for batch in batches:
            if not batch.num_rows:
                continue
            ids, own = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64), batch.column("cell").to_numpy()
            v = _matrix(batch, "v")
            for cell in range(len(cells.pivots)) if cells else np.unique(own):
                chosen = cells.needed(cell, v, own) if cells else np.flatnonzero(own == cell)
                for start in range(0, len(chosen), BLOCK):
                    at = chosen[start : start + BLOCK]
                    waiting.setdefault(int(cell), []).append((ids[at], v[at]))
                    if sum(len(x) for x, _ in waiting[int(cell)]) >= BLOCK:
                        yield block(int(cell))
        for cell in list(waiting):
            yield block(cell)

    return rows.mapInArrow(pack, PACKED)


def _best(k: int):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, q, others, v in zip(*(batch.column(c).to_pylist() for c in ("q_ids", "q_vectors", "ids", "vectors")), strict=True):
                ids, others = np.frombuffer(ids, np.int64), np.frombuffer(others, np.int64)
                order = np.argsort(others, kind="stable")
                q, v = np.frombuffer(q).reshape(len(ids), -1), np.frombuffer(v).reshape(len(others), -1)[order]
                others = others[order]
                deep = k * int(np.unique(others, return_counts=True)[1].max())
                for start in range(0, len(ids), 256):
                    own = ids[start : start + 256]
                    scores = q[start : start + 256] @ v.T
                    scores[own[:, None] == others[None, :]] = -np.inf
                    if scores.shape[1] > deep:
                        least = np.partition(scores, -deep, axis=1)[:, -deep]
                        row, at = np.nonzero(scores >= least[:, None])
                    else:
                        row, at = np.nonzero(scores > -np.inf)
                    found = scores[row, at]
                    best = np.lexsort((at, -found, row))
                    row, match, found = row[best], others[at[best]], found[best]
                    new = np.ones(len(row), bool)
                    new[1:] = (row[1:] != row[:-1]) | (match[1:] != match[:-1]) | (found[1:] != found[:-1])
                    row, match, found = row[new], match[new], found[new]
                    rank = np.arange(len(row)) - np.searchsorted(row, row)
                    keep = (rank < k) & (found > -np.inf)
                    columns = [own[row[keep]], match[keep], found[keep].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "match_id", "score"])

    return solve


def top_matches(vectors: DataFrame, is_query: Column, k: int, key: str = "id", vector: str = "vector", scale: int = 64) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows: ``query_id``, ``rank``, ``match_id``, ``score``.

    Ids are whole numbers. Scores are exact while they stay below 2**53.
    """
    marked = vectors.select(F.col(key), F.col(vector), F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col(key).isNotNull())
    rows = quantised(marked, key, vector, scale)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()
    if not sample:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, match_id long, score long")
    pivots = far_apart(np.array([r[0] for r in sample], np.float64), PIVOTS)
    placed = saved(_with_cells(rows, pivots), "cells")
    cells = _bounds(placed, pivots, k)
    queries = _packed(placed.where("is_query"), None).withColumnsRenamed({"ids": "q_ids", "vectors": "q_vectors"})
    queries = queries.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    blocks = _packed(placed, cells).withColumn("piece", F.pmod(F.xxhash64("ids"), F.lit(PIECES)).cast("int"))
    met = queries.join(blocks, ["cell", "piece"]).select("q_ids", "q_vectors", "ids", "vectors")
    found = met.mapInArrow(_best(k), "query_id long, match_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "match_id", "score")
