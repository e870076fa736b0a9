"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A document's fingerprint has 64 bits, each the majority vote of its four-word
shingles' hashes. Two documents are linked if their fingerprints differ in at
most ``radius`` bits, and linked documents form a component.

Distinct fingerprints are sorted into cells by how many bits are set in each
quarter. Fingerprints within the radius have counts that differ by no more
than the radius in total, so only tiles of cells that close are compared; all
others are skipped. Two tiles meet as a matrix of exclusive-ors and bit counts.
Per pair of tiles only enough links are kept to join what belongs together, so
large groups of near copies do not grow into all their pairs.

Case of A to Z and the kind of white space do not count. A text of one to three
words is one shingle; null and wordless texts have fingerprint 0 and are linked
like any other. Repeated rows are linked to each other. A null key is never a
component's id, unless the component holds no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.store import saved
from tallyhouse.llm.tiles import dealt

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
TILE = 4096
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
QUARTERS = 4
#: A cell's number has one digit per quarter; the base leaves room for the counts of neighbours beyond 0 and 16.
BASE = 64


def fingerprint(text: bytes) -> int:
    """The fingerprint of a text in UTF-8, as a signed 64-bit number."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    ends = ends[SHINGLE_WORDS - 1 :] or ends[-1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), COUNTED):
        pairs = zip(starts[at : at + COUNTED], ends[at : at + COUNTED], strict=False)
        hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in pairs])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py() or b"") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _neighbours(radius: int) -> list[int]:
    """What to add to a cell's number to get the cells within ``radius`` of it, each pair of cells from one side only."""
    steps = product(range(-radius, radius + 1), repeat=QUARTERS)
    near = [sum(x * BASE**i for i, x in enumerate(step)) for step in steps if sum(map(abs, step)) <= radius]
    return [x for x in near if x >= 0]


def _joining(near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a matrix of links, the rows and columns that have any, and per entry the first row of its component."""
    row, column = np.nonzero(near)
    rows, columns = np.full(near.shape[0], near.shape[0]), np.full(near.shape[1], near.shape[0])
    rows[row] = row
    while True:
        np.minimum.at(columns, column, rows[row])
        before = rows.copy()
        np.minimum.at(rows, row, columns[column])
        if (rows == before).all():
            return np.unique(row), np.unique(column), np.concatenate([rows[np.unique(row)], columns[np.unique(column)]])


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = batch.column(0), batch.column(1)
            links = [np.zeros((2, 0), np.int64)]
            for x, y in zip(ours, theirs, strict=True):
                a, b = (z.values.to_numpy() for z in (x, y))
                near = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)) <= radius
                if near.any():
                    rows, columns, first = _joining(near)
                    links.append(np.stack([np.concatenate([a[rows], b[columns]]), a[first]]))
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return run


def linked_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within ``radius`` bits of each other."""
    quarter = 64 // QUARTERS
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", i * quarter).bitwiseAND(2**quarter - 1)) for i in range(QUARTERS)]
    cell = sum((n + radius) * BASE**i for i, n in enumerate(counts))
    placed = dealt(prints.select("fingerprint", cell.cast("long").alias("cell")), "cell", "fingerprint", TILE)
    tiles = saved(placed.groupBy("cell", "piece").agg(F.collect_list("fingerprint").alias("prints")), "tiles")
    steps = F.explode(F.array(*map(F.lit, _neighbours(radius)))).alias("step")
    ours = tiles.select("cell", F.col("piece").alias("own_piece"), F.col("prints").alias("own"), steps)
    ours = ours.withColumn("cell", F.col("cell") + F.col("step")).join(F.broadcast(tiles.select("cell").distinct()), "cell", "left_semi")
    met = ours.join(tiles, "cell").where("step > 0 or own_piece <= piece")
    return met.select("own", "prints").mapInArrow(_compare(radius), "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """Per row its key, ``fingerprint`` and ``component_id``, the smallest key of all documents it is linked to."""
    found = saved(fingerprints(docs, key, text), "fingerprints")
    prints = saved(found.groupBy("fingerprint").agg(F.min("id").alias("first")), "prints")
    roots = connected_components(linked_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    smallest = roots.join(prints, "fingerprint").groupBy("root").agg(F.min("first").alias("smallest"))
    merged = roots.join(smallest, "root").select("fingerprint", "smallest")
    component = prints.join(merged, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return found.join(component, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
