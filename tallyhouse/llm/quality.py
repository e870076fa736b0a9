"""Document quality by co-training two views: the text's content and the page's metadata.

Few documents have labels. One classifier sees only how the text is written,
the other only its metadata (source, language, length). In each round both
judge the whole corpus, and each teaches the other some of the documents it is
sure about, drawn evenly. Afterwards both are calibrated on labelled documents
and their joint score judges the whole corpus.

Labels are learned from a sample of bounded size, drawn by a hash of the key.
Null and empty texts have the features of an empty text; null metadata is a
value of its own. Repeated rows are judged alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.language import features
from tallyhouse.llm.linear import fit_logistic, sigmoid
from tallyhouse.llm.store import with_fields

TEXT_BUCKETS = 256
META_BUCKETS = 64
#: Labelled documents to learn from.
SAMPLE = 4000
ROUNDS = 4
#: Documents of each kind that one view teaches the other per round, and how sure it must be.
TAUGHT = 200
SURE = 0.9


def content_view(text: str | None) -> np.ndarray:
    """Folded letter patterns and how much of the text is letters, capitals, digits, symbols and repeated words."""
    text = text or ""
    words = text.split()
    size = max(len(text), 1)
    raw = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
    kinds = np.bincount(KIND[raw], minlength=5)[1:] / size
    shape = [len(set(words)) / max(len(words), 1), min(len(text) / max(len(words), 1), 30) / 30, np.log1p(len(words)) / 12]
    return np.concatenate([features(text).reshape(TEXT_BUCKETS, -1).sum(1), kinds, shape]).astype(np.float32)


#: Kind of each Latin-1 character: 0 space, 1 small letter, 2 capital, 3 digit, 4 symbol.
KIND = np.array([0 if c.isspace() else 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4 for c in map(chr, range(256))])


def metadata_view(values: Sequence[object], length: int) -> np.ndarray:
    """Hashed metadata values and the order of magnitude of the text's length."""
    x = np.zeros(META_BUCKETS + 12, np.float32)
    for i, value in enumerate(values):
        x[zlib.crc32(f"{i}={value}".encode()) % META_BUCKETS] = 1
    x[META_BUCKETS + min(int(np.log2(length + 1) / 2), 11)] = 1
    return x


@dataclass(frozen=True)
class QualityModel:
    content: np.ndarray
    metadata: np.ndarray
    joint: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = np.column_stack([_margin(content, self.content), _margin(metadata, self.metadata)])
        return sigmoid(self.joint[0] + views @ self.joint[1:])


def _margin(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(weights[0] + x @ weights[1:], -8, 8)


def _seen(batch: pa.RecordBatch, metadata: int) -> tuple[np.ndarray, np.ndarray]:
    """Both views of rows that start with a text and ``metadata`` values."""
    texts, values = batch.column(0).to_pylist(), zip(*(batch.column(1 + i).to_pylist() for i in range(metadata)), strict=True)
    return np.stack([content_view(x) for x in texts]), np.stack([metadata_view(v, len(x or "")) for x, v in zip(texts, values, strict=True)])


VIEWS = "content binary, metadata binary"


def _viewed(rows: DataFrame, metadata: int) -> DataFrame:
    """Both views of each row, and its last column as ``y``."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                views = [pa.array([x.tobytes() for x in view]) for view in _seen(batch, metadata)]
                yield pa.RecordBatch.from_arrays([*views, batch.column(-1)], ["content", "metadata", "y"])

    return rows.mapInArrow(look, f"{VIEWS}, y int")


def _taught(rows: DataFrame, metadata: int, weights: list[np.ndarray], count: int) -> DataFrame:
    """Up to ``count`` documents of each label that each view is sure about, with the view as ``teacher``.

    The last column of ``rows`` is a random number; lower ones are drawn first.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            views, draw = _seen(batch, metadata), batch.column(-1).to_numpy()
            for teacher, view in enumerate(views):
                good = sigmoid(_margin(view, weights[teacher]))
                for label, sure in enumerate((good < 1 - SURE, good > SURE)):
                    at = np.flatnonzero(sure)
                    at = at[np.argsort(draw[at])[:count]]
                    lists = [[x.tobytes() for x in v[at]] for v in views] + [[teacher] * len(at), [label] * len(at)]
                    kinds = (pa.binary(), pa.binary(), pa.int32(), pa.int32())
                    columns = [pa.array(x, kind) for x, kind in zip(lists, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(draw[at])], ["content", "metadata", "teacher", "y", "draw"])

    found = rows.mapInArrow(judge, f"{VIEWS}, teacher int, y int, draw long")
    order = Window.partitionBy("teacher", "y").orderBy("draw", "content", "metadata")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank", "draw")


def _arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(b"".join(rows[c].to_pylist()), np.float32).reshape(rows.num_rows, -1) for c in ("content", "metadata"))


def fit(
    docs: DataFrame, labels: DataFrame, train: Column, metadata: Sequence[str] = ("source", "lang"),
    key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE,
) -> QualityModel:
    """Learns from at most ``sample`` labels, and from all documents that ``train`` accepts without theirs."""
    pool = docs.where(train).select(F.col(text).alias("t"), *[F.col(c).alias(f"m{i}") for i, c in enumerate(metadata)], F.col(key).alias("k"))
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("k")).agg(F.max(label).cast("int").alias("y"))
    chosen = pool.select("k").distinct().join(marks, "k").orderBy(F.xxhash64("k"), "k").limit(sample)
    known = pool.join(F.broadcast(chosen), "k").orderBy(F.xxhash64("k", F.lit("quality")), "k", "t").drop("k")
    rows = _viewed(known, len(metadata)).toArrow()
    y = rows["y"].to_numpy()
    if not len(y):
        return QualityModel(np.zeros(1 + TEXT_BUCKETS + 7), np.zeros(1 + META_BUCKETS + 12), np.zeros(3))
    views = _arrays(rows)
    calibrate = np.arange(len(y)) % 4 == 0
    learned = [([view[~calibrate]], [y[~calibrate]]) for view in views]
    for turn in range(ROUNDS + 1):
        weights = [fit_logistic(np.concatenate(x).astype(float), np.concatenate(z).astype(float), ridge=1.0) for x, z in learned]
        if turn < ROUNDS:
            drawn = _taught(pool.withColumn("k", F.xxhash64("k", F.lit(turn))), len(metadata), weights, TAUGHT).toArrow()
            teacher, taught = drawn["teacher"].to_numpy(), drawn["y"].to_numpy()
            for pupil, view in enumerate(_arrays(drawn) if len(taught) else ()):
                learned[pupil][0].append(view[teacher != pupil])
                learned[pupil][1].append(taught[teacher != pupil])
    margins = np.column_stack([_margin(view[calibrate], w) for view, w in zip(views, weights, strict=True)])
    return QualityModel(*weights, fit_logistic(margins.astype(float), y[calibrate].astype(float), ridge=1.0))


def score(docs: DataFrame, model: QualityModel, metadata: Sequence[str] = ("source", "lang"), text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the joint quality score, from 0 to 1, of each whole document in column ``to`` (replaced if present)."""
    kept = docs.drop(to)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, values = batch.column(text).to_pylist(), zip(*(batch.column(c).to_pylist() for c in metadata), strict=True)
            found = np.zeros(0)
            if texts:
                content = np.stack([content_view(x) for x in texts])
                found = sent.value.score(content, np.stack([metadata_view(v, len(x or "")) for x, v in zip(texts, values, strict=True)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, to])

    return kept.mapInArrow(judge, with_fields(kept, f"`{to}` double"))
