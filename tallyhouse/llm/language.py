"""Language identification in two steps: the language family, then the language within it.

Related languages share most of their letter patterns, so a single classifier
spends its weights on telling families apart. Here linear support vector
machines first choose the family; within it, one machine per pair of
languages votes. Features are hashed three-byte runs of the lower-cased text
with everything but letters taken out.

A null text, or one without letters, is ``und`` with score 0. Languages that
no training row names are never predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.linear import fit_svm, sigmoid
from tallyhouse.llm.store import with_fields

#: Language codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
UNKNOWN = "und"
FEATURES = 1 << 12
SEGMENT = 1 << 20
#: ASCII letters in lower case, bytes of other characters as they are, a space for all else.
LETTER_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, members in FAMILIES.items() if code in members.split()), code)


def has_letters(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def features(text: str) -> np.ndarray:
    """Square roots of the counts of hashed three-byte runs, scaled to unit length."""
    plain = b" ".join(text.lower().encode("utf-8", "replace").translate(LETTER_BYTES).split())
    counts = np.zeros(FEATURES, np.int64)
    plain = b" " + plain + b" "
    for start in range(0, len(plain) - 2, SEGMENT):
        a = np.frombuffer(plain[start : start + SEGMENT + 2], np.uint8).astype(np.uint32)
        mixed = (a[:-2] * np.uint32(0x9E3779B1)) ^ (a[1:-1] * np.uint32(0x85EBCA6B)) ^ (a[2:] * np.uint32(0xC2B2AE35))
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=FEATURES)
    root = np.sqrt(counts, dtype=np.float32)
    return root / max(float(np.sqrt(counts.sum())), 1.0)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of one machine per family and of one per pair of languages of a family."""

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pairs: dict[str, list[tuple[int, int]]]
    pair_weights: dict[str, np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not has_letters(text):
            return UNKNOWN, 0.0
        x = features(text)
        margins = self.family_weights @ x
        name, sure = list(self.families)[int(margins.argmax())], 1.0
        if len(margins) > 1:
            first, second = np.sort(margins)[::-1][:2]
            sure = float(sigmoid(2 * (first - second)))
        members = self.families[name]
        if len(members) == 1:
            return members[0], sure
        votes, margin = np.zeros(len(members)), np.zeros(len(members))
        for (a, b), m in zip(self.pairs[name], self.pair_weights[name] @ x, strict=True):
            votes[a if m > 0 else b] += 1
            margin[a] += m
            margin[b] -= m
        best = max(range(len(members)), key=lambda i: (votes[i], margin[i], -i))
        return members[best], sure * float(sigmoid(4 * margin[best] / (len(members) - 1)))


def fit(
    docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 1000
) -> LanguageModel:
    """Learns from up to ``per_language`` rows of each language that ``train`` accepts.

    The rows are drawn by a hash of their key, so the sample is repeatable and
    its size does not grow with the corpus.
    """
    known = docs.where(train & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return LanguageModel({}, np.zeros((0, FEATURES)), {}, {})
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000))
    bound = F.element_at(
        F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1.0, per_language / n) * 1_000_000))]), F.col(lang)
    )

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(x.as_py()).astype(np.float16).tobytes() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["x", "lang"])

    rows = known.where(draw < bound).select(text, F.col(lang).alias("lang")).mapInArrow(vectors, "x binary, lang string").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    y = np.array(rows["lang"].to_pylist(), dtype=object)
    families: dict[str, list[str]] = {}
    for language in sorted(set(y)):
        families.setdefault(family_of(language), []).append(language)
    member = np.array([family_of(v) for v in y], dtype=object)
    top = np.stack([fit_svm(x, np.where(member == f, 1, -1)) for f in families])
    pairs = {f: list(combinations(range(len(m)), 2)) for f, m in families.items()}
    weights = {
        f: np.stack([fit_svm(x[at := np.isin(y, [m[a], m[b]])], np.where(y[at] == m[a], 1, -1)) for a, b in pairs[f]])
        for f, m in families.items()
        if pairs[f]
    }
    return LanguageModel(families, top, pairs, weights)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text, replacing columns of these names."""
    kept = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(x.as_py()) for x in batch.column(text)]
            added = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(judge, with_fields(kept, "lang_pred string, score double"))
