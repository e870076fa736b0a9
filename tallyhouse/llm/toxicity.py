"""Toxicity scores that see through disguised spelling.

Writers hide abuse as ``1d10t``, ``i d i o t`` or ``idiiiot``. A piece of
text that might be disguised is read as a lattice of letters: a symbol can
stand for itself or for the letter it resembles, a run of one letter can
stand for one or two of them, and a separator between single letters can be
dropped. A character language model, counted over the whole corpus, picks the
likeliest reading (Viterbi). Runs of letters that labelled toxic documents
hold and clean ones lack then score the restored text.

Letters of all scripts count; only Latin ones can be disguises. Null, empty and letterless texts get the score of a document without any
telling letters. Repeated rows are scored alike, extra columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.letters import FOLD, LETTERS, SCRIPT_LETTERS, gram_codes, letter_codes, script_codes
from tallyhouse.llm.linear import fit_logistic, sigmoid
from tallyhouse.llm.store import TEXTS_PER_BATCH, broadcast_if_small, rows_per_batch, saved
from tallyhouse.llm.worker_memory import memory_of

#: Letters that a symbol can stand for in disguised spelling.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
SEPARATORS = " .-_*~"
#: What the lattice can read in more than one way: look-alikes, repeated letters of either case, separators between letters.
SUSPECT = re.compile(r"[0134578@$!|+€9]|([^\W\d_])\1|[^\W\d_][.\-_*~]+[^\W\d_]", re.IGNORECASE)
HAS_LETTER = re.compile(r"[^\W\d_]")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")

LM_ORDER = 4
CONTEXTS = LETTERS ** (LM_ORDER - 2)
GRAM = 5
TELLING = 3
CACHED_PIECES = 150_000
#: The labels are learned from about so many documents, drawn evenly; the character model counts all documents.
LABELLED_DOCUMENTS = 20_000
#: Letter runs that a task collects before it counts them.
COUNTED_RUNS = 4_000_000
HASH_BITS = 23
READ_AS_LETTER = -0.7
READ_SHORTER = -1.0
DROP_SEPARATOR = -1.0


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of a letter after the three before it, from every document.

    The table has one row per context and one column per letter, so its size
    depends on the alphabet alone. Shorter contexts smooth the longer ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**LM_ORDER, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for grams in gram_codes(letter_codes(value.as_py() or ""), LM_ORDER):
                    if len(grams) > 100_000:
                        total += np.bincount(grams, minlength=len(total))
                    else:
                        np.add.at(total, grams, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counted = docs.select(F.col(text)).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = np.zeros(LETTERS**LM_ORDER)
    found = counted.toArrow()
    grams[found["gram"].to_numpy()] = found["n"].to_numpy()
    likely = np.full(LETTERS, 1 / LETTERS)
    for order in range(1, LM_ORDER + 1):
        n = grams.reshape(-1, LETTERS**order).sum(0).reshape(-1, LETTERS)
        prior = np.tile(likely.reshape(-1, LETTERS), (n.shape[0] // max(1, likely.size // LETTERS), 1))
        likely = (n + 5 * prior) / (n.sum(1, keepdims=True) + 5)
    return np.log(likely).astype(np.float32)


@lru_cache(100_000)
def _readings(run: str) -> list[tuple[tuple[int, ...], float]]:
    """What a run of one repeated character can stand for, with the cost of each reading. Runs of three and more read alike."""
    char, length = run[0], len(run)
    if char in LOOKALIKES:
        letters = [ord(x) - 96 for x in LOOKALIKES[char]]
        doubled = [((x, x), READ_AS_LETTER) for x in letters] if length > 1 else []
        return [((0,), 0.0), *(((x,), READ_AS_LETTER) for x in letters), *doubled]
    code = int(script_codes(char)[1]) if len(script_codes(char)) > 1 else 0
    if not code:
        return [((0,), 0.0), ((), DROP_SEPARATOR)] if char in SEPARATORS else [((0,), 0.0)]
    if length == 1:
        return [((code,), 0.0)]
    return [((code, code), 0.0), ((code,), READ_SHORTER if length == 2 else 0.0)]


RUNS = re.compile(r"(.)\1*", re.DOTALL)


def decode(piece: str, model: np.ndarray | memoryview) -> str:
    """The likeliest plain reading of a possibly disguised piece of text."""
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for run in RUNS.finditer(piece.lower()):
        after: dict[int, tuple[float, tuple | None]] = {}
        for letters, cost in _readings(run[0][:3]):
            for context, (score, path) in best.items():
                score += cost
                for x in letters:
                    if x or context % LETTERS:
                        score += model[context, x]
                        context = context % CONTEXTS * LETTERS + x
                        path = (x, path)
                if context not in after or score > after[context][0]:
                    after[context] = (score, path)
        best = after
    path = max(best.items(), key=lambda x: (x[1][0] + model[x[0], 0] * (x[0] % LETTERS > 0), -x[0]))[1][1]
    out = []
    while path:
        out.append(path[0])
        path = path[1]
    return "".join(chr(x + 96) if x else " " for x in reversed(out))


#: Signs around a word that resemble no letter.
PUNCTUATION = ".,;:?#%&*~_-\"'()[]{}<>/=^"
SPELLED = bytes(x + 96 if 0 < x < LETTERS else 32 for x in range(256))
#: Letters in a row that fold to the same one.
DOUBLED = re.compile(rb"([^\0])\1+")


def decode_doubled(word: str, model: np.ndarray | memoryview) -> str | None:
    """What ``decode`` makes of a word of Latin letters in which only doubled ones are in doubt.

    Doubled letters with two or more others between them don't influence each
    other's reading, so each is settled by the few letters around it. None if
    some are closer, if they equal each other only without accents, or if the
    word holds anything but Latin letters.
    """
    if max(word, default="?") > "\xff":
        return None
    codes = b"\0\0\0" + word.encode("latin-1").translate(FOLD) + b"\0"
    if 0 in codes[3:-1]:
        return None
    out, done, lower = [], 3, word.lower()
    for run in DOUBLED.finditer(codes):
        start, stop = run.span()
        if (start < done + 2 and done > 3) or len({*lower[start - 3 : stop - 3]}) > 1:
            return None
        (b, c), x, y = codes[start - 2 : start], codes[start], codes[stop]
        twice = model[(b * LETTERS + c) * LETTERS + x, x] + model[(c * LETTERS + x) * LETTERS + x, y]
        once = model[(b * LETTERS + c) * LETTERS + x, y] + (READ_SHORTER if stop - start == 2 else 0.0)
        if y:
            z = codes[stop + 1]
            twice += model[(x * LETTERS + x) * LETTERS + y, z]
            once += model[(c * LETTERS + x) * LETTERS + y, z]
        out += [codes[done:start], codes[start : start + 1 + (twice >= once)]]
        done = stop
    return b"".join([*out, codes[done:-1]]).translate(SPELLED).decode()


class Restorer:
    """Restores whole texts, remembering the pieces it has seen.

    Restorers of a process share their memory while they have the same model;
    a new model's restorer empties that of the others.
    """

    def __init__(self, model: np.ndarray):
        self.model = model
        self.scores = memoryview(model)
        self.known: dict[str, str] = memory_of(("readings", zlib.crc32(model.tobytes())))

    def __reduce__(self) -> tuple:
        return Restorer, (self.model,)

    def _piece(self, piece: str) -> str:
        if not (" " in piece or SUSPECT.search(piece)) or not HAS_LETTER.search(piece):
            return piece
        if max(piece) > "\xff" and script_codes(piece).max() >= LETTERS:
            return piece
        plain = decode_doubled(piece.strip(PUNCTUATION), self.scores)
        return decode(piece, self.scores) if plain is None else plain

    def __call__(self, text: str) -> str:
        """The text with each piece that may be disguised replaced by its plain reading."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        known = self.known
        pieces = SPACED.sub(lambda m: self._piece(m[0]), " ".join(text.split())).split(" ")
        known.update([(x, self._piece(x)) for x in set(pieces) if x not in known])
        return " ".join([known[x] for x in pieces])


@dataclass(frozen=True)
class ToxicityModel:
    restore: Restorer
    grams: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    weights: np.ndarray

    @cached_property
    def possible(self) -> np.ndarray:
        """Whether a telling letter run has a given short hash."""
        found = np.zeros(1 << HASH_BITS, bool)
        found[_short_hash(self.grams)] = True
        return found

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "possible"}

    def evidence(self, text: str, label: int | None = None) -> float:
        """Mean share of toxic documents over the text's three most telling letter runs.

        A training document passes its label, which is then left out of the
        counts, so that it is judged by the others alone.
        """
        if not len(self.grams):
            return 0.0
        likely = [x[self.possible[_short_hash(x)]] for x in gram_codes(script_codes(self.restore(text)), GRAM, SCRIPT_LETTERS)]
        runs = np.unique(np.concatenate(likely)) if likely else self.grams[:0]
        at = np.minimum(np.searchsorted(self.grams, runs), len(self.grams) - 1)
        at = at[self.grams[at] == runs]
        own = (0, 0) if label is None else (label, 1)
        share = (self.toxic[at] - own[0]) / (self.toxic[at] + self.clean[at] - own[1] + 2)
        return float(np.sort(share)[-TELLING:].sum() / TELLING)

    def score(self, text: str) -> float:
        return float(sigmoid(self.weights[0] + self.weights[1] * self.evidence(text)))


def _short_hash(grams: np.ndarray) -> np.ndarray:
    return (grams.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)


def _labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """About ``LABELLED_DOCUMENTS`` texts with a 0 or 1 label (all, if fewer), joined without moving the texts."""
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key"))
    marks = saved(marks.agg(F.max(label).cast("int").alias("_toxic")), "labels")
    drawn = F.pmod(F.xxhash64("_key"), F.lit(max(marks.count(), 1))) < LABELLED_DOCUMENTS
    marks = broadcast_if_small(marks.where(drawn))
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(marks, "_key").select("_text", "_toxic")


def fit(docs: DataFrame, labels: DataFrame, train: Column, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learns from all documents' letters and from the labels of the rows that ``train`` accepts.

    Without labels of both kinds every document scores the share of toxic
    labels (0 if there are none).
    """
    with rows_per_batch(docs.sparkSession, TEXTS_PER_BATCH):
        restorer = Restorer(character_model(docs, text))
        return _learned(restorer, _labelled(docs.where(train), labels, key, text, label))


def _learned(restorer: Restorer, known: DataFrame) -> ToxicityModel:
    """The model that texts with labels give."""
    spark = known.sparkSession
    shared = spark.sparkContext.broadcast(restorer)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = shared.value
        found: list[list[np.ndarray]] = [[], []]

        def counted() -> Iterator[pa.RecordBatch]:
            for toxic, parts in enumerate(found):
                if parts:
                    codes, n = np.unique(np.concatenate(parts), return_counts=True)
                    parts.clear()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes), pa.array(n * toxic), pa.array(n * (1 - toxic))], ["gram", "toxic", "clean"]
                    )

        size = 0
        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                parts = [np.unique(x) for x in gram_codes(script_codes(restore(value.as_py() or "")), GRAM, SCRIPT_LETTERS)]
                codes = np.unique(np.concatenate(parts)) if len(parts) > 1 else parts[0] if parts else np.zeros(0, np.int32)
                found[toxic].append(codes)
                size += len(codes)
                if size > COUNTED_RUNS:
                    yield from counted()
                    size = 0
        yield from counted()

    telling = (
        known.mapInArrow(grams, "gram int, toxic long, clean long")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 2 and toxic > 0.4 * (toxic + clean + 2)")
        .orderBy("gram")
        .toArrow()
    )
    columns = [telling[x].to_numpy() for x in ("gram", "toxic", "clean")]
    model = ToxicityModel(restorer, *columns, weights=np.zeros(2))
    sent = spark.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(1).to_pylist()
            found = [sent.value.evidence(x.as_py() or "", y) for x, y in zip(batch.column(0), marks, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.round(found, 3)), pa.array(marks, pa.int32())], ["x", "y"])

    rows = known.mapInArrow(evidence, "x double, y int").groupBy("x", "y").count().orderBy("x", "y").toArrow()
    x, y, n = (rows[c].to_numpy().astype(float) for c in ("x", "y", "count"))
    return ToxicityModel(restorer, *columns, weights=fit_logistic(x[:, None], y, n))


def scorer(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A function from a text column's name to the score of each whole text, from 0 to 1."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([sent.value.score(x.as_py() or "") for x in texts], pa.float64())

    return judge


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text in column ``to`` (replaced if present)."""
    return docs.drop(to).withColumn(to, scorer(docs.sparkSession, model)(text))
