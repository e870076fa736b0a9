"""Byte-level BPE encoding and decoding of whole texts.

Most of a corpus is a small set of words. Their token ids are compiled into an
automaton that every worker memory-maps; only words it lacks are merged, by
the exact rules of the vocabulary. The lexicon changes how fast a text is
encoded, never the result.

A null or empty text has no tokens. Text that spells out a special token gets
that token's id. Ids are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.lexicon import Lexicon, compile_lexicon
from tallyhouse.llm.store import saved_texts, with_fields
from tallyhouse.llm.worker_memory import memory_of

#: How the vocabulary was trained to cut text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space beside a space: there a space does not always start a word.
MIXED_SPACE = re.compile(r"\s | \s| $")
LEXICON_WORDS = 150_000
LONGEST_WORD = 32
#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 400_000
CACHED_WORDS = 400_000
#: Words of more bytes are merged with a queue.
SHORT_WORD = 64
#: Shorter words are merged many at a time, those of about equal length together.
WIDTHS = (0, 6, 9, 13, 20, 32)
GROUP_CHARS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token ids, merge ranks and special tokens of a byte-level BPE file in the ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model, letters = data["model"], byte_letters()
        pre = data["pre_tokenizer"] or {}
        odd = [x for x in data["added_tokens"] if x["single_word"] or x["lstrip"] or x["rstrip"]]
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or data["normalizer"] or odd:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = model["vocab"]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.byte_ids = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]

    @cached_property
    def special_pattern(self) -> re.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the pair of lowest rank merges first, the leftmost of equals."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > SHORT_WORD:
            return self._merge_long(ids)
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            ids[i : i + 2] = [self.merged[lowest]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
        return ids

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Mergeable pairs as ascending numbers, and their ranks."""
        pairs = np.array([(a << 32) | b for a, b in self.ranks] + [np.iinfo(np.int64).max], np.int64)
        order = pairs.argsort()
        return pairs[order], np.array([*self.ranks.values(), len(self.merged)], np.int32)[order]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pairs
        wanted = (left.astype(np.int64) << 32) | right
        at = pairs.searchsorted(wanted)
        return np.where(pairs[at] == wanted, ranks[at], len(self.merged)).astype(np.int32)

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """The packed token ids of many words, equal to those of ``merge``."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        packed = [b""] * len(words)
        for shorter, width in pairwise(WIDTHS):
            at = np.flatnonzero((lengths > shorter) & (lengths <= width))
            if len(at):
                ids, count = self._merge_block(b"".join([words[i].ljust(width, b"\0") for i in at]), lengths[at], width)
                flat, ends = ids.tobytes(), 4 * count
                for row, (i, end) in enumerate(zip(at.tolist(), ends.tolist(), strict=True)):
                    start = 4 * width * row
                    packed[i] = flat[start : start + end]
        for i in np.flatnonzero(lengths > WIDTHS[-1]).tolist():
            packed[i] = np.array(self.merge(words[i]), "<u4").tobytes()
        return packed

    def _merge_block(self, letters: bytes, count: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words padded to ``width`` bytes, one row each, and how many of them count."""
        none, places = len(self.merged), np.arange(width)
        merged = np.array([*self.merged, 0], np.int32)
        ids = np.array(self.byte_ids, np.int32)[np.frombuffer(letters, np.uint8)].reshape(-1, width)
        ids[places >= count[:, None]] = -1
        ranks = np.full(ids.shape, none, np.int32)
        ranks[:, :-1] = self._ranks_of(ids[:, :-1], ids[:, 1:])
        done, count, rows = np.empty(ids.shape, "<u4"), count.copy(), np.arange(len(ids))
        while len(rows):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), at]
            open_ = lowest < none
            done[rows[~open_]] = ids[~open_]
            rows, ids, ranks, at, lowest = rows[open_], ids[open_], ranks[open_], at[open_], lowest[open_]
            count[rows] -= 1
            line, moved = np.arange(len(rows)), places[:-1] >= at[:, None] + 1
            ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(moved, ranks[:, 1:], ranks[:, :-1])
            ids[:, -1], ranks[:, -1] = -1, none
            ids[line, at] = merged[lowest]
            ranks[line, at] = self._ranks_of(ids[line, at], ids[line, np.minimum(at + 1, width - 1)])
            inner = np.flatnonzero(at)
            before = at[inner] - 1
            ranks[inner, before] = self._ranks_of(ids[inner, before], ids[inner, before + 1])
        return done, count

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of pairs, for words of any length."""
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks = self.ranks
        queue = [(ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= end or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if (pair := (ids[i], ids[j])) in ranks:
                    heapq.heappush(queue, (ranks[pair], i, pair))
            if (j := before[i]) >= 0 and (pair := (ids[j], ids[i])) in ranks:
                heapq.heappush(queue, (ranks[pair], j, pair))
        return [x for x in ids if x >= 0]


class Encoder:
    """Encodes texts with a lexicon first and exact merging for the rest."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.chunks: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Adds the packed ids of new chunks, each a run of whole words."""
        cut = [[x] if x.removeprefix(" ").isalpha() else WORDS.findall(x) for x in chunks]
        spelled = [w.encode("utf-8") for words in cut for w in words]
        numbers = self.lexicon.numbers(spelled).tolist()
        merged = iter(self.vocabulary.merge_all([w for w, n in zip(spelled, numbers, strict=True) if n < 0]))
        ids = iter([self.lexicon.output(n) if n >= 0 else next(merged) for n in numbers])
        self.chunks.update((x, b"".join(islice(ids, len(words)))) for x, words in zip(chunks, cut, strict=True))

    @staticmethod
    def _cut(text: str) -> list[str]:
        """Runs of whole words. A lone space always starts a word, so most texts can be cut there."""
        if MIXED_SPACE.search(text):
            return WORDS.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + x for x in rest]]

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.chunks) > CACHED_WORDS:
            self.chunks.clear()
        special, pattern = self.vocabulary.special, self.vocabulary.special_pattern
        parts = [pattern.split(x) if any(token in x for token in special) else [x] for x in texts]
        cut = [[self._cut(x) for x in text[::2]] for text in parts]
        self._learn(list({x for text in cut for chunks in text for x in chunks if x not in self.chunks}))
        known = self.chunks
        for text, chunks in zip(parts, cut, strict=True):
            packed = [b"".join([known[x] for x in part]) for part in chunks]
            between = [np.array([special[x]], "<u4").tobytes() for x in text[1::2]]
            yield b"".join([x for pair in zip(packed, [*between, b""], strict=True) for x in pair])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text, worked out for about a megabyte of text at a time."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size > GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)


def shared_encoder(vocabulary: Vocabulary, lexicon: str) -> Encoder:
    """The encoder of a worker process, which keeps what it has learned for the next tasks with this lexicon."""
    kept = memory_of(("encoder", lexicon))
    if not kept:
        kept["encoder"] = Encoder(vocabulary, Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")))
    return kept["encoder"]


def frequent_words(docs: DataFrame, text: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words between spaces over all documents: at most ``words``, and of equally frequent ones all or none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = [x for x in seen if x.isalpha() and len(x) < LONGEST_WORD]
            return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([seen[x] for x in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                seen.update((value.as_py() or "").split(" "))
                if len(seen) > COUNTED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = saved_texts(counts, "word-counts")
    at_least = F.sum("words").over(Window.orderBy(F.desc("n")))
    few = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("at_least", at_least).where(F.col("at_least") <= words)
    least = few.agg(F.min("n")).first()[0]
    return [r[0] for r in counts.where(F.col("n") >= least).select("word").collect()] if least else []


def share_lexicon(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", words: int = LEXICON_WORDS) -> str:
    """Compiles frequent words and sends the file to every executor, where processes share it; returns its name there."""
    spelled = sorted({x.encode("utf-8") for w in frequent_words(docs, text, words) for x in (w, " " + w)})
    flat = compile_lexicon(spelled, [vocabulary.merge(x) for x in spelled])
    handle, path = tempfile.mkstemp(suffix=".npy", prefix="lexicon-")
    with os.fdopen(handle, "wb") as file:
        np.save(file, flat)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the packed token ids of each whole text in ``ids`` (replaced if present)."""
    vocabulary = Vocabulary(vocabulary_path)
    lexicon = share_lexicon(docs, vocabulary, text)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value, lexicon)
        for batch in batches:
            ids = list(encoder.encode([x or "" for x in batch.column(text).to_pylist()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    return kept.mapInArrow(run, with_fields(kept, "ids binary"))


def decode(encoded: DataFrame, vocabulary_path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its packed ids in column ``to`` (replaced if present)."""
    sent = encoded.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path).tokens)
    kept = encoded.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sent.value
        for batch in batches:
            numbers = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in batch.column(ids))
            texts = [b"".join([tokens[i] for i in x]).decode("utf-8", "replace") for x in numbers]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, to])

    return kept.mapInArrow(run, with_fields(kept, f"`{to}` string"))
