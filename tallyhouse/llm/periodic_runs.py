"""Passages that repeat back to back, such as a line pasted many times, found as periodic runs of words.

A run of period ``p`` is a stretch of words in which words ``p`` apart are
equal, at least twice as long as ``p`` and as long as it can be. The search
reads a text word by word. Its suffix automaton has a tree of suffix links
whose path from the current prefix up to the root holds every ending of the
prefix. Accessing that path gives each of its segments the current position as
last occurrence, and reveals the position that the segment had before. If the
distance between the two is no more than the segment's length, the ending has
just repeated itself without a gap: a square, which is then extended to a run.
The path is kept in pieces by heavy paths, so an access touches few segments.

Every word of a run belongs to a sequence of half the minimum length that
occurs twice in the run. Stretches without such sequences are skipped first,
which spares most texts the automaton. Memory is bounded by the longest
repetitive stretch of one text, about half a kilobyte for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.store import with_fields

#: A run has at least so many words.
MIN_WORDS = 12
MIXER = 0x9E3779B97F4A7C15


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of every state of the suffix automaton, and the state of every prefix."""
    after: list[dict[int, int]] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for n, word in enumerate(words, 1):
        state, at = len(length), last
        after.append({})
        length.append(n)
        link.append(0)
        while at >= 0 and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at >= 0:
            to = after[at][word]
            if length[to] > length[at] + 1:
                copy = len(length)
                after.append(after[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and after[at].get(word) == to:
                    after[at][word] = copy
                    at = link[at]
                to = copy
            link[state] = to
        prefixes.append(state)
        last = state
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The topmost state of the heavy path of every state; a path goes on to the child with the largest subtree."""
    by_length = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy, top = [1] * len(link), [-1] * len(link), list(range(len(link)))
    for state in reversed(by_length[1:]):
        parent = link[state]
        size[parent] += size[state]
        if heavy[parent] < 0 or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    for state in by_length[1:]:
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """Last word and period of every square (a sequence followed by itself) whose half is not itself a repetition."""
    link, length, prefixes = _automaton(words)
    top = _heavy_paths(link, length)
    segments: dict[int, list[tuple[int, int]]] = {}
    for end, state in enumerate(prefixes):
        while state:
            first, reach = top[state], length[state]
            path, above = segments.setdefault(first, []), length[link[first]]
            while path:
                longest, before = path[-1]
                if above < end - before <= min(longest, reach):
                    yield end, end - before
                if longest > reach:
                    break
                path.pop()
                above = longest
            path.append((reach, end))
            state = link[first]


def _equal_until(codes: np.ndarray, at: int, period: int) -> int:
    """The first position from ``at`` on that differs from the one a period before."""
    step = 64
    while at < len(codes):
        ahead = codes[at : at + step]
        other = np.flatnonzero(ahead != codes[at - period : at - period + len(ahead)])
        if len(other):
            return at + int(other[0])
        at, step = at + len(ahead), step * 4
    return len(codes)


def _repetitive(codes: np.ndarray, width: int, start: int = 0) -> Iterator[tuple[int, int]]:
    """Stretches that may hold runs: each of their words is in a sequence of ``width`` words that occurs twice in the stretch."""
    if len(codes) < 2 * width:
        return
    grams, n = np.zeros(len(codes) - width + 1, np.uint64), len(codes) - width + 1
    for i in range(width):
        grams = (grams ^ codes[i : i + n].astype(np.uint64)) * np.uint64(MIXER)
        grams ^= grams >> np.uint64(32)
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return
    known = twice[np.minimum(np.searchsorted(twice, grams), len(twice) - 1)] == grams
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, np.flatnonzero(known), 1)
    np.add.at(change, np.flatnonzero(known) + width, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)))
    for a, b in edges.reshape(-1, 2).tolist():
        if b - a == len(codes):
            yield start, start + len(codes)
        else:
            yield from _repetitive(codes[a:b], width, start + a)


def find_runs(words: list[bytes], min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``min_words`` words, by start and period."""
    numbers: dict[bytes, int] = {}
    codes = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    found = []
    for first, stop in _repetitive(codes, max(1, min_words // 2)):
        part, covered = codes[first:stop], {}
        for end, period in squares(part.tolist()):
            if covered.get(period, -1) < end:
                start, after = end - 2 * period + 1, _equal_until(part, end + 1, period)
                covered[period] = after - 1
                if after - start >= min_words:
                    found.append((first + start, after - start, period))
    return sorted(found, key=lambda x: (x[0], x[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats from its own first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()] if runs else words


def collapse_repetition(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the ``runs`` of each whole text, and ``collapsed``, its words without the repetitions.

    Words are what stands between ASCII white space; ``collapsed`` joins them
    by single spaces. Null and wordless texts have no runs and collapse to an
    empty text. Existing columns of these names are replaced; repeated rows are
    treated alike.
    """
    kept = docs.drop("runs", "collapsed")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for value in batch.column(text):
                words = (value.as_py() or "").encode().split()
                found = find_runs(words, min_words)
                runs.append([{"start": a, "length": b, "period": c} for a, b, c in found])
                texts.append(b" ".join(collapsed(words, found)).decode())
            columns = [*batch.columns, pa.array(runs, kind), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "runs", "collapsed"])

    fields = with_fields(kept, "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return kept.mapInArrow(run, fields)
