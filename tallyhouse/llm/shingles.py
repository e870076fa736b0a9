"""Five-word shingles of whole texts as 64-bit hashes, built from SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
NOT_WORD = r"[^\p{L}\p{N}]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row even where ``use`` refers to it in a lambda."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column | str) -> Column:
    """Hashes of the text's words in order; case and punctuation do not count. None for a null or wordless text."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), NOT_WORD, " "))
    hashes = F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w))
    return F.when(spaced == "", F.array().cast("array<bigint>")).otherwise(hashes)


def shingle_hashes(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """A hash of every run of ``width`` words, repeats included; empty if there are fewer words."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - width)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[words[i + k] for k in range(width)]))
        return F.when(F.size(words) >= width, hashes).otherwise(F.array().cast("array<bigint>"))

    return _once(word_hashes(text), runs)
