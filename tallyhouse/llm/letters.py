"""Texts as small letter codes, the alphabet of the character models."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Codes: 0 for anything but a letter, then a to z.
LETTERS = 27
SEGMENT = 1 << 20


def _fold(byte: int) -> int:
    """Base letter of a Latin-1 character, ignoring case and accents."""
    letter = {"ß": "s", "æ": "a", "ø": "o", "ð": "d", "þ": "t"}.get(chr(byte).lower())
    letter = letter or unicodedata.normalize("NFD", chr(byte).lower())[0]
    return ord(letter) - ord("a") + 1 if "a" <= letter <= "z" else 0


FOLD = bytes(_fold(byte) for byte in range(256))


#: Codes of ``script_codes``: those above, then shared ones for the letters of other scripts.
SCRIPT_LETTERS = 64
#: Where letters of other scripts are kept while a text is folded, in place of control characters and signs.
PARKED = range(0x80, 0x80 + SCRIPT_LETTERS - LETTERS)
FOLD_SCRIPTS = bytes(LETTERS + byte - PARKED[0] if byte in PARKED else code for byte, code in enumerate(FOLD))
NAMED_LETTER = re.compile(r"LATIN .*LETTER (?:DOTLESS )?([A-Z])(?: WITH|$)")


@lru_cache(10_000)
def _parked(letter: str) -> str:
    """The base letter of a letter beyond Latin-1, or the place where its code is kept."""
    base = unicodedata.normalize("NFKD", letter)[0].lower()
    if "a" <= base <= "z":
        return base
    named = NAMED_LETTER.match(unicodedata.name(letter, ""))
    return named[1].lower() if named else chr(PARKED[ord(base) % len(PARKED)])


def script_codes(text: str) -> np.ndarray:
    """Like ``letter_codes``, but other Latin letters count as their base letter and other scripts have letters too."""
    if text.isascii():
        return letter_codes(text)
    others = {x for x in set(text) if x > "\xff" and x.isalpha()}
    if not others:
        return letter_codes(text)
    places = dict.fromkeys(PARKED, " ") | {ord(x): _parked(x) for x in others}
    return _without_gaps(text.translate(places).encode("latin-1", "replace").translate(FOLD_SCRIPTS))


def letter_codes(text: str) -> np.ndarray:
    """The text's letters in order, with one 0 before, between and after words."""
    return _without_gaps(text.encode("latin-1", "replace").translate(FOLD))


def _without_gaps(folded: bytes) -> np.ndarray:
    codes = np.frombuffer(b"\0" + folded + b"\0", np.uint8)
    keep = codes != 0
    keep[0] = True
    keep[1:] |= codes[:-1] != 0
    return codes[keep]


def gram_codes(codes: np.ndarray, n: int, letters: int = LETTERS) -> Iterator[np.ndarray]:
    """Every run of ``n`` codes as one number, in segments so that long texts need little memory."""
    for start in range(0, len(codes) - n + 1, SEGMENT):
        part = codes[start : start + SEGMENT + n - 1].astype(np.int32)
        size = len(part) - n + 1
        grams = part[:size].copy()
        for i in range(1, n):
            grams *= letters
            grams += part[i : i + size]
        yield grams
