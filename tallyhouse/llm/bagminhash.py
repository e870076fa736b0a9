"""Weighted MinHash signatures of bags of shingles (BagMinHash).

A bag with ``w`` copies of a shingle covers the stretch from 0 to ``w`` on that
shingle's weight axis. The axis is cut into intervals that double in length,
and each interval has its own Poisson process of points in time, seeded by
shingle and interval; a point also has a place on the axis and a signature
component. A bag sees the points whose place it covers. Each component keeps
its earliest point, so two bags agree on a component with a probability equal
to their weighted Jaccard similarity.

Points arrive in order of time, so a process stops once it is later than every
component can need: most shingles cost one random number, not one per
component.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BANDS, BAND_ROWS = 24, 5
COMPONENTS = BANDS * BAND_ROWS
STEP = np.uint64(0x9E3779B97F4A7C15)
GROUP = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _intervals(shingles: np.ndarray, counts: np.ndarray, bag: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seed, start, length, covered weight and bag of every interval that a bag reaches."""
    parts, start, length, level = [], 0, 1, 0
    while len(shingles):
        seeds = _mix(shingles.astype(np.uint64) + np.uint64(int(STEP) * (level + 1) % 2**64))
        parts.append((seeds, np.full(len(seeds), start), np.full(len(seeds), length), counts, bag))
        start, length, level = start + length, max(1, start + length), level + 1
        more = counts > start
        shingles, counts, bag = shingles[more], counts[more], bag[more]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _earliest(bags: list[tuple[np.ndarray, np.ndarray]], slack: float = 5.0) -> np.ndarray:
    """Time of the first point of every component (row: bag); bags are not empty."""
    n = np.array([len(x) for x, _ in bags])
    counts = np.concatenate([c for _, c in bags])
    weight = np.array([c.sum() for _, c in bags])
    limit = (np.log(COMPONENTS) + slack) / weight
    seed, start, length, covered, bag = _intervals(np.concatenate([x for x, _ in bags]), counts, np.repeat(np.arange(len(bags)), n))
    first = np.full(len(bags) * COMPONENTS, np.inf)
    time = np.zeros(len(seed))
    while len(seed):
        seed = seed + STEP
        draw = _mix(seed)
        time = time - np.log((draw >> np.uint64(11)).astype(np.float64) / 2**53 + 2**-54) / (COMPONENTS * length)
        alive = time < limit[bag]
        seed, start, length, covered, bag, time, draw = (x[alive] for x in (seed, start, length, covered, bag, time, draw))
        place = _mix(draw + STEP)
        seen = start + (place >> np.uint64(32)).astype(np.float64) / 2**32 * length < covered
        component = (place % np.uint64(COMPONENTS)).astype(np.int64)
        np.minimum.at(first, (bag * COMPONENTS + component)[seen], time[seen])
    first = first.reshape(-1, COMPONENTS)
    short = np.flatnonzero(np.isinf(first).any(1))
    if len(short):
        first[short] = _earliest([bags[i] for i in short], 2 * slack)
    return first


def band_keys(bags: Sequence[np.ndarray]) -> list[np.ndarray | None]:
    """For each bag of shingle hashes a number per band; None for an empty bag.

    Bags of similarity ``s`` share the number of a band with probability
    ``s ** BAND_ROWS``.
    """
    keys: list[np.ndarray | None] = [None] * len(bags)
    group, size = [], 0
    for i, bag in enumerate(bags):
        if len(bag):
            group.append((i, np.unique(bag, return_counts=True)))
            size += len(bag)
        if group and (size > GROUP or i == len(bags) - 1):
            times = _earliest([x for _, x in group]).view(np.uint64).reshape(len(group), BANDS, BAND_ROWS)
            key = np.zeros((len(group), BANDS), np.uint64)
            for row in range(BAND_ROWS):
                key = _mix(key + STEP + times[:, :, row])
            for (place, _), found in zip(group, key.view(np.int64), strict=True):
                keys[place] = found
            group, size = [], 0
    return keys


def numbered(bag: np.ndarray) -> np.ndarray:
    """The bag as a set: each further copy of a shingle gets a hash of its own."""
    ordered = np.sort(bag).astype(np.int64).view(np.uint64)
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    at = np.arange(len(ordered))
    copy = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return np.where(copy > 0, _mix(ordered + STEP * copy.astype(np.uint64)), ordered).view(np.int64)
