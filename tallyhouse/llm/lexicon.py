"""A minimal acyclic automaton that maps words to numbers, stored as one flat array.

Words with a common beginning share states, and so do words with a common
ending. Each edge carries how many words sort before those behind it; the sum
along a path is the word's number, which selects its output. The array can be
memory-mapped, so all processes of a machine share one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def compile_lexicon(words: Sequence[bytes], outputs: Sequence[Sequence[int]]) -> np.ndarray:
    """The automaton of distinct non-empty ``words`` in ascending order, with the output of each."""
    registered: dict[tuple, int] = {}
    states: list[tuple] = []
    sizes: list[int] = []

    def settle(node: list) -> int:
        """Number of the state equal to ``node``, a pair of finality and edges."""
        key = (node[0], tuple(node[1]))
        if key not in registered:
            registered[key] = len(states)
            states.append(key)
            sizes.append(node[0] + sum(sizes[to] for _, to in node[1]))
        return registered[key]

    path, last = [[0, []]], b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(node)))
        path += [[0, []] for _ in word[shared:]]
        path[-1][0] = int(bool(word))
        last = word
    root = settle(path[0])
    edges = []
    for state, (final, targets) in enumerate(states):
        before = final
        for byte, to in targets:
            edges.append((state * 256 + byte, to, before))
            before += sizes[to]
    table = np.array(edges, np.int32).reshape(-1, 3)
    final = np.array([x[0] for x in states], np.int32)
    starts = np.cumsum([0, *map(len, outputs)], dtype=np.int32)
    ids = np.array([x for output in outputs for x in output], np.int32)
    head = np.array([root, len(table), len(final), len(starts), max(map(len, words), default=0)], np.int32)
    return np.concatenate([head, *table.T, final, starts, ids])


class Lexicon:
    """Looks many words up at once in a compiled automaton."""

    def __init__(self, flat: np.ndarray):
        self.root, edges, states, starts, self.longest = map(int, flat[:5])
        cuts = np.cumsum([5, edges, edges, edges, states, starts])
        self.keys, self.to, self.before, self.final, self.starts, self.ids = (
            flat[a:b] for a, b in zip(cuts, [*cuts[1:], len(flat)], strict=True)
        )

    def numbers(self, words: Sequence[bytes]) -> np.ndarray:
        """The number of each word, -1 for words that the lexicon lacks."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        found = np.full(len(words), -1, np.int64)
        at = np.flatnonzero((length > 0) & (length <= self.longest)) if len(self.keys) else np.zeros(0, np.int64)
        width = self.longest
        letters = np.frombuffer(b"".join([words[i].ljust(width, b"\0") for i in at]), np.uint8).reshape(-1, width or 1)
        state, number = np.full(len(at), self.root, np.int64), np.zeros(len(at), np.int64)
        for depth in range(width):
            key = state * 256 + letters[:, depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            at, letters, edge, number = at[known], letters[known], edge[known], number[known]
            state, number = self.to[edge].astype(np.int64), number + self.before[edge]
            done = length[at] == depth + 1
            accepted = done & (self.final[state] == 1)
            found[at[accepted]] = number[accepted]
            at, letters, state, number = at[~done], letters[~done], state[~done], number[~done]
        return found

    def output(self, number: int) -> bytes:
        """The word's output, packed as 32-bit numbers."""
        return self.ids[self.starts[number] : self.starts[number + 1]].tobytes()
