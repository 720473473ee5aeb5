"""A word list with numbers as a minimal acyclic automaton in flat arrays.

Words share beginnings and endings, so the automaton is small; following a
word's bytes adds up its number.  The arrays sit in one file that every worker
of a machine maps into memory.
"""

from __future__ import annotations

import numpy as np


def compile_words(words: list[bytes], path: str) -> None:
    """Write the automaton of ``words`` (sorted, distinct, not empty) to ``path``.

    States with equal continuations are merged as soon as no later word can
    change them.  Each edge holds how many words sort before those behind it.
    """
    register: dict[tuple, int] = {}
    size: list[int] = []  # words accepted from each state
    edges: list[tuple] = []
    finals: list[bool] = []

    def settle(node: list) -> int:
        final, out = node
        key = (final, tuple(out))
        if key not in register:
            register[key] = len(size)
            size.append(final + sum(size[s] for _, s in out))
            edges.append(key[1])
            finals.append(final)
        return register[key]

    trail: list[list] = [[False, []]]  # states along the latest word: [is final, edges]
    last = b""
    for word in [*words, b""]:
        same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        for depth in range(len(last), same, -1):
            trail[depth - 1][1].append((last[depth - 1], settle(trail.pop())))
        trail += [[False, []] for _ in word[same:]]
        trail[-1][0] |= bool(word)
        last = word
    root = settle(trail[0])
    rows = []
    for state, out in enumerate(edges):
        before = int(finals[state])
        for byte, to in out:
            rows.append((state << 8 | byte, to, before))
            before += size[to]
    table = np.array(rows, np.int64).reshape(-1, 3).T
    np.save(path, np.concatenate([[root, len(finals), table.shape[1]], finals, table.ravel()]).astype(np.int64))


class Lexicon:
    """The automaton in a file written by ``compile_words``, mapped into memory."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        self.root, states, edges = (int(x) for x in data[:3])
        self.final = data[3:3 + states]
        self.edge, self.to, self.before = data[3 + states:].reshape(3, edges)

    def find(self, text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Numbers of many words (slices of a byte array) in sorted order of the list, -1 for absent ones."""
        number = np.zeros(len(start), np.int64)
        state = np.full(len(start), self.root, np.int64)
        live, depth = np.flatnonzero(length > 0), 0
        number[length <= 0] = -1
        while live.size and len(self.edge):
            key = state[live] << 8 | text[start[live] + depth]
            at = np.minimum(np.searchsorted(self.edge, key), len(self.edge) - 1)
            hit = self.edge[at] == key
            number[live[~hit]] = -1
            live, at = live[hit], at[hit]
            state[live] = self.to[at]
            number[live] += self.before[at]
            depth += 1
            ended = length[live] == depth
            over = live[ended]
            number[over[self.final[state[over]] == 0]] = -1
            live = live[~ended]
        if not len(self.edge):
            number[:] = -1
        return number
