"""Byte-pair merging of many short symbol sequences at once.

The lowest-ranked adjacent pair is merged first, the leftmost one on ties. Each sequence keeps a
segment tree over its positions whose root names that pair; a merge changes three leaves (the merged
position, its left neighbour and the position that vanishes) and their ancestors. Sequences of like
length are merged in step, one merge of each per round, as numpy operations over all of them.
"""

from __future__ import annotations

import numpy as np

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_NO_PAIR = np.int64(0x7FFFFFFFFFFFFFFF)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Maps 64-bit keys to their positions 0..n-1 (open addressing, a quarter full at most).

    Keys must be distinct and not be 2**64 - 1.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, dtype=np.uint64)
        bits = max(4, int(4 * len(keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._mask = (1 << bits) - 1
        self._slots = np.full(1 << bits, _EMPTY, dtype=np.uint64)
        self._values = np.full(1 << bits, -1, dtype=np.int32)
        waiting = np.arange(len(keys), dtype=np.int32)
        at = self._home(keys)
        while len(waiting):
            free = self._slots[at] == _EMPTY
            self._values[at[free]] = waiting[free]
            self._slots[at[free]] = keys[self._values[at[free]]]
            left = self._values[at] != waiting
            waiting, at = waiting[left], (at[left] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, -1 for unknown ones."""
        at = self._home(keys)
        seen = self._slots[at]
        found = np.where(seen == keys, self._values[at], np.int32(-1))
        open_ = np.flatnonzero((seen != keys) & (seen != _EMPTY))
        at = at[open_]
        while len(open_):
            at = (at + 1) & self._mask
            seen = self._slots[at]
            hit = seen == keys[open_]
            found[open_[hit]] = self._values[at[hit]]
            on = ~hit & (seen != _EMPTY)
            open_, at = open_[on], at[on]
        return found


class Merges:
    """The merge rules (left, right) -> merged symbol, each with its rank."""

    def __init__(self, left, right, rank, merged):
        self._index = KeyIndex(self._keys(np.asarray(left, np.int64), np.asarray(right, np.int64)))
        # One more entry at the end serves unknown pairs, which are found at -1.
        self._rank = np.append(np.asarray(rank, np.int64), _NO_PAIR)
        self._merged = np.append(np.asarray(merged, np.int32), np.int32(-1))

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def pairs(self, left: np.ndarray, right: np.ndarray, at: np.ndarray):
        """Tree entries (rank and position, least first) and merged symbols of pairs at ``at``."""
        rule = self._index.find(self._keys(left, right))
        rank = self._rank[rule]
        return np.where(rank == _NO_PAIR, _NO_PAIR, (rank << 32) | at), self._merged[rule]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every sequence to its end.

        ``symbols`` holds the sequences one after another, ``lengths`` their lengths. Returns the
        remaining symbols in the same layout and the new lengths.
        """
        lengths = np.asarray(lengths, np.int64)
        starts = np.cumsum(lengths) - lengths
        kept = np.ones(len(symbols), bool)
        symbols = np.array(symbols, np.int32)
        widths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for width in np.unique(widths[lengths > 1]):
            rows = np.flatnonzero((widths == width) & (lengths > 1))
            step = max(1, (1 << 20) >> int(width))
            for i in range(0, len(rows), step):
                some = rows[i : i + step]
                self._merge(symbols, kept, starts[some], lengths[some], 1 << int(width))
        ends = np.concatenate([[0], np.cumsum(kept)])
        return symbols[kept], ends[starts + lengths] - ends[starts]

    def _merge(self, symbols, kept, starts, lengths, width) -> None:
        n = len(starts)
        place = np.arange(width)[:, None]
        inside = place < lengths
        # Arrays are laid out position by position: entry (p, row) is at p * n + row.
        symbol = np.where(inside, symbols[np.where(inside, starts + place, 0)], -1).ravel()
        after = np.broadcast_to(place + 1, (width, n)).ravel().copy()
        before = np.broadcast_to(place - 1, (width, n)).ravel().copy()
        tree = np.full(2 * width * n, _NO_PAIR, np.int64)
        merged = np.full(width * n, -1, np.int32)
        first = np.flatnonzero((place + 1 < lengths).ravel())
        entry, out = self.pairs(symbol[first], symbol[first + n], first // n)
        tree[width * n + first], merged[first] = entry, out
        for node in range(width - 1, 0, -1):
            low = 2 * node * n
            np.minimum(tree[low : low + n], tree[low + n : low + 2 * n], out=tree[node * n : node * n + n])
        alive = np.ones((width, n), bool).ravel()
        rows = np.flatnonzero(tree[n : 2 * n] != _NO_PAIR)
        while len(rows):
            at = tree[n + rows] & 0xFFFFFFFF
            here = at * n + rows
            gone = after[here]
            then = after[gone * n + rows]
            symbol[here] = merged[here]
            after[here] = then
            alive[gone * n + rows] = False
            tree[(width + gone) * n + rows] = _NO_PAIR
            tree[(width + at) * n + rows] = _NO_PAIR
            more = np.flatnonzero(then < lengths[rows])
            before[then[more] * n + rows[more]] = at[more]
            prior = before[here]
            less = np.flatnonzero(prior >= 0)
            left = np.concatenate([at[more], prior[less]])
            right = np.concatenate([then[more], at[less]])
            row = np.concatenate([rows[more], rows[less]])
            entry, out = self.pairs(symbol[left * n + row], symbol[right * n + row], left)
            tree[(width + left) * n + row], merged[left * n + row] = entry, out
            node = np.concatenate([at, gone, prior[less]]) + width
            row = np.concatenate([rows, rows, rows[less]])
            while node[0] > 1:
                node >>= 1
                low = 2 * node * n + row
                tree[node * n + row] = np.minimum(tree[low], tree[low + n])
            rows = rows[tree[n + rows] != _NO_PAIR]
        where = np.flatnonzero(inside.ravel())
        into = starts[where % n] + where // n
        symbols[into], kept[into] = symbol[where], alive[where]
