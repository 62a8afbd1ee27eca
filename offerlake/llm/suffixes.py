"""Sorting suffixes of many short texts by their first bytes, compared through prefix hashes."""

from __future__ import annotations

import numpy as np

#: Base of the polynomial hashes modulo 2**64, odd so that it has an inverse.
BASE = 0x9E3779B97F4A7C15 | 1
_LEAD = 8
_CHUNK = 1 << 15


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64."""
    out = np.full(n, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


INVERSE = pow(BASE, -1, 1 << 64)


class Texts:
    """Texts laid out one after another, with the prefix hashes of each.

    Hashes only propose that two stretches are equal; ``same`` looks at the bytes.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        self.data = data
        self.starts = np.cumsum(lengths) - lengths
        longest = int(lengths.max(initial=1)) + 1
        self._inverse = powers(INVERSE, longest)
        # Place of every byte in its own text.
        self._place = (np.arange(len(data)) - np.repeat(self.starts, lengths)).astype(np.int32)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers(BASE, longest)[self._place], out=self._prefix[1:])

    def hashes(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of the ``length`` bytes from each place; they must not leave their text."""
        return (self._prefix[at + length] - self._prefix[at]) * self._inverse[self._place[at]]

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches from a and from b hold the same bytes."""
        out = np.ones(len(a), bool)
        length = np.broadcast_to(length, a.shape)
        for i in range(0, len(a), _CHUNK):
            x, y, n = a[i : i + _CHUNK, None], b[i : i + _CHUNK, None], length[i : i + _CHUNK, None]
            step = np.minimum(np.arange(n.max(initial=1)), n - 1)
            out[i : i + _CHUNK] = (self.data[x + step] == self.data[y + step]).all(axis=1)
        return out

    def common(self, a: np.ndarray, b: np.ndarray, known: int, most: int) -> np.ndarray:
        """Length of the common start, from ``known`` to ``most``, by binary search over the hashes."""
        low, high = np.full(len(a), known), np.full(len(a), most)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def _order(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Below, at or above 0 as the suffix at a sorts before, with or after that at b."""
        common = self.common(a, b, _LEAD, most)
        step = np.minimum(common, most - 1)
        return np.where(common == most, 0, self.data[a + step].astype(int) - self.data[b + step])

    def classes(self, at: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
        """A number for each suffix, shared by those of a group whose first ``most`` bytes are equal.

        The first eight bytes order the suffixes at once. Those that tie are merge-sorted: in every
        round all neighbouring runs are merged together, each suffix finding its place in the other run
        by binary search.
        """
        lead = np.zeros(len(at), np.uint64)
        for i in range(_LEAD):
            lead = (lead << np.uint64(8)) | self.data[at + i]
        order = np.lexsort((lead, group))
        at, lead, group = at[order], lead[order], group[order]
        whole = self.hashes(at, most)
        new = np.ones(len(at), bool)
        new[1:] = (lead[1:] != lead[:-1]) | (group[1:] != group[:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(at)))
        origin, size = np.repeat(first, size), np.repeat(size, size)
        width = 1
        while width < size.max(initial=1):
            busy = np.flatnonzero(size > width)
            inside = busy - origin[busy]
            pair = inside // (2 * width) * (2 * width)
            left = inside - pair < width
            low = np.where(left, np.minimum(pair + width, size[busy]), pair)
            high = np.where(left, np.minimum(pair + 2 * width, size[busy]), pair + width)
            other, until = low.copy(), high
            open_ = np.flatnonzero(other < until)
            while len(open_):
                middle = (other[open_] + until[open_]) // 2
                mine = busy[open_]
                theirs = origin[mine] + middle
                # Suffixes alike in all that counts need no search for where they part.
                part = np.flatnonzero(whole[theirs] != whole[mine])
                sign = np.zeros(len(mine), int)
                sign[part] = self._order(at[theirs[part]], at[mine[part]], most)
                # On ties the left run goes first.
                before = np.where(left[open_], sign < 0, sign <= 0)
                other[open_] = np.where(before, middle + 1, other[open_])
                until[open_] = np.where(before, until[open_], middle)
                open_ = open_[other[open_] < until[open_]]
            own = np.where(left, inside - pair, inside - pair - width)
            target = origin[busy] + pair + own + (other - low)
            at[target], order[target], whole[target] = at[busy], order[busy], whole[busy]
            width *= 2
        tied = np.flatnonzero(~new)
        tied = tied[whole[tied - 1] == whole[tied]]
        new[:] = True
        new[tied[self.same(at[tied - 1], at[tied], most)]] = False
        out = np.empty(len(at), np.int64)
        out[order] = np.cumsum(new) - 1
        return out
