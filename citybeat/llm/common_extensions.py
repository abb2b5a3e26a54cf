"""How far two places of a sequence agree, from a sorted sample of its suffixes.

Only suffixes that start at the residues of a difference cover are sorted.  For
any two places there is a shift of a few steps that brings both to sampled
suffixes; up to there elements are compared one by one, and from there on the
answer is the smallest common prefix between neighbours in sorted order, which
a sparse table gives at once.
"""

from __future__ import annotations

import numpy as np

MODULUS = 13
COVER = [0, 1, 3, 9]  # every difference modulo 13 is one between two of these


def _shifts() -> np.ndarray:
    """For two residues, the fewest steps after which both are in the cover."""
    i, j, step = np.ogrid[:MODULUS, :MODULUS, :MODULUS]
    both = np.isin((i + step) % MODULUS, COVER) & np.isin((j + step) % MODULUS, COVER)
    return both.argmax(axis=2)


class CommonExtensions:
    """Answers for one array of non-negative integers whose last element occurs nowhere else."""

    def __init__(self, items: np.ndarray):
        self.shifts = _shifts()
        self.items = np.concatenate([items, np.full(2 * MODULUS, -1)]) + 1
        places = np.flatnonzero(np.isin(np.arange(len(items)) % MODULUS, COVER))
        self.slot = np.full(len(items) + MODULUS, len(places))
        self.slot[places] = np.arange(len(places))
        order, ranks = self._sorted(places)
        self.rank_of_slot = np.empty(len(places), np.int64)
        self.rank_of_slot[order] = np.arange(len(places))
        self.table = [self._neighbours(places[order], ranks).astype(np.int32)]
        width = 1
        while 2 * width <= len(self.table[0]):
            below = self.table[-1]
            self.table.append(np.minimum(below[:-width], below[width:]))
            width *= 2

    def _sorted(self, places: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Order of the sampled suffixes, and their ranks by 13, 26, 52, ... elements."""
        bits = max(int(self.items.max()).bit_length(), 1)
        per_key = max(63 // bits, 1)
        keys = []
        for first in range(0, MODULUS, per_key):
            key = np.zeros(len(places), np.int64)
            for step in range(first, min(first + per_key, MODULUS)):
                key = (key << bits) | self.items[places + step]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        differs = np.zeros(len(places), bool)
        for key in keys:
            differs[1:] |= key[order[1:]] != key[order[:-1]]
        ranks = []
        reach = MODULUS
        while True:
            rank = np.zeros(len(places) + 1, np.int64)  # the last slot stands for places beyond the end
            rank[order] = np.cumsum(differs) + 1
            ranks.append(rank)
            if len(places) == 0 or rank.max() == len(places):
                return order, ranks
            later = rank[self.slot[np.minimum(places + reach, len(self.slot) - 1)]]
            key = rank[:-1] * (len(places) + 1) + later
            order = np.argsort(key, kind="stable")
            differs[1:] = key[order[1:]] != key[order[:-1]]
            reach *= 2

    def _neighbours(self, places: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common prefix length of each sorted suffix and the next."""
        i, j = places[:-1].copy(), places[1:].copy()
        for level in reversed(range(len(ranks))):
            same = ranks[level][self.slot[i]] == ranks[level][self.slot[j]]
            i[same] += MODULUS << level
            j[same] += MODULUS << level
        return i - places[:-1] + self._compared(i, j)

    def _compared(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal elements from two places on, 13 at most, compared one by one."""
        equal, open_ = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(MODULUS):
            open_ = open_[self.items[i[open_] + step] == self.items[j[open_] + step]]
            if not len(open_):
                break
            equal[open_] += 1
        return equal

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common stretch that starts at each pair of different places."""
        length = self._compared(i, j)
        shift = self.shifts[i % MODULUS, j % MODULUS]
        far = np.flatnonzero(length == MODULUS)
        a = self.rank_of_slot[self.slot[i[far] + shift[far]]]
        b = self.rank_of_slot[self.slot[j[far] + shift[far]]]
        low, span = np.minimum(a, b), np.abs(a - b)
        level = np.frexp(span)[1] - 1
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            ends = low[of] + span[of] - (1 << int(k))
            length[far[of]] = shift[far[of]] + np.minimum(self.table[k][low[of]], self.table[k][ends])
        return length
