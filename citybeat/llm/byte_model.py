"""Prediction by partial matching over bytes, as arrays.

The context trie is kept level by level: for each order, the sorted strings of
``order`` context bytes and one symbol, with the log probability of the symbol.
A symbol that never followed a context is left to the next shorter one, at the
price of an escape.  Symbols seen after the longer context are excluded there,
which raises the probability of the rest; escape and exclusion together are one
factor per context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

ORDER = 5
START, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
DISCOUNT = 0.5  # what each seen symbol gives to the escape (method D)
BLOCK = 1 << 21


def strings(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts, and their ends, after the ``ORDER`` bytes before it; packed into integers."""
    joined = b"".join(bytes([START]) * ORDER + t + bytes([END]) for t in texts)
    data = np.frombuffer(joined, np.uint8)
    n = max(len(data) - ORDER, 0)
    packed = np.zeros(n, np.uint64)
    for i in range(ORDER + 1):
        packed = packed << np.uint64(8) | data[i:i + n]
    return packed[data[ORDER:] != START]


def suffixes(packed: np.ndarray, length: int) -> np.ndarray:
    return packed & np.uint64((1 << 8 * length) - 1)


def contexts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings of each context begin, and how many there are."""
    context = grams >> np.uint64(8)
    starts = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(grams) else np.empty(0, np.int64)
    return starts, np.diff(np.append(starts, len(grams)))


def shares(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each string's share of its context's counts, less the discount."""
    starts, sizes = contexts(grams)
    if not len(grams):
        return np.empty(0)
    return (counts - DISCOUNT) / np.repeat(np.add.reduceat(counts, starts), sizes)


class ByteModel:
    """Levels from order 0 up; each is (strings, log10 probabilities, contexts, log10 factors)."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], below: ByteModel | None = None):
        """``levels`` has, for each order from 0, sorted strings and their shares of their contexts.

        With a model ``below`` they are the orders that follow its own, and may
        be those of some contexts only.
        """
        self.levels = list(below.levels) if below else []
        for order, (grams, share) in enumerate(levels, len(self.levels)):
            starts, sizes = contexts(grams)
            if order:
                shorter = self.levels[-1]
                low = 10.0 ** shorter[1][np.searchsorted(shorter[0], suffixes(grams, order))]
            else:
                low = np.full(len(grams), 1 / 256)
            if len(grams):
                escape = np.maximum(1 - np.add.reduceat(share, starts), 1e-9)
                rest = np.maximum(1 - np.add.reduceat(low, starts), 1e-9)
                factor = np.log10(escape / rest)
            else:
                factor = np.empty(0)
            self.levels.append((grams, np.log10(share).astype(np.float32), grams[starts] >> np.uint64(8),
                                factor.astype(np.float32)))

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each string after the others."""
        out, todo = np.zeros(len(packed)), np.arange(len(packed))
        for order in range(len(self.levels) - 1, -1, -1):
            grams, logs, known, factors = self.levels[order]
            if not len(grams) or not len(todo):
                continue
            own = suffixes(packed[todo], order + 1)
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            hit = grams[at] == own
            out[todo[hit]] = out[todo[hit]] + logs[at[hit]]
            todo, own = todo[~hit], own[~hit] >> np.uint64(8)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            seen = known[at] == own
            out[todo[seen]] += factors[at[seen]]
        out[todo] -= np.log10(256)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return scores(texts, self.log10)


def levels_down(grams: np.ndarray, counts: np.ndarray, order: int, lowest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Strings and shares of the orders from ``lowest`` to ``order``, of which sorted strings and counts are given."""
    levels = [(grams, shares(grams, counts))]
    for shorter in range(order - 1, lowest - 1, -1):
        # A shorter context counts a symbol once for each longer one that it followed in.
        grams, counts = np.unique(suffixes(grams, shorter + 1), return_counts=True)
        levels.insert(0, (grams, shares(grams, counts)))
    return levels


def pieces(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Strings of the texts by blocks: the first text's index, how many strings each text has, and these.

    A text beyond the block size comes in several pieces.
    """
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < BLOCK):
            size += len(texts[end]) + 1
            end += 1
        if end == start + 1 and len(texts[start]) > BLOCK:
            text = texts[start]
            for i in range(0, len(text), BLOCK):
                packed = strings([text[max(i - ORDER, 0):i + BLOCK]])[ORDER if i else 0:]
                packed = packed if i + BLOCK >= len(text) else packed[:-1]
                yield start, np.array([len(packed)]), packed
        else:
            yield start, np.fromiter((len(t) + 1 for t in texts[start:end]), np.int64, end - start), strings(texts[start:end])
        start = end


def scores(texts: list[bytes], log10: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Log10 probability of each text with its end; every distinct string is looked up once per block."""
    total = np.zeros(len(texts))
    for start, lengths, packed in pieces(texts):
        distinct, at = np.unique(packed, return_inverse=True)
        total[start:start + len(lengths)] += np.add.reduceat(log10(distinct)[at], np.cumsum(lengths) - lengths)
    return total
