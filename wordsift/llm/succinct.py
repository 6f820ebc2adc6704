"""Sorted whole numbers in little space, searched where they lie (Elias-Fano).

Each number is cut in two.  The lower parts are kept as they are.  The upper parts,
which only grow, become a row of bits: a one for each number, and a zero each time
that the upper part goes up by one.  The zeros so point to the numbers with each
upper part, and a search looks only there.  The arrays can be memory-mapped files.
"""

from __future__ import annotations

import numpy as np


class SortedNumbers:
    """Ascending numbers from 0 to 2**63 - 1; ``arrays`` are all there is to store."""

    def __init__(self, high: np.ndarray, zeros: np.ndarray, low: np.ndarray):
        self.arrays = {"high": high, "zeros": zeros, "low": low}
        self.high, self.zeros, self.low = high, zeros, low

    def __len__(self) -> int:
        return len(self.low)

    @classmethod
    def of(cls, values: np.ndarray) -> SortedNumbers:
        n = len(values)
        last = int(values[-1]) if n else 0
        # Lower parts take whole bytes, so that they can be read without shifting.  Up to two
        # bits more go to the upper parts, which then take less space than another byte.
        size = min(7, (max(0, (last // max(1, n)).bit_length() - 1) + 5) // 8)
        top = values >> (8 * size)
        bits = np.zeros(-(-(n + (last >> 8 * size) + 2) // 64) * 64, bool)
        bits[top + np.arange(n)] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))])
        return cls(high, zeros, np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(n, 8)[:, :size]))

    def zero(self, k: np.ndarray) -> np.ndarray:
        """Where in the row of bits the zeros numbered ``k`` are."""
        word = np.searchsorted(self.zeros, k, side="right") - 1
        left = k - self.zeros[word]
        bits, at = ~self.high[word], np.zeros(len(k), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits >> at & np.uint64((1 << width) - 1))
            beyond = left >= ones
            left = left - ones * beyond
            at += np.uint64(width) * beyond.astype(np.uint64)
        return word * 64 + at.astype(np.int64)

    def lower(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), np.uint8)
        out[:, :self.low.shape[1]] = self.low[at]
        return out.view("<i8")[:, 0]

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1; quickest for ascending values."""
        place = np.full(len(values), -1)
        if not len(self) or not len(values):
            return place
        shift = 8 * self.low.shape[1]
        at = np.flatnonzero(values >> shift < self.zeros[-1])
        top = values[at] >> shift
        start = np.where(top > 0, self.zero(np.maximum(top - 1, 0)) - top + 1, 0)
        end = np.minimum(self.zero(top) - top, len(self))
        wanted = values[at] & ((1 << shift) - 1)
        still = start < end
        while still.any():
            at, start, end, wanted = at[still], start[still], end[still], wanted[still]
            middle = (start + end) // 2
            low = self.lower(middle)
            hit = low == wanted
            place[at[hit]] = middle[hit]
            start, end = np.where(low < wanted, middle + 1, start), np.where(low > wanted, middle, end)
            still = ~hit & (start < end)
        return place
