"""Sorted integers in a few bits each, with vectorised access and successor search."""

from __future__ import annotations

import numpy as np

U = np.uint64


class Bits:
    """A bit vector over 64-bit words that finds its k-th one or zero."""

    def __init__(self, words: np.ndarray, ones: np.ndarray):
        self.words, self.ones = words, ones

    @classmethod
    def of(cls, positions: np.ndarray, size: int) -> "Bits":
        words = np.zeros(size // 64 + 1, U)
        np.bitwise_or.at(words, positions >> 6, U(1) << (positions & 63).astype(U))
        return cls(words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))

    def select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """The position of the ``k``-th (from 0) bit that equals ``bit``."""
        before = self.ones if bit else np.arange(len(self.ones)) * 64 - self.ones
        at = np.searchsorted(before, k, side="right") - 1
        word, left, pos = self.words[at], k - before[at], at * 64
        word = word if bit else ~word
        for width in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(word & U((1 << width) - 1)).astype(np.int64)
            up = left >= low
            left, pos = left - low * up, pos + width * up
            word = np.where(up, word >> U(width), word)
        return pos


class EliasFano:
    """A non-decreasing sequence: low bits packed side by side, high bits in unary.

    ``arrays`` are all it consists of, so they can be stored and mapped back.
    """

    def __init__(self, size: int, low_bits: int, arrays: list[np.ndarray]):
        self.size, self.low_bits = size, low_bits
        self.arrays = arrays
        self.low, self.high = arrays[0], Bits(arrays[1], arrays[2])

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = values.astype(U)
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = np.zeros(n * bits // 64 + 2, U)
        if bits:
            at, part = np.arange(n, dtype=np.int64) * bits, values & U((1 << bits) - 1)
            shift = (at & 63).astype(U)
            np.bitwise_or.at(low, at >> 6, part << shift)
            spill = (shift > 0) & (shift.astype(np.int64) + bits > 64)
            np.bitwise_or.at(low, (at[spill] >> 6) + 1, part[spill] >> (U(64) - shift[spill]))
        high = (values >> U(bits)).astype(np.int64)
        marks = Bits.of(high + np.arange(n), n + (top >> bits) + 1)
        return cls(n, bits, [low, marks.words, marks.ones])

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.low_bits
        shift = (at & 63).astype(U)
        over = np.where(shift > 0, self.low[(at >> 6) + 1] << ((U(64) - shift) & U(63)), U(0))
        return ((self.low[at >> 6] >> shift) | over) & U((1 << self.low_bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return ((self.high.select(i, 1) - i).astype(U) << U(self.low_bits)) | self._low(i)

    def successor(self, x: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The first index in [start, stop) whose value is at least ``x``, or ``stop``."""
        last = int(len(self.high.words) * 64 - self.size) - 1
        high = np.minimum((x >> U(self.low_bits)).astype(np.int64), last)
        lo = np.where(high > 0, self.high.select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        hi = self.high.select(high, 0) - high
        lo, hi = np.clip(lo, start, stop), np.clip(hi, start, stop)
        want = x & U((1 << self.low_bits) - 1)
        while (lo < hi).any():
            mid = (lo + hi) >> 1
            less = (lo < hi) & (self._low(np.minimum(mid, self.size - 1)) < want)
            lo, hi = np.where(less, mid + 1, lo), np.where(less, hi, np.maximum(lo, mid))
        return lo
