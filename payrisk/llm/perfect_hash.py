"""A minimal perfect hash: n distinct 64-bit keys get the numbers 0 to n - 1, at about three bits each."""

from __future__ import annotations

import numpy as np

from payrisk.llm import tokens

U = np.uint64


class PerfectHash:
    """Keys that have a slot of a level to themselves set its bit; the rest go to the next level.

    A key's number is how many bits are set before its own. ``words`` holds the levels' bits one after
    the other, ``sizes`` the 64-bit words of each level, so the two arrays can be stored.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (tokens.mix(keys ^ tokens.mix(np.array([level + 1], U))) % U(64 * size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """``keys`` must be distinct."""
        levels = []
        while len(keys):
            slot = cls._slot(keys, len(levels), len(keys) // 32 + 1)
            taken = np.bincount(slot, minlength=64 * (len(keys) // 32 + 1))
            levels.append(np.packbits(taken == 1, bitorder="little").view("<u8"))
            keys = keys[taken[slot] > 1]
        return cls(np.concatenate([np.empty(0, "<u8"), *levels]), np.array([len(x) for x in levels], np.int64))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. A key that was not among those given gets any number, or -1."""
        out, left, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slot = self._slot(keys[left], level, int(size))
            word, bit = first + (slot >> 6), (slot & 63).astype(U)
            here = (self.words[word] >> bit & U(1)) > 0
            below = np.bitwise_count(self.words[word[here]] & ((U(1) << bit[here]) - U(1)))
            out[left[here]] = self.before[word[here]] + below
            left, first = left[~here], first + int(size)
        return out
