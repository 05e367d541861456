"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy inside tasks.

Words are runs of anything but ASCII white space. Texts are handled in chunks of
about CHUNK bytes, so memory does not grow with the batch; one longer text is a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK = 4 << 20
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _BYTES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ROLL = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bucket(h: np.ndarray, buckets: int) -> np.ndarray:
    """Deal hashes to ``buckets`` in their order, by their upper half."""
    return ((h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


class Words:
    """The words of consecutive texts: byte spans, hashes, and the text each belongs to."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        """``bounds`` has the texts' first bytes in ``data`` and the end of the last."""
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = ~SPACES[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        self.starts = np.flatnonzero(word[1:-1] & (~word[:-2] | cut[:-1]))
        self.ends = np.flatnonzero(word[1:-1] & (~word[2:] | cut[1:])) + 1
        self.text = np.searchsorted(bounds, self.starts, side="right") - 1
        #: Of each text, its first word; one more for the end.
        self.first = np.searchsorted(self.starts, bounds)
        table, size = (_LOWER if lower else _BYTES), self.ends - self.starts
        h, left, k = size.astype(np.uint64), np.arange(len(size)), 0
        while len(left):
            h[left] = h[left] * _BASE + table[data[self.starts[left] + k]]
            k += 1
            left = left[size[left] > k]
        self.hashes = mix(h)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Rabin-Karp hashes of all ``n``-word windows inside one text, and their first words."""
        if len(self.hashes) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        count = len(self.hashes) - n + 1
        h = np.zeros(count, np.uint64)
        for k in range(n):
            h = h * _ROLL + self.hashes[k:k + count]
        at = np.flatnonzero(self.text[:count] == self.text[n - 1:])
        return mix(h[at]), at


def chunks(batch: pa.RecordBatch, column: str = "text", size: int | None = None):
    """(slice of the batch, bytes, bounds) for runs of texts of about ``size`` (CHUNK) bytes; null is empty."""
    limit = size or CHUNK
    texts = batch.column(column).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, texts.offset + len(texts) + 1)[texts.offset:] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1)
        yield batch.slice(a, b - a), data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        a = b
