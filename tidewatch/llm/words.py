"""Vectorised words, lines and word windows of text batches.

A word is a run of characters other than space and the control characters 9 to 13. Words, lines and windows are
compared by 64-bit hashes computed for a whole batch with array operations, so no loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C13
_WINDOW = np.array([0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x589965CC75374CC3], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null: empty) and each row's bounds in them."""
    column = pc.fill_null(column, "") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, bounds, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    off = np.frombuffer(bounds, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]], off - off[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        _, off = text_bytes(batch.column(batch.schema.get_field_index(column)))
        lo = 0
        while lo < len(batch):
            hi = max(lo + 1, int(np.searchsorted(off, off[lo] + limit, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(n, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=2)
def _letters(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        values[65:91] = values[97:123]
    return values


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words:
    """Words of every row of a string column, in order.

    ``first[d]`` to ``first[d + 1]`` are the places of row ``d``'s words in ``hashes``. ``fold`` lower-cases A to Z.
    """

    def __init__(self, column: pa.Array, fold: bool = False):
        self.data, self.off = text_bytes(column)
        self.rows = len(self.off) - 1
        n = len(self.data)
        inside = ~_SPACE[self.data]
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.off[(self.off > 0) & (self.off < n)]
        before[edges], after[edges - 1] = False, False
        self.inside = inside
        self.start, self.end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        size = 1 << max(16, int(n + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_letters(fold)[self.data] * up[:n], out=self._sums[1:])
        self.hashes = self.hash_spans(self.start, self.end)
        self.first = np.searchsorted(self.start, self.off)

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` to ``end``; equal bytes have equal hashes wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """Sums of a value per byte over each row."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(sums[self.off])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts())

    def windows(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` (at most 5) words, and the place of each one's first word."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            out += self.hashes[k:n - size + 1 + k] * _WINDOW[k]
        row = self.row_of_words()
        place = np.flatnonzero(row[:n - size + 1] == row[size - 1:])
        return mix(out[place]), place
