"""Word splitting and hashing over whole Arrow text columns with NumPy.

Operators that read every byte of a corpus work on slices of a batch at once:
one byte buffer, the offsets of its documents, and arrays of word positions.
Words are runs of bytes other than ASCII white space; A-Z is folded to a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def row_slices(sizes: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows of the given sizes into runs (first row, end row) of about ``most`` in total."""
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    row = 0
    while row < len(sizes):
        end = max(row + 1, int(np.searchsorted(total, total[row] + most, side="right")) - 1)
        yield row, end
        row = end


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents of about ``max_bytes``.

    Yields (first row, end row, bytes, offsets); a null text is empty. A text
    longer than ``max_bytes`` gets a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    for row, end in row_slices(np.diff(offsets), max_bytes):
        yield row, end, buffer[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """64-bit hashes of any spans of one byte buffer, equal for equal bytes wherever they stand."""

    def __init__(self, buffer: np.ndarray):
        sums = np.cumsum(_BYTE_CODES[buffer] * _powers(_BASE, len(buffer)), dtype=np.uint64)
        self._sums = np.concatenate([np.zeros(1, np.uint64), sums])
        self._shift = _powers(_BASE_INVERSE, len(buffer) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shift[starts] + (ends - starts).astype(np.uint64))


def words_of(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, the word counts up to each document, and word lengths in bytes."""
    if not len(buffer):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    solid = ~_SPACE[buffer]
    edge = np.zeros(len(buffer) + 1, dtype=bool)
    edge[offsets] = True
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    stops[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return SpanHasher(_FOLD[buffer])(starts, ends), np.searchsorted(starts, offsets), ends - starts


def shingles_of(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within documents, and the counts up to each document.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    out_first = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(out_first[-1], dtype=np.uint64)
    step = np.uint64(_BASE)
    full = np.flatnonzero(n >= size)
    if len(full):
        runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for j in range(size):
            runs = runs * step + words[j : len(words) - size + 1 + j]
        keep = np.ones(len(runs) + 1, dtype=np.int8)
        # A run that starts among a document's last size - 1 words would cross into the next.
        for end in range(1, size):
            ends = first[1:][n >= end] - end
            keep[ends[ends < len(runs)]] = 0
        where = np.ones(len(out), dtype=bool)
        where[out_first[:-1][(n > 0) & (n < size)]] = False
        out[where] = mix64(runs[keep[:-1].astype(bool)])
    for d in np.flatnonzero((n > 0) & (n < size)):
        code = np.uint64(n[d])
        for word in words[first[d] : first[d + 1]]:
            code = np.uint64((int(code) * _BASE + int(word)) % 2**64)
        out[out_first[d]] = mix64(np.array([code], dtype=np.uint64))[0]
    return out, out_first
