"""Shared work on document texts inside Arrow batches.

A word is a run of characters other than the space and U+0009 to U+000D,
which is what ``bytes.split()`` returns for UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2 << 20

BASE = 0x9E3779B97F4A7C15


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text.

    A single text over the limit travels alone, whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes) // limit
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:], strict=False):
            yield batch.slice(start, end - start)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def window_codes(ids: np.ndarray, width: int) -> np.ndarray:
    """A number for each window of ``width`` consecutive ids; equal exactly when the windows are.

    ``ids`` are integers from 0. Codes of short windows are paired into codes
    of longer ones and replaced by their ranks whenever they would overflow.
    """
    if len(ids) < width:
        return np.empty(0, np.int64)
    code, span, size = ids.astype(np.int64), 1, int(ids.max()) + 1
    while span < width:
        step = min(span, width - span)
        if size >= 1 << 31:
            code = np.unique(code, return_inverse=True)[1]
            size = int(code.max()) + 1
        code = code[:-step] * size + code[step:]
        size *= size
        span += step
    return code


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + width, -1)
    return np.cumsum(edge[:-1]) > 0


class Words:
    """The words of single-spaced bytes, and hashes of spans of words in constant time each."""

    def __init__(self, joined: bytes):
        data = np.frombuffer(joined, np.uint8)
        gaps = np.flatnonzero((data == 32) | (data == 10))
        self.begin = np.concatenate(([0], gaps + 1))
        self.end = np.concatenate((gaps, [len(data)]))
        n = len(data) + 1
        factors = np.full(n, BASE, np.uint64)
        factors[0] = 1
        powers = np.multiply.accumulate(factors)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(powers[:-1] * (data.astype(np.uint64) + np.uint64(1)))))
        factors[1:] = pow(BASE, -1, 1 << 64)
        self.inverse = np.multiply.accumulate(factors)

    def hashes(self, width: int, at: np.ndarray | None = None) -> np.ndarray:
        """Hash of the ``width`` words from each word, or from those at ``at``; equal spans have equal hashes."""
        at = np.arange(max(len(self.begin) - width + 1, 0)) if at is None else at
        begin, end = self.begin[at], self.end[at + width - 1]
        found = (self.sums[end] - self.sums[begin]) * self.inverse[begin]
        found ^= found >> np.uint64(32)
        found *= np.uint64(BASE)
        return found ^ (found >> np.uint64(29))
