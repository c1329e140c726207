"""Words of whole texts as NumPy arrays, and 64-bit hashes of words and word runs.

A word is a run of bytes other than space and the control characters 9 to 13
of the UTF-8 text.  All functions work on many documents at once: their bytes
lie one after another in one array and ``offsets`` marks where each begins.
Word hashes are polynomial in the bytes, so one prefix sum over the bytes
gives the hash of every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Documents are hashed in slices of about this many bytes, which bounds memory by the longest document.
SLICE_BYTES = 2_000_000

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_KEEP_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE = _KEEP_CASE.copy()
_LOWER_CASE[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = 0xD6E8FEB86659FD93
_MASK = 2**64 - 1


@dataclass
class Words:
    """Words of a slice of documents: document i has the words bounds[i] to bounds[i + 1].

    Its text is the bytes offsets[i] to offsets[i + 1] of ``data``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def document_ends(self) -> np.ndarray:
        """For each word, the index after the last word of its document."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows so that each part holds about ``max_bytes`` of text, or one row."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Finds the words of each text; ``lower`` turns A-Z into a-z."""
    data, offsets = text_bytes(column)
    data = (_LOWER_CASE if lower else _KEEP_CASE)[data]
    gap = _SEPARATOR[data]
    filled = np.flatnonzero(np.diff(offsets))
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    before[offsets[filled]] = True
    after[offsets[filled + 1] - 1] = True
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes wherever they stand."""
    n = len(words.data)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[words.data] * _powers(_BASE, n)[:n], out=prefix[1:])
    back = _powers(pow(_BASE, -1, 2**64), n)
    return mix((prefix[words.ends] - prefix[words.starts]) * back[words.starts])


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; runs may cross documents, callers mask those.

    Runs of doubling length are joined, so the cost grows with the logarithm of the length.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, part, size = None, 0, hashes, 1
    while True:
        if length & size:
            piece = part[done : done + n]
            out = piece.copy() if out is None else out * np.uint64(pow(_RUN_BASE, size, 2**64)) + piece
            done += size
        if 2 * size > length:
            return mix(out)
        part = part[:-size] * np.uint64(pow(_RUN_BASE, size, 2**64)) + part[size:]
        size *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each position on."""
    n, size = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])
