"""Hashing the words of whole Arrow text columns with numpy.

Texts are read straight from the column's UTF-8 buffer, in windows of bounded
size that end between words, so memory does not grow with a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 19
SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256, dtype=np.uint8)

#: A-Z to a-z, every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Everything but ASCII letters, digits and the bytes of other scripts.
NOT_ALPHANUMERIC = ~(((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90))
                     | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a multiply and xor-shift finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, UTF-8 bytes, row offsets into them); NULL is an empty
    text.  A single longer text forms a run of its own.
    """
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, row + SLICE_ROWS, len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    ones = np.ones(size, np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:] = np.uint64(_BASE)
    down[1:] = np.uint64(inverse)
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _window_end(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, start: int) -> int:
    """The end of the window from ``start``: a row's end or a separator."""
    end = start + WINDOW_BYTES
    if end >= len(data):
        return len(data)
    row_end = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    if row_end > start:
        return row_end
    gaps = np.flatnonzero(separators[data[start:end]])
    if len(gaps):
        return start + int(gaps[-1]) + 1
    stop = int(offsets[np.searchsorted(offsets, end, "right")])
    gaps = np.flatnonzero(separators[data[end:stop]])
    return end + int(gaps[0]) if len(gaps) else stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each row.

    A word is a longest run of bytes that are not ``separators``; A-Z count as
    a-z.  Equal words have equal hashes everywhere.
    """
    hashes, counts = [], np.zeros(len(offsets) - 1, np.int64)
    start = 0
    while start < len(data):
        end = _window_end(data, offsets, separators, start)
        part = data[start:end]
        inside = ~separators[part]
        cuts = offsets[np.searchsorted(offsets, start, "right"):np.searchsorted(offsets, end, "left")] - start
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[cuts], after[cuts - 1] = False, False
        first = np.flatnonzero(inside & ~before)
        last = np.flatnonzero(inside & ~after) + 1
        up, down = _powers(max(WINDOW_BYTES, 1 << (len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((LOWER[part].astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        rows = np.searchsorted(offsets, first + start, "right") - 1
        counts += np.bincount(rows, minlength=len(counts))
        start = end
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), counts
