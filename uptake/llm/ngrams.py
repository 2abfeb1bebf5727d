"""Byte n-grams of whole texts, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.text import LOWER, WINDOW_BYTES, text_slices

#: Bytes of text that are cut into n-grams at once: these take some fifty times as much memory.
LETTER_BYTES = 1 << 19

_BYTES = np.arange(256)
#: ASCII letters lower-cased, bytes of other scripts as they are, all else a space.
LETTERS = np.where((_BYTES >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint8)


def letter_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of texts, as words of letters
    with one space before, between and after them."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(space, texts.cast(pa.large_string()).fill_null(""), space, nothing)
    for row, data, offsets in text_slices(padded, LETTER_BYTES):
        data = LETTERS[data]
        keep = np.ones(len(data), bool)
        keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
        keep[offsets[:-1]] = True
        kept = np.zeros(len(data) + 1, np.int64)
        np.cumsum(keep, out=kept[1:])
        yield row, data[keep], kept[offsets]


def ngrams(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All n-grams of ``width`` (at most 8) bytes as integers, with their rows,
    in windows of bounded size; none reaches over the end of a row."""
    for start in range(0, len(data) - width + 1, WINDOW_BYTES):
        stop = min(start + WINDOW_BYTES, len(data) - width + 1)
        codes = np.zeros(stop - start, np.uint64)
        for i in range(width):
            codes = (codes << np.uint64(8)) | data[start + i:stop + i]
        rows = np.searchsorted(offsets, np.arange(start, stop), "right") - 1
        whole = np.arange(start, stop) + width <= offsets[rows + 1]
        yield codes[whole], rows[whole]


def sample_per_class(rows: DataFrame, key: Column, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, chosen by a hash of ``key``.

    The choice depends on the rows alone, not on how they are stored.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.lit(0.0)
    for value, count in sorted(counts.items(), key=lambda x: str(x[0])):
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, most / count))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 20)) < share * (1 << 20))
