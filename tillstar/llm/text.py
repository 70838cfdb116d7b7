"""Words, shingles and hashes of texts: as Spark columns, and as numpy arrays inside Arrow tasks.

A word is a run of characters other than the space and the control characters tab to carriage return.
A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def words(text: Column) -> Column:
    """The words of a text as an array, empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def shingles(tokens: Column, width: int = SHINGLE) -> Column:
    """Distinct hashes of every ``width`` consecutive words; a shorter, non-empty text is one shingle."""

    def hashed(words: Column) -> Column:
        last = F.greatest(F.size(words) - width, F.lit(0))
        each = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, width)))
        return F.when(F.size(words) > 0, F.array_distinct(each)).otherwise(F.array().cast("array<bigint>"))

    return F.transform(F.array(tokens), hashed)[0]  # bound to a variable, or the text would be split again for each word


def uniform(*keys: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) made from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int, known: dict = {}) -> np.ndarray:
    if len(known.get(base, ())) < n:
        known[base] = np.cumprod(np.full(max(n, 1 << 16), base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))
    return known[base][:n]


class Rolling:
    """Hashes of any slices of one sequence, from its prefix sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _powers(pow(_BASE, -1, 1 << 64), len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])

    def windows(self, width: int) -> np.ndarray:
        """One hash for each ``width`` consecutive values."""
        n = max(len(self.sums) - width, 0)
        return mix((self.sums[width:] - self.sums[:n]) * _powers(pow(_BASE, -1, 1 << 64), n))


def pieces(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most`` bytes, or one longer text, so that memory stays bounded."""
    ends = np.cumsum(np.diff(utf8(batch.column(column))[1]))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + most, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each text starts (one more offset ends the last). Null: empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64) if len(offsets) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end among the bytes, and the number of the first word of each text."""
    inside = np.ones(len(data) + 2, np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]  # a text that ends in a word, next to one that starts with one
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Rolling(data.astype(np.uint64) + np.uint64(1)).slices(starts, ends)
