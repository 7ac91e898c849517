"""Vectorised text primitives for Arrow batches.

Functions work on one flat buffer of UTF-8 bytes plus document offsets, so
the cost of Python does not depend on the number of words.  A word is a run
of characters other than space and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SECTION = 1 << 17
#: A place in a text and a tag of so many bits fit in one long.
TAG_BITS = 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SECTION * 2)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def sections(offsets: np.ndarray, limit: int = SECTION) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``limit`` items, so that arrays stay in cache;
    a longer row is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


class RangeHash:
    """Hashes of any range of a sequence of 64-bit items, from running sums."""

    def __init__(self, items: np.ndarray):
        power, self._inverse = _power_tables(len(items) + 1)
        self._sums = np.zeros(len(items) + 1, dtype=np.uint64)
        np.cumsum(items * power[:len(items)], out=self._sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def every(self, size: int) -> np.ndarray:
        """The hash of each run of ``size`` consecutive items."""
        count = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:count]) * self._inverse[:count])


def byte_items(data: np.ndarray) -> np.ndarray:
    return _LETTERS[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the word offsets of the rows."""
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = inside[filled]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] = inside[ends]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return RangeHash(byte_items(data)).between(start, end)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def extended(docs: DataFrame, added: str) -> StructType:
    """The schema of ``docs`` followed by the columns that ``added`` declares."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__id`` and ``__tag``, which together name a document: its id and text.

    ``__id`` is the document's id as a long.  A text without id gets one from its own
    hash, below all ids above -2^62.  ``__tag`` is 0 if all ids are unique, which one pass over
    them finds out; otherwise it holds 32 bits of the text's hash."""
    hashed = F.xxhash64("text")
    own = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(hashed, 2) - F.lit((1 << 63) - 1) - 1)
    shared = docs.select(own.alias("id")).groupBy("id").count().where("count > 1")
    mask = 0 if shared.isEmpty() else (1 << TAG_BITS) - 1
    return docs.select(own.alias("__id"), hashed.bitwiseAND(F.lit(mask).cast("long")).alias("__tag"), "*")
