"""Count-min sketches built by partitions and merged by blocks.

A sketch has a fixed number of rows and cells, so it can be broadcast
whatever the size of the corpus.  It only ever overestimates: a value seen
twice is always reported as repeated.  A corpus far larger than the sketch
makes it less selective, never wrong.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BITS = 20
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _cells(values: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    return (values * _ODD[row]) >> np.uint64(64 - width_bits)


class Repeated:
    """Cells whose merged count reached two."""

    def __init__(self, bits: np.ndarray, width_bits: int):
        self.bits, self.width_bits = bits, width_bits

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Which values may occur at least twice in the corpus."""
        found = np.ones(len(values), dtype=bool)
        for row, bits in enumerate(self.bits):
            cell = _cells(values, row, self.width_bits)
            byte = bits[(cell >> np.uint64(3)).astype(np.int64)]
            found &= (byte >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def repeated_values(docs: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], *,
                    rows: int, width_bits: int) -> Repeated:
    """Sketch the 64-bit ``values`` of every batch of ``docs``.

    A partition sends, for each block of cells, the cells it saw once and
    those it saw more often.  Blocks merge in constant memory, and the driver
    receives ``rows * 2 ** width_bits`` bits."""
    per_row = 1 << (width_bits - BLOCK_BITS)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = values(batch)
            for row in range(rows):
                cell, count = np.unique(_cells(seen, row, width_bits), return_counts=True)
                cut = np.searchsorted(cell >> np.uint64(BLOCK_BITS), np.arange(per_row + 1))
                cell = (cell & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint32)
                some = np.flatnonzero(np.diff(cut))
                parts = [(cell[cut[b]:cut[b + 1]], count[cut[b]:cut[b + 1]] > 1) for b in some]
                yield pa.RecordBatch.from_arrays([
                    pa.array(some + row * per_row, pa.int32()),
                    pa.array([c.tobytes() for c, _ in parts], pa.binary()),
                    pa.array([c[many].tobytes() for c, many in parts], pa.binary()),
                ], names=["block", "seen", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = defaultdict(lambda: np.zeros(1 << BLOCK_BITS, dtype=np.uint8))
        for batch in batches:
            for block, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
                counts = blocks[block]
                cell = np.frombuffer(seen, dtype=np.uint32)
                counts[cell] = np.minimum(counts[cell] + 1, 2)
                counts[np.frombuffer(again, dtype=np.uint32)] = 2
        for block, counts in blocks.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([block], pa.int32()),
                pa.array([np.packbits(counts > 1, bitorder="little").tobytes()], pa.binary()),
            ], names=["block", "bits"])

    merged = (docs.mapInArrow(partial, "block int, seen binary, again binary")
              .repartition("block").mapInArrow(merge, "block int, bits binary"))
    bits = np.zeros((rows, 1 << (width_bits - 3)), dtype=np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for found in merged.collect():
        row, block = divmod(found.block, per_row)
        bits[row, block * size:(block + 1) * size] = np.frombuffer(found.bits, dtype=np.uint8)
    return Repeated(bits, width_bits)
