"""Mine hard negatives: vectors of another label that score close to a positive.

Candidates are stored in blocks along a Hilbert curve, so that a block holds
vectors that are near each other.  Each block has a zone map: the least and
largest value of every dimension.  Interval arithmetic turns it into bounds of
the inner product of an anchor with any vector of the block.  A block is opened
only for the anchors whose window of scores it may reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couplet.session import checkpoint_dir

CURVE_AXES = 8
CURVE_BITS = 7
BLOCK_ROWS = 256
BLOCKS = "size int, ids binary, labels binary, low binary, high binary, vectors binary"
#: Below any score, and such that its negative is a 64-bit number too.
NO_SCORE = -(2 ** 63 - 1)
NO_ID = 2 ** 63 - 1


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (integers below
    ``2 ** bits``, one column for each axis)."""
    x = cells.astype(np.int64).T.copy()
    # From the highest bit down, undo the turns and mirrorings of the sub-cubes.
    for bit in range(bits - 1, 0, -1):
        side, below = 1 << bit, (1 << bit) - 1
        for axis in range(len(x)):
            flip = (x[axis] & side) > 0
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[axis] ^= swap
    # The bits read across the axes are now a Gray code.
    code = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            code = code << 1 | (axis >> bit & 1)
    shift = 1
    while shift < bits * len(x):
        code ^= code >> shift
        shift *= 2
    return code


def _along_curve(rows: DataFrame, size: int, count: int, sample_rows: int) -> DataFrame:
    """``rows`` of vectors of ``size`` numbers with their place on the curve.

    The curve runs through the leading principal axes of a sample.  The sample
    shapes the blocks only; it never changes a result."""
    sample = rows.sample(min(1.0, sample_rows / count), seed=3).select("v").limit(2 * sample_rows).collect()
    points = np.array([r.v for r in sample], dtype=float).reshape(-1, size)
    centre = points.mean(axis=0) if len(points) else np.zeros(size)
    axes = np.linalg.svd(points - centre, full_matrices=False)[2][:CURVE_AXES].T
    spread = ((points - centre) @ axes).std(axis=0) + 1e-9 if len(points) else np.ones(axes.shape[1])
    top = (1 << CURVE_BITS) - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(-1, size).astype(float)
            cells = np.clip(((v - centre) @ axes / spread + 3) / 6 * top, 0, top)
            yield batch.append_column("place", pa.array(hilbert_index(cells, CURVE_BITS)))

    return rows.mapInArrow(place, "id long, label long, v array<long>, place long")


def write_blocks(rows: DataFrame, path: str, *, sample_rows: int = 5000) -> None:
    """Write ``rows`` (``id``, ``label``, ``v``: whole numbers) as blocks with zone
    maps, in order of the curve; vectors of each length apart."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                v = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                values = (part.column("id").to_numpy(), part.column("label").to_numpy(),
                          v.min(axis=0), v.max(axis=0), v)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v.shape[1]], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in values)],
                    names=["size", "ids", "labels", "low", "high", "vectors"])

    for size, count in rows.groupBy(F.size("v").alias("size")).count().orderBy("size").collect():
        placed = _along_curve(rows.where(F.size("v") == size), size, count, sample_rows)
        (placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
         .mapInArrow(blocks, BLOCKS).write.mode("append").parquet(path))


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors, in floating point where that is exact."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1]
    return (x.astype(float) @ y.T.astype(float)).astype(np.int64) if largest < 2 ** 53 else x @ y.T


@dataclass
class Windows:
    """Ranges of scores in which vectors of the anchor's label, or of any other,
    are looked for.  ``of`` is the row of ``v`` that holds a window's anchor."""

    v: np.ndarray
    of: np.ndarray
    anchor: np.ndarray
    label: np.ndarray
    positive: np.ndarray
    positive_score: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool

    def best(self, blocks: DataFrame, k: int) -> DataFrame:
        """The ``k`` highest scores in each window, equal ones by ascending id."""
        found = blocks.where(F.col("size") == self.v.shape[1]).mapInArrow(
            lambda batches: self._within_partition(batches, k),
            "anchor_id long, positive_id long, positive_score long, id long, score long")
        place = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)

    def _within_partition(self, batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
        above, below = np.maximum(self.v, 0), np.minimum(self.v, 0)
        score = np.full((len(self.anchor), k), NO_SCORE)
        found = np.full((len(self.anchor), k), NO_ID)
        for batch in batches:
            for _, ids, labels, low, high, x in zip(*batch.columns):
                ids, labels, low, high = (np.frombuffer(c.as_buffer(), np.int64) for c in (ids, labels, low, high))
                upper = _products(above, high[None]) + _products(below, low[None])
                lower = _products(above, low[None]) + _products(below, high[None])
                least = np.maximum(self.least, score[:, -1])
                open_ = np.flatnonzero((upper[self.of, 0] >= least) & (lower[self.of, 0] <= self.most))
                if not len(open_):
                    continue
                rows, row = np.unique(self.of[open_], return_inverse=True)
                x = np.frombuffer(x.as_buffer(), np.int64).reshape(len(ids), -1)
                got = _products(self.v[rows], x)[row]
                fits = (got >= least[open_, None]) & (got <= self.most[open_, None])
                fits &= (labels == self.label[open_, None]) == self.same_label
                fits &= ids != self.anchor[open_, None]
                some = fits.any(axis=1)
                open_, got, fits = open_[some], got[some], fits[some]
                scores = np.hstack([score[open_], np.where(fits, got, NO_SCORE)])
                names = np.hstack([found[open_], np.where(fits, ids, NO_ID)])
                order = np.lexsort((names, -scores))[:, :k]
                score[open_] = np.take_along_axis(scores, order, axis=1)
                found[open_] = np.take_along_axis(names, order, axis=1)
        window, place = np.nonzero(score > NO_SCORE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (self.anchor[window], self.positive[window], self.positive_score[window],
                                   found[window, place], score[window, place])],
            names=["anchor_id", "positive_id", "positive_score", "id", "score"])


def _mine(blocks: DataFrame, anchors: list, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Hard negatives of anchors of one length."""
    v = np.array([a.v for a in anchors], dtype=np.int64)
    ids, labels = (np.array([a[c] for a in anchors], dtype=np.int64) for c in ("id", "label"))
    each = np.arange(len(ids))
    near = Windows(v, each, ids, labels, ids, ids, np.full(len(ids), NO_SCORE), np.full(len(ids), 2 ** 63 - 1),
                   same_label=True).best(blocks, positives).collect()
    of = np.searchsorted(ids, np.array([r.anchor_id for r in near], dtype=np.int64))
    score = np.array([r.score for r in near], dtype=np.int64)
    return Windows(v, of, ids[of], labels[of], np.array([r.id for r in near], dtype=np.int64), score,
                   np.array([-(-low * r.score // 100) for r in near], dtype=np.int64),
                   np.array([high * r.score // 100 for r in near], dtype=np.int64),
                   same_label=False).best(blocks, negatives)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, part_anchors: int = 5000) -> DataFrame:
    """Vectors of another label whose score is ``low`` to ``high`` percent of a positive's.

    ``anchors`` selects rows of ``vectors`` (``vec_id``, ``embedding``, ``label``).  A
    component ``x`` counts as ``floor(scale * x)``, and a score is the inner product
    with the anchor; it has to fit in 64 bits.  The positives of an anchor are the
    ``positives`` best other vectors of its label.  For each of them, the best
    ``negatives`` in its window are returned with their ``rank``; equal scores come in
    order of ``vec_id``.

    Rows with a null id, label or vector, or with a null or non-finite component, take
    no part.  Of rows that share an id, the one with the least label and vector
    counts.  Only vectors of the anchor's length are compared.  Tasks hold
    ``part_anchors`` anchors at a time; more anchors take more passes over the blocks."""
    spark = vectors.sparkSession
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(fine & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform(x, lambda c: F.floor(c * scale)).alias("v"), anchors.alias("anchor"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("r")).select("id", "r.*")
    path = f"{checkpoint_dir(spark)}/zones-{uuid4().hex}"
    rows = rows.where(F.size("v") > 0).checkpoint()
    write_blocks(rows.select("id", "label", "v"), path)
    asked = rows.where("anchor").drop("anchor")
    found = [spark.createDataFrame([], "anchor_id long, positive_id long, rank int, id long, "
                                       "positive_score long, score long")]
    for size, count in asked.groupBy(F.size("v")).count().collect():
        parts = 1 + count // part_anchors
        for part in range(parts):
            some = asked.where((F.size("v") == size) & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part))
            some = some.orderBy("id").collect()
            if some:
                blocks = spark.read.schema(BLOCKS).parquet(path)
                found.append(_mine(blocks, some, positives, negatives, low, high)
                             .select(found[0].columns).checkpoint())
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
