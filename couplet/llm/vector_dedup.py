"""Find near-duplicate vectors by exact subspace joins."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.llm.components import connected_components
from couplet.session import checkpoint_dir


@dataclass
class Regions:
    """Boxes that tile one block of dimensions: a balanced binary tree of cuts."""

    dims: slice
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, dims: slice, depth: int) -> "Regions":
        width = dims.stop - dims.start
        boxes = [(np.full(width, -np.inf), np.full(width, np.inf), sample[:, dims])]
        for _ in range(depth):
            halves = []
            for low, high, rows in boxes:
                axis = int(np.ptp(rows, axis=0).argmax()) if len(rows) else 0
                cut = float(np.median(rows[:, axis])) if len(rows) else 0.0
                below, above = high.copy(), low.copy()
                below[axis], above[axis] = min(high[axis], cut), max(low[axis], cut)
                side = rows[:, axis] < cut
                halves += [(low, below, rows[side]), (above, high, rows[~side])]
            boxes = halves
        return cls(dims, np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes]))

    def distances(self, x: np.ndarray) -> np.ndarray:
        """Squared distance of each row to each box."""
        x = x[:, None, self.dims]
        gap = np.maximum(np.maximum(self.low - x, x - self.high), 0)
        return (gap ** 2).sum(axis=2)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``n`` by the pairs."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, i, root[j])
        np.minimum.at(new, j, root[i])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_vectors(vectors: DataFrame, *, cosine: float = 0.9, blocks: int = 4,
                 region_rows: int = 8192, sample_rows: int = 20_000, seed: int = 4) -> DataFrame:
    """``vectors`` with ``n_links`` (other vectors of at least this ``cosine``),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``
    (whether that is its own).

    Unit vectors are rotated and cut into ``blocks``.  If two have a squared
    distance of at most ``2 - 2 * cosine``, some block holds at most its share of
    that, so joining each block by range finds every pair.  A block is tiled by
    boxes of about ``region_rows`` vectors, fitted on a sample of about
    ``sample_rows``; a vector is sent to every box within range.  Tasks check the
    cosine of the candidates in double precision and send counts and a spanning
    forest, never all pairs.

    Needs ``vec_id`` and ``embedding``; replaces columns of the names it adds.
    Equal vectors are merged first.  Vectors link only with others of their
    length, and each length is joined on its own.  Vectors that are null, empty,
    zero, or hold null or non-finite numbers link with nothing.  Each repeated row counts as a vector.  An empty table stays empty."""
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    vectors = vectors.drop("n_links", "component_id", "kept")
    e = F.col("embedding").cast("array<double>")
    fine = F.coalesce(F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(e, lambda x: x != 0), F.lit(False))
    keyed = vectors.withColumn("__k1", F.when(fine, F.xxhash64(e))).withColumn(
        "__k2", F.when(fine, F.xxhash64(F.lit(seed), e)))
    classes = keyed.where("__k1 is not null").groupBy("__k1", "__k2").agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"),
        F.first(e).alias("x")).where("node is not null").checkpoint()
    lengths = classes.groupBy(F.size("x").alias("size")).count().orderBy("size").collect()
    empty = "node long, links long, root long"
    found = spark.createDataFrame([], empty)
    for size, total in lengths:
        alike = classes.where(F.size("x") == size)
        share = min(1.0, sample_rows / total)
        sample = [r.x for r in alike.where(
            F.pmod(F.xxhash64("node"), F.lit(1 << 20)) <= int(share * (1 << 20))).select("x").collect()]
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        unit = lambda x: x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1,
                                            keepdims=True) / np.abs(x).max(axis=1, keepdims=True)
        rows = np.array(sample).reshape(-1, size)
        cuts = np.linspace(0, size, min(blocks, size) + 1).astype(int)
        depth = max(0, int(np.ceil(np.log2(total / region_rows))))
        tiles = [Regions.fit(unit(rows) @ rotation, slice(a, b), depth) for a, b in zip(cuts, cuts[1:])]
        budget = [(2 - 2 * cosine) * (b - a) / size * (1 + 1e-9) + 1e-12 for a, b in zip(cuts, cuts[1:])]

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = unit(batch.column("x").flatten().to_numpy().reshape(-1, size))
                for k, tile in enumerate(tiles):
                    for at in range(0, len(x), 1024):
                        gaps = tile.distances(x[at:at + 1024] @ rotation)
                        home = gaps.argmin(axis=1)
                        # Of two vectors, the one with the earlier home visits the other.
                        near = (gaps <= budget[k]) & (np.arange(gaps.shape[1]) >= home[:, None])
                        row, box = np.nonzero(near)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(row), k, np.int32)), pa.array(box.astype(np.int32)),
                             pa.array((box != home[row]).astype(np.int32)),
                             *(batch.column(c).take(pa.array(at + row)) for c in ("node", "copies")),
                             pa.array([v.tobytes() for v in x[at + row]], pa.binary())],
                            names=["block", "box", "visits", "node", "copies", "v"])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come box by box, those at home first; only these are kept."""
            where, home = None, None
            for batch in batches:
                key = batch.column("block").to_numpy().astype(np.int64) << 32 | batch.column("box").to_numpy()
                bounds = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
                for lo, hi in zip(bounds, bounds[1:]):
                    part = batch.slice(lo, hi - lo)
                    x = np.frombuffer(b"".join(part.column("v").to_pylist())).reshape(-1, size)
                    node, copies, visits = (part.column(c).to_numpy() for c in ("node", "copies", "visits"))
                    if where != key[lo]:
                        where, home = key[lo], (x[:0], node[:0], copies[:0])
                    old = len(home[0])
                    stay = visits == 0
                    home = tuple(np.concatenate([h, n[stay]]) for h, n in zip(home, (x, node, copies)))
                    yield from links(int(where >> 32), home, old, x, node, copies, stay)

        def links(block, home, old, x, node, copies, stay) -> Iterator[pa.RecordBatch]:
            hx, hnode, hcopies = home
            mine = tiles[block].dims
            hr = hx @ rotation
            place = np.where(stay, old + np.cumsum(stay) - 1, len(hx))
            for at in range(0, len(x), 1024):
                r = x[at:at + 1024] @ rotation
                a, b = r[:, mine].astype(np.float32), hr[:, mine].astype(np.float32)
                gap = (a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None] - 2 * (a @ b.T)
                i, j = np.nonzero(gap <= budget[block] + 1e-5)
                ahead = j < place[at + i]
                i, j = i[ahead], j[ahead]
                good = np.einsum("ij,ij->i", x[at + i], hx[j]) >= cosine
                i, j = i[good], j[good]
                # A pair counts in the first block that finds it.
                parts = np.add.reduceat((r[i] - hr[j]) ** 2, cuts[:-1], axis=1) <= budget
                first = parts.argmax(axis=1) == block
                i, j = i[first], j[first]
                if len(i):
                    names = np.concatenate([node[at:at + 1024], hnode])
                    i2, j2 = i, j + len(r)
                    root = _roots(len(names), i2, j2)
                    count = (np.bincount(i2, hcopies[j], len(names))
                             + np.bincount(j2, copies[at + i], len(names))).astype(np.int64)
                    used = np.flatnonzero(count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[used]), pa.array(count[used]), pa.array(names[root[used]])],
                        names=["node", "links", "root"])

        linked = (alike.select("node", "copies", "x").mapInArrow(
            spread, "block int, box int, visits int, node long, copies long, v binary")
            .repartition("block", "box").sortWithinPartitions("block", "box", "visits")
            .mapInArrow(compare, empty).checkpoint())
        found = linked if size == lengths[0]["size"] else found.union(linked)
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (classes.select("__k1", "__k2", "node", "copies").join(counts, "node", "left")
             .join(groups, "node", "left"))
    return (keyed.join(known, ["__k1", "__k2"], "left")
            .withColumn("n_links", F.coalesce(F.col("copies") - 1, F.lit(0))
                        + F.coalesce("links", F.lit(0)))
            .withColumn("component_id", F.coalesce("component", "node", F.col("vec_id").cast("long")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
            .select(*vectors.columns, "n_links", "component_id", "kept"))
