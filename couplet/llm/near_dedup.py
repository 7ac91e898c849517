"""Find near-duplicate documents by the word shingles they share."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.llm import text as T
from couplet.llm.components import connected_components
from couplet.session import checkpoint_dir

#: Registers hold minima on an exponential scale with this base.
BASE = 1.001
_TOP = 65535

#: Documents and shingles of a group that are compared in one task.
BLOCK_ROWS, BLOCK_ITEMS = 512, 1 << 21


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of rows: the first row, sorted distinct shingle hashes row by
    row, and their offsets.  A text of fewer words has one shingle."""
    data, offsets = T.flat_text(column)
    for lo, hi in T.sections(offsets):
        part, ends = T.lower_ascii(data[offsets[lo]:offsets[hi]]), offsets[lo:hi + 1] - offsets[lo]
        start, end, rows = T.words(part, ends)
        hashes = T.RangeHash(T.word_hashes(part, start, end))
        first = np.arange(len(start))
        row = np.repeat(np.arange(hi - lo), np.diff(rows))
        stop = rows[1:][row]
        fits = (first + words <= stop) | (first == rows[:-1][row])
        first, row = first[fits], row[fits]
        found = hashes.between(first, np.minimum(first + words, stop[fits]))
        order = np.lexsort((found, row))
        found, row = found[order], row[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
        found, row = found[new], row[new]
        yield lo, found, np.searchsorted(row, np.arange(hi - lo + 1))


def registers(found: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """A SetSketch of every non-empty set: for each register the least of the
    elements' exponential values, truncated to a power of :data:`BASE`."""
    factors = np.random.default_rng(9).integers(0, 1 << 31, count, dtype=np.uint32) * 2 + 1
    starts = offsets[:-1][np.diff(offsets) > 0]
    values = (found >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(starts), count), dtype=np.uint32)
    for k, factor in enumerate(factors.astype(np.uint32)):
        least[:, k] = np.minimum.reduceat(values * factor, starts)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(4000 - np.log(exponential) / log(BASE)), 0, _TOP).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, na: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which two sketches are likeliest, given the
    sizes of their sets."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - above - below
    u = (na / (na + nb))[:, None]
    limit = np.minimum(u, 1 - u) / np.maximum(u, 1 - u)
    j = np.linspace(0, 0.999, 101)[None] * limit
    chance = lambda x: np.clip(-np.log1p(-x * (BASE - 1) / BASE) / log(BASE), 1e-9, 1)
    up, down = chance(u - (1 - u) * j), chance(1 - u - u * j)
    fit = above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-9, 1))
    return np.take_along_axis(j, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def common_items(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many elements each two of the sets share, in slices of ``width`` elements."""
    item, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(item)
    item, row = item[order], row[order]
    again = np.concatenate([[False], item[1:] == item[:-1]])
    several = again.copy()
    several[:-1] |= again[1:]
    row, column = row[several], np.cumsum(~again[several]) - 1
    same = np.zeros((len(sets), len(sets)))
    for lo in range(0, column[-1] + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [lo, lo + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[row[a:b], column[a:b] - lo] = 1
        same += has @ has.T
    return same


def least_reachable(link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it can reach."""
    now = np.arange(len(link))
    while True:
        least = np.minimum(now, np.where(link, now, len(link)).min(axis=1))
        least = least[least]
        if (least == now).all():
            return now
        now = least


def near_duplicates(docs: DataFrame, *, shingle: int = 5, similarity: float = 0.8, bands: int = 24,
                    band_size: int = 4, slack: float = 0.25) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle``-word shingles (A-Z in
    lower case) have a Jaccard similarity of at least ``similarity``.
    ``component_id`` is the smallest ``doc_id`` reachable by links, and ``kept``
    marks the document that has it.

    Documents with equal sets are merged first.  Bands of SetSketch registers
    put similar sets into common buckets.  Each member is compared with the
    centre of its bucket: the similarity is first estimated from the registers,
    and pairs within ``slack`` of the threshold or above it are confirmed on the
    full sets.  Where the members around a centre still form several components,
    they are compared with each other on the full sets, two blocks of members in
    a task, which returns only what connects them.
    A pair at the threshold shares no bucket with a chance of
    ``(1 - similarity ** band_size) ** bands``, about 3 in a million.  The
    estimate drops it with a chance of about 1 in 100 million, so banding makes
    up nearly all of the combined chance.

    Needs ``doc_id`` and ``text``; replaces columns of the names it adds.
    Documents without words are linked with nothing.  A row without id counts
    as a document with a negative id made from its text; rows that share an id
    count as linked, and repeated rows share their result.  An empty table
    stays empty."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_shingles", "component_id", "kept")
    own_id = F.coalesce(F.col("doc_id").cast("long"),
                        -F.shiftrightunsigned(F.xxhash64("text"), 2) - 1)
    keyed = docs.select(own_id.alias("__id"), F.xxhash64("text").alias("__tag"), "*")
    count = bands * band_size

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            size, keys = np.zeros(n, dtype=np.int64), np.zeros((2, n), dtype=np.uint64)
            sketches: list[bytes | None] = [None] * n
            for lo, found, offsets in shingle_sets(batch.column("text"), shingle):
                sizes = np.diff(offsets)
                size[lo:lo + len(sizes)] = sizes
                some = np.flatnonzero(sizes)
                if len(some):
                    for k, seed in enumerate((3, 0x5851F42D4C957F2D)):
                        keys[k, lo + some] = np.add.reduceat(
                            T.mix(found * np.uint64(seed)), offsets[some])
                    for row, got in zip(some, registers(found, offsets, count)):
                        sketches[lo + row] = got.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("__id"), batch.column("__tag"), pa.array(size),
                 *(pa.array(k.view(np.int64)) for k in keys), pa.array(sketches, pa.binary())],
                names=["__id", "__tag", "n", "k1", "k2", "sketch"])

    sets = keyed.select("__id", "__tag", "text").mapInArrow(
        sketch, "__id long, __tag long, n long, k1 long, k2 long, sketch binary").checkpoint()
    classes = sets.where("n > 0").groupBy("k1", "k2", "n").agg(
        F.min(F.struct("__id", "__tag")).alias("of"), F.first("sketch").alias("sketch")).select(
        "k1", "k2", "n", F.col("of.__id").alias("node"), F.col("of.__tag").alias("tag"),
        "sketch").checkpoint()

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype=np.uint64)
                part = T.mix(part.reshape(batch.num_rows, bands, -1))
                key = part[:, :, 0]
                for k in range(1, part.shape[2]):
                    key = T.mix(key * np.uint64(31) + part[:, :, k])
                key = T.mix(key + np.arange(bands, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.ravel().view(np.int64)),
                     pa.array(np.repeat(batch.column("node").to_numpy(), bands))], names=["bucket", "node"])

    placed = classes.select("node", "sketch").mapInArrow(buckets, "bucket long, node long")
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    crowded = placed.join(sizes, "bucket").checkpoint()
    # The member that shares most buckets is the likeliest centre of its group.
    company = crowded.groupBy("node").agg(F.sum("size").alias("company"))
    centres = crowded.join(company, "node").groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("centre"))
    shared = crowded.join(centres, "bucket").select("node", "centre").distinct().checkpoint()

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, found, offsets in shingle_sets(batch.column("text"), shingle):
                rows = batch.slice(lo, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), pa.array(
                        [found[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())],
                    names=["node", "items"])

    wanted = classes.join(shared.select("node").distinct(), "node").select(
        "node", F.col("node").alias("__id"), F.col("tag").alias("__tag"))
    items = keyed.select("__id", "__tag", "text").join(wanted, ["__id", "__tag"]).select(
        "node", "text").mapInArrow(full_sets, "node long, items binary").checkpoint()

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16)
                        .reshape(-1, count) for c in ("sa", "sb"))
                near = estimated_similarity(a, b, *(batch.column(c).to_numpy() for c in ("na", "nb")))
                yield batch.select(["a", "b"]).filter(pa.array(near >= similarity - slack))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, dtype=bool)
            for k, (x, y) in enumerate(zip(batch.column("xa"), batch.column("xb"))):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                same = len(np.intersect1d(x, y, assume_unique=True))
                linked[k] = same >= similarity * (len(x) + len(y) - same) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    side = lambda x: classes.select(F.col("node").alias(x), F.col("sketch").alias(f"s{x}"),
                                    F.col("n").alias(f"n{x}"))
    full = lambda x: items.select(F.col("node").alias(x), F.col("items").alias(f"x{x}"))
    around = shared.where("node <> centre")
    near = (around.toDF("a", "b").join(side("a"), "a").join(side("b"), "b")
            .mapInArrow(likely, "a long, b long"))
    first = (near.join(full("a"), "a").join(full("b"), "b").select("a", "b", "xa", "xb")
             .mapInArrow(confirmed, "a long, b long").checkpoint())

    member = (around.join(connected_components(first), "node", "left")
              .join(classes.select("node", "n"), "node")
              .select("centre", "node", "n", F.coalesce("component", "node").alias("component")))
    split = member.groupBy("centre").agg(
        F.min("component").alias("x"), F.max("component").alias("y"),
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_ITEMS)).cast("int").alias("blocks"),
    ).where("x < y").select("centre", "blocks")
    block, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (member.join(split, "centre").join(items, "node")
              .select("centre", "node", "component", "items", "blocks", block.alias("block"),
                      other.alias("other"))
              .where("block <> other or blocks = 1")
              .select("centre", F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j"), "node", "component", "items"))

    def connections(group: pa.Table) -> pa.Table:
        node, component = (group.column(c).to_numpy() for c in ("node", "component"))
        to = np.arange(len(node))
        if (component != component[0]).any():
            sets = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in group.column("items")]
            size, same = np.array([len(x) for x in sets]), common_items(sets)
            link = same >= similarity * (size[:, None] + size - same) - 1e-9
            to = least_reachable(link | (component[:, None] == component))
        new = component != component[to]
        return pa.table({"a": component[new], "b": component[to][new]})

    rest = blocks.groupBy("centre", "i", "j").applyInArrow(connections, "a long, b long")
    found = connected_components(first.union(rest))

    decided = (sets.select("__id", "__tag", "n", "k1", "k2")
               .join(classes.select("k1", "k2", "n", "node"), ["k1", "k2", "n"], "left")
               .join(found, "node", "left")
               .select("__id", "__tag", F.col("n").alias("n_shingles"),
                       F.coalesce("component", "node", "__id").alias("component_id")).distinct())
    return (keyed.join(decided, ["__id", "__tag"])
            .withColumn("kept", F.col("__id") == F.col("component_id")).drop("__id", "__tag"))
