"""Ranked search for words over bit-sliced signatures.

An index holds documents in small blocks.  Each block has a Bloom signature for
every document, stored slice by slice: one bitmap over the block's documents for
each bit of the signature.  A term's bitmaps, combined with "and", mark every
document that holds it and a few that don't.  Sums of term weights over these
bitmaps are therefore upper bounds of the scores.  Documents whose bound can't
reach the best ones found so far are left out; all others are scored exactly on
their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from couplet.llm.terms import Terms
from couplet.llm.text import mix
from couplet.session import checkpoint_dir

#: A term is entered in a signature once for each of these counts that it reaches.
LEVELS = (1, 2, 3, 5)
HASHES = 4
BITS_PER_ENTRY = 10
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 1 << 21

INDEX = ("ids array<bigint>, texts array<string>, sizes array<bigint>, peaks array<bigint>, "
         "width bigint, slices binary")


def _slices(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The ``HASHES`` slices of each term at a level."""
    h = mix(terms + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = mix(h) | np.uint64(1)
    at = [((h + np.uint64(k) * step) >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)
          for k in range(HASHES)]
    return np.array(at, dtype=np.int64)


def _indexed(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row of the index."""
    terms = Terms(texts)
    text, hashes, counts = terms.counted()
    peaks = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(peaks, text, counts)
    entries = sum(np.bincount(text[counts >= level], minlength=len(texts)) for level in LEVELS)
    width = int(max(64, BITS_PER_ENTRY * entries.max()))
    bits = np.zeros((width, len(texts)), dtype=bool)
    for level in LEVELS:
        held = counts >= level
        for at in _slices(hashes[held], level, width):
            bits[at, text[held]] = True
    listed = lambda values: pa.array([values], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array([ids.to_pylist()], pa.list_(pa.int64())),
         pa.array([texts.to_pylist()], pa.list_(pa.string())), listed(terms.sizes), listed(peaks),
         pa.array([width], pa.int64()), pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())],
        names=["ids", "texts", "sizes", "peaks", "width", "slices"])


def build_index(docs: DataFrame, path: str) -> None:
    """Write an index of ``docs`` (``doc_id``, ``text``) to ``path``.

    Documents of about one length share a block, so that its signatures suit
    them all.  A very long text has a block of its own."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").fill_null("")
            lengths = np.array(pa.compute.binary_length(texts), dtype=np.int64)
            order = np.argsort(lengths, kind="stable")
            ends = np.cumsum(lengths[order])
            at = 0
            while at < len(order):
                before = ends[at] - lengths[order[at]]
                stop = int(np.searchsorted(ends, before + BLOCK_BYTES, side="right"))
                stop = min(max(stop, at + 1), at + BLOCK_DOCUMENTS)
                rows = pa.array(order[at:stop])
                yield _indexed(ids.take(rows), texts.take(rows))
                at = stop

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, INDEX).write.parquet(path)


class _Items:
    """The terms of the items searched for, and the weight of each term."""

    def __init__(self, texts: list[str]):
        text, hashes, _ = Terms(pa.array(texts, pa.string())).counted()
        self.vocabulary, self.term = np.unique(hashes, return_inverse=True)
        self.item, self.first = np.unique(text, return_index=True)
        self.weight = np.zeros(len(self.vocabulary), dtype=np.int64)

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms of an item, and their places in the vocabulary."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        held = np.flatnonzero(self.vocabulary[at] == hashes)
        return held, at[held]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sums over the terms of each item; ``values`` has a row for each term."""
        return np.add.reduceat(values[self.term], self.first, axis=0)


def _document_counts(index: DataFrame, items: _Items) -> np.ndarray:
    """How many documents hold each term of the items."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.vocabulary), dtype=np.int64)
        for batch in batches:
            for texts in batch.column("texts"):
                _, at = items.known(Terms(texts.values).counted()[1])
                total += np.bincount(at, minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "held"])

    found = np.zeros(len(items.vocabulary), dtype=np.int64)
    counts = index.select("texts").mapInArrow(count, "term bigint, held bigint")
    for row in counts.groupBy("term").agg(F.sum("held").alias("held")).collect():
        found[row.term] = row.held
    return found


def _bounds(items: _Items, slices: np.ndarray, peaks: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """An upper bound of the score of each item (row) for each document.

    ``peaks`` has the largest count of any term in a document."""
    total, before, held = 0.0, 0.0, np.uint8(255)
    for level, following in zip(LEVELS, (*LEVELS[1:], None)):
        held = held & np.bitwise_and.reduce(slices[_slices(items.vocabulary, level, len(slices))], axis=0)
        weight = items.totals(np.unpackbits(held, axis=1, count=len(peaks)) * items.weight[:, None])
        most = np.minimum(peaks, following - 1) if following else peaks
        share = 1e9 * most / (1000 * most + 20 * mass)
        total = total + weight * (share - before)
        before = share
    return total * (1 + 1e-9) + 1


def _scores(items: _Items, texts: pa.Array, mass: np.ndarray) -> np.ndarray:
    """The exact score of each item (row) for each document."""
    text, hashes, counts = Terms(texts).counted()
    held, term = items.known(hashes)
    text, counts = text[held], counts[held]
    parts = np.zeros((len(items.vocabulary), len(texts)), dtype=np.int64)
    parts[term, text] = items.weight[term] * (1_000_000_000 * counts // (1000 * counts + 20 * mass[text]))
    return items.totals(parts)


def _best(index: DataFrame, items: _Items, documents: int, terms: int, best: int) -> DataFrame:
    """The ``best`` documents of each item within each partition."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in items.item]
        least = np.ones(len(items.item), dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, texts, sizes, peaks, width, slices = (c[row] for c in batch.columns)
                sizes, peaks = np.array(sizes.values), np.array(peaks.values)
                mass = 50 + 50 * sizes * documents // terms
                slices = np.frombuffer(slices.as_buffer(), dtype=np.uint8).reshape(width.as_py(), -1)
                bounds = _bounds(items, slices, peaks, mass)
                left = np.flatnonzero((bounds >= least[:, None]).any(axis=0) & (sizes > 0))
                if not len(left):
                    continue
                score = _scores(items, texts.values.take(pa.array(left)), mass[left])
                ids = ids.values.take(pa.array(left))
                names, no_name = np.array(ids.fill_null(0)), np.array(ids.is_null())
                reached = score >= least[:, None]
                for k in np.flatnonzero(reached.any(axis=1)):
                    new = (score[k][reached[k]], names[reached[k]], no_name[reached[k]])
                    both = [np.concatenate(pair) for pair in zip(found[k], new)]
                    order = np.lexsort((both[1], both[2], -both[0]))[:best]
                    found[k] = tuple(values[order] for values in both)
                    if len(order) == best:
                        least[k] = found[k][0][-1]
        score, names, no_name = (np.concatenate(column) for column in zip(*found))
        item = np.repeat(items.item, [len(f[0]) for f in found])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(names, mask=no_name), pa.array(score)],
                                         names=["item", "doc_id", "score"])
    return index.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def search_index(spark: SparkSession, path: str, items: DataFrame, *, best: int = 50,
                 part_bytes: int = 100_000) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents of
    the index at ``path`` for each row of ``items`` (``item_id``, ``text``).

    Each of an item's terms counts once.  A term held by ``df`` of ``N``
    documents weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``; that is multiplied
    by a share of 10^6 that grows with its count in the document and falls with
    the document's length.  Only scores above 0 are returned; equal scores come
    in order of ``doc_id``, null last.

    Repeated rows of ``items`` count once.  Items that share an id but not a text
    are ranked on their own.  Null and empty texts find nothing and aren't found.
    Tasks hold the terms of about ``part_bytes`` of item text at a time; more items
    take more passes over the index."""
    checkpoint_dir(spark)
    index = spark.read.schema(INDEX).parquet(path)
    size = index.select(F.explode("sizes").alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    documents, terms = size[0], size[1] or 0
    items = items.select("item_id", "text").where("text is not null").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    of_part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    empty = spark.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    ranks = []
    for part in range(parts):
        rows = items.where(of_part == part).collect()
        wanted = _Items([row.text for row in rows])
        found = empty
        if len(wanted.vocabulary) and terms:
            held = _document_counts(index, wanted)
            wanted.weight[:] = [floor(1000 * log((2 * documents + 2) / (2 * int(df) + 1))) for df in held]
            found = _best(index, wanted, documents, terms, best)
        place = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(rows)], StructType([
            StructField("item", LongType()), items.schema["item_id"]]))
        ranks.append(found.join(names, "item").select("item_id", "rank", "doc_id", "score").checkpoint())
    return reduce(DataFrame.unionAll, ranks)


def search_documents(docs: DataFrame, items: DataFrame, *, best: int = 50) -> DataFrame:
    """:func:`search_index` over a new index of ``docs`` (``doc_id``, ``text``) in the
    shared folder.  Each repeated row of ``docs`` is a document."""
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/signatures-{uuid4().hex}"
    build_index(docs, path)
    return search_index(spark, path, items, best=best)
