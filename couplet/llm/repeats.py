"""Find every run of text that repeats somewhere in a corpus.

A window is ``window`` consecutive items (words or bytes) of one document.
Comparing all windows of a large corpus would shuffle the text many times
over, so windows travel in *cells*.  Each window is represented by the phrase
of ``phrase`` items with the smallest hash inside it; neighbouring windows
mostly share that phrase, and the windows that do form a cell.  Equal windows
choose equal phrases, so nothing is lost when

1. cells whose phrase occurs once are dropped;
2. cells that are equal as a whole are settled together;
3. only where one phrase stands in different cells, one copy of each such
   cell is split: first into cells of longer phrases, where these are given,
   and at last into its windows, which are then compared one by one.

Rows leave a batch only after equal cells in it have been merged, so a
passage copied into very many documents costs one row for each batch.

A document is a row's ``doc_id`` and text: rows equal in both count as one
document, a null id sorts first, and null text is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couplet.llm import text as T

TAG_BITS = T.TAG_BITS
OPEN, SHARED, SETTLED = 0, 1, 2
#: ``note`` is four times the number of windows, plus the state.  All uses of
#: the rows read all columns, so Spark shuffles them once.
_ROWS = "a long not null, b long not null, id long, place long, note int"
_LOW = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class Windows:
    """What to compare: runs of ``size`` words or bytes, and the lengths of the
    phrases that represent them, shortest first."""

    unit: str
    size: int
    phrases: tuple[int, ...]

    def __post_init__(self):
        if not 0 < self.size < 1 << (TAG_BITS - 1):
            raise ValueError(f"windows of {self.size} items are not supported")

    def items(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.unit == "byte":
            return T.byte_items(data), offsets
        start, end, rows = T.words(data, offsets)
        return T.word_hashes(data, start, end), rows


@dataclass
class Cells:
    first: np.ndarray
    last: np.ndarray
    phrase: np.ndarray
    hashes: T.RangeHash


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def cells(items: np.ndarray, offsets: np.ndarray, size: int, phrase: int,
          wanted: np.ndarray | None = None) -> Cells | None:
    """First and last window start of each cell, and its phrase's hash; of the
    ``wanted`` windows only, if given."""
    if len(items) < size:
        return None
    hashes = T.RangeHash(items)
    phrases = hashes.every(phrase)
    order = (phrases & ~_LOW) | np.arange(len(phrases), dtype=np.uint64)
    chosen = _sliding_min(order, size - phrase + 1) & _LOW
    # A window may not cross the end of its document.
    change = np.zeros(len(items) + 1, dtype=np.int32)
    whole = np.diff(offsets) >= size
    np.add.at(change, offsets[:-1][whole], 1)
    np.add.at(change, offsets[1:][whole] - size + 1, -1)
    valid = np.cumsum(change[:len(chosen)]) > 0
    if wanted is not None:
        valid &= wanted[:len(chosen)]
    new = np.ones(len(chosen) + 1, dtype=bool)
    new[1:-1] = (chosen[1:] != chosen[:-1]) | ~valid[:-1] | ~valid[1:]
    first = np.flatnonzero(new[:-1] & valid)
    last = np.flatnonzero(new[1:] & valid)
    return Cells(first, last, phrases[chosen[first].astype(np.int64)], hashes)


def phrase_values(spec: Windows) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Hashes of all phrases that represent a window of the batch."""
    def values(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = T.flat_text(batch.column("text"))
        found = [np.zeros(0, dtype=np.uint64)]
        for lo, hi in T.sections(offsets):
            part = data[offsets[lo]:offsets[hi]]
            got = cells(*spec.items(part, offsets[lo:hi + 1] - offsets[lo]), spec.size, spec.phrases[0])
            if got:
                found.append(got.phrase)
        return np.concatenate(found)
    return values


def _merged_batch(a, b, doc, place, size, keep_first: bool) -> pa.RecordBatch:
    """Merge equal keys of one batch: the first occurrence stands for them,
    and the others leave as settled rows under keys of their own."""
    order = np.lexsort((place, doc, b, a))
    a, b, doc, place, size = (x[order] for x in (a, b, doc, place, size))
    head = np.ones(len(a), dtype=bool)
    head[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    group = np.cumsum(head) - 1
    heads = np.flatnonzero(head)
    other = (doc != doc[heads][group]) | (place != place[heads][group])
    state = np.where(other, SETTLED, OPEN).astype(np.int32)
    if not keep_first:
        shared = np.bincount(group[other], minlength=len(heads)) > 0
        state[heads[shared]] = SHARED
    a = np.where(other, T.mix(doc.view(np.uint64)), a)
    b = np.where(other, T.mix(place.view(np.uint64)), b)
    stay = head | other
    columns = (a.view(np.int64), b.view(np.int64), doc, place,
               (size * 4 + state).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c[stay]) for c in columns],
                                      names=["a", "b", "id", "place", "note"])


def _repeats(rows: DataFrame, keep_first: bool) -> DataFrame:
    """Mark rows whose key occurs at another place (or at an earlier one).
    A key has at most one unsettled row from each batch."""
    key = Window.partitionBy("a", "b")
    state = F.col("note").bitwiseAND(3)
    open_row = state < SETTLED
    at = F.when(open_row, F.struct("id", "place"))
    marked = rows.repartition("a", "b").select(
        "*", F.min(at).over(key).alias("lo"), F.max(at).over(key).alias("hi"),
        F.max(F.when(open_row, state)).over(key).alias("shared"))
    is_first = F.struct("id", "place") == F.col("lo")
    repeated = ~is_first if keep_first else (
        (F.col("lo") != F.col("hi")) | (F.col("shared") == SHARED))
    return marked.select("a", "b", "id", "place", F.shiftright("note", 2).alias("size"),
                         (~open_row | repeated).alias("repeated"),
                         (open_row & is_first).alias("stands"))


def _spans(rows: DataFrame, spec: Windows) -> DataFrame:
    """The items that each row's windows cover, as ``start << TAG_BITS | length``."""
    tag = F.col("place").bitwiseAND((1 << TAG_BITS) - 1)
    return rows.select(F.col("id").alias("__id"), tag.alias("__tag"),
                       (F.col("place") - tag + F.col("size") + spec.size - 1).alias("span"))


def _begin_stop(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    spans = lists.flatten().to_numpy()
    begin = spans >> TAG_BITS
    return begin, begin + (spans & ((1 << TAG_BITS) - 1))


def _by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("__id", "__tag").agg(F.collect_list("span").alias("__spans"))


def with_repeats(docs: DataFrame, spec: Windows, *, keep_first: bool, sketch_rows: int,
                 sketch_bits: int) -> DataFrame:
    """``docs`` with ``__spans``: the items covered by repeated windows, packed as in :func:`_spans`.

    With ``keep_first``, a window counts as repeated only if it also starts
    earlier (smaller id, or earlier in the same document)."""
    from couplet.llm.sketch import repeated_values

    keyed = T.identified(docs)
    maybe = docs.sparkSession.sparkContext.broadcast(repeated_values(
        docs.select("text"), phrase_values(spec), rows=sketch_rows, width_bits=sketch_bits))

    def cell_rows(phrase: int, within_spans: bool) -> Callable:
        """Cells of a phrase length: of the windows in the rows' spans, or of all
        whose phrase may be repeated."""
        def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = T.flat_text(batch.column("text"))
                ids, tags = (batch.column(c).to_numpy() for c in ("__id", "__tag"))
                out = []
                for lo, hi in T.sections(offsets):
                    part = data[offsets[lo]:offsets[hi]]
                    items, rows = spec.items(part, offsets[lo:hi + 1] - offsets[lo])
                    wanted = covered(batch.column("__spans").slice(lo, hi - lo), rows,
                                     spec.size - 1) if within_spans else None
                    got = cells(items, rows, spec.size, phrase, wanted)
                    if not got:
                        continue
                    hit = slice(None) if within_spans else maybe.value(got.phrase)
                    first, last = got.first[hit], got.last[hit]
                    row = np.searchsorted(rows, first, side="right") - 1
                    out.append((got.phrase[hit], got.hashes.between(first, last + spec.size),
                                ids[lo + row], (first - rows[row] << TAG_BITS) | tags[lo + row],
                                last - first + 1))
                if out:
                    yield _merged_batch(*(np.concatenate(c) for c in zip(*out)), keep_first)
        return rows_of

    half = (spec.size + 1) // 2

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.flat_text(batch.column("text"))
            ids, tags = (batch.column(c).to_numpy() for c in ("__id", "__tag"))
            lists = batch.column("__spans")
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            begin, stop = _begin_stop(lists)
            out = []
            for lo, hi in T.sections(offsets):
                part = data[offsets[lo]:offsets[hi]]
                items, rows = spec.items(part, offsets[lo:hi + 1] - offsets[lo])
                hashes = T.RangeHash(items)
                row = np.repeat(np.arange(hi - lo), np.diff(ends[lo:hi + 1]))
                first, last = begin[ends[lo]:ends[hi]], stop[ends[lo]:ends[hi]]
                count = last - first - spec.size + 1
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
                row = np.repeat(row, count)
                at = place + rows[row]
                # Two names of half the length, side by side, name the window.
                out.append((hashes.between(at, at + half),
                            hashes.between(at + spec.size - half, at + spec.size),
                            ids[lo + row], (place << TAG_BITS) | tags[lo + row],
                            np.ones(len(at), dtype=np.int32)))
            if out:
                yield _merged_batch(*(np.concatenate(c) for c in zip(*out)), keep_first)

    def undecided(found: DataFrame) -> DataFrame:
        """Documents with one copy of each cell whose phrase has other cells too."""
        standing = found.where("stands").select("a", "id", "place", "size")
        # One copy stands for each cell (or one from each repeated row), so
        # counting them finds every phrase that has several cells.
        mixed = standing.groupBy("a").count().where("count > 1").select("a")
        split = _by_document(_spans(standing.join(mixed, "a"), spec))
        # All joins read all columns of the documents, so Spark shuffles them once.
        return keyed.join(split, ["__id", "__tag"])

    found = _repeats(keyed.select("__id", "__tag", "text")
                     .mapInArrow(cell_rows(spec.phrases[0], False), _ROWS), keep_first)
    repeated = found.where("repeated")
    for phrase in spec.phrases[1:]:
        found = _repeats(undecided(found).mapInArrow(cell_rows(phrase, True), _ROWS), keep_first)
        repeated = repeated.unionByName(found.where("repeated"))
    windows = _repeats(undecided(found).mapInArrow(single_windows, _ROWS), keep_first)
    spans = _by_document(_spans(repeated.unionByName(windows.where("repeated")), spec))
    return keyed.join(spans, ["__id", "__tag"], "left").drop("__id", "__tag")


def covered(lists: pa.Array, offsets: np.ndarray, short: int = 0) -> np.ndarray:
    """Which items of a batch lie in a span of their row, leaving out the last
    ``short`` items of each span."""
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    begin, stop = _begin_stop(lists)
    base = np.repeat(offsets[:-1], lengths)
    change = np.zeros(offsets[-1] + 1, dtype=np.int32)
    np.add.at(change, begin + base, 1)
    np.add.at(change, stop + base - short, -1)
    return np.cumsum(change[:-1]) > 0
