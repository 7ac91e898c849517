"""Remove passages of words that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from couplet.llm import text as T
from couplet.llm.repeats import Windows, covered, with_repeats


def remove_repeated_passages(docs: DataFrame, *, window: int = 35, phrase: int | None = None,
                             sketch_rows: int = 2, sketch_bits: int = 27) -> DataFrame:
    """Drop every word covered by a run of ``window`` words that also starts
    anywhere else, in the same document or another.

    A first pass merges count-min sketches of all partitions, which
    overestimate how often each window occurs; a second pass groups exactly
    the windows estimated to repeat, so none is lost.  Returns the columns of
    ``docs`` and ``kept`` (the remaining words joined by one space),
    ``n_words`` and ``n_removed``, replacing columns of those names.  Needs
    ``doc_id`` and ``text``.  Rows equal in both count as one document; null
    text has no words and gives empty ``kept``; an empty table stays empty."""
    docs = docs.drop("kept", "n_words", "n_removed")
    spec = Windows("word", window, (phrase or max(1, window // 2 - 1),))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.flat_text(batch.column("text"))
            start, end, rows = T.words(data, offsets)
            gone = covered(batch.column("__spans"), rows)
            # A kept word takes the separator after it along, as a space.
            change = np.zeros(len(data) + 2, dtype=np.int8)
            np.add.at(change, start[~gone], 1)
            np.add.at(change, end[~gone], -1)
            keep = np.cumsum(change[:len(data)], dtype=np.int8) > 0
            row_end = np.repeat(offsets[1:], np.diff(rows))
            spaces = end[~gone & (end < row_end)]
            keep[spaces] = True
            out = data.copy()
            out[spaces] = 0x20
            sums = np.concatenate([[0], np.cumsum(keep)])[offsets]
            left = out[keep].tobytes()
            kept = [left[a:b].removesuffix(b" ").decode() for a, b in zip(sums, sums[1:])]
            removed = np.concatenate([[0], np.cumsum(gone)])[rows]
            plain = batch.drop_columns(["__spans"])
            yield pa.RecordBatch.from_arrays(
                [*plain.columns, pa.array(kept, pa.string()), pa.array(np.diff(rows)),
                 pa.array(np.diff(removed))],
                names=[*plain.schema.names, "kept", "n_words", "n_removed"])

    found = with_repeats(docs, spec, keep_first=False, sketch_rows=sketch_rows,
                         sketch_bits=sketch_bits)
    return found.mapInArrow(cut, T.extended(docs, "kept string, n_words long, n_removed long"))
