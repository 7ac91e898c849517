"""Remove byte strings that already occurred earlier in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from couplet.llm import text as T
from couplet.llm.repeats import Windows, covered, with_repeats


def remove_earlier_strings(docs: DataFrame, *, length: int = 100, sketch_rows: int = 1,
                           sketch_bits: int = 28, whole_characters: bool = False) -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that also starts
    earlier: in a document of smaller ``doc_id``, or sooner in the same one.

    Prefix doubling on a sparse suffix array: positions are first named by the
    ``0.4 * length`` bytes that follow, and positions with a name of their own
    are dropped.  Those left undecided get names of ``length * 5 / 6`` bytes, and
    Spark at last sorts the pairs of names at offset ``length / 2``, which reach
    the threshold.  Returns the columns of ``docs`` and ``kept``
    (binary, as a cut may fall inside a character; with ``whole_characters`` the
    rest of such a character is removed and counted too), ``n_bytes``, ``n_removed``
    and ``n_spans`` (runs removed), replacing columns of those names.  Needs
    ``doc_id`` and ``text``.  Rows equal in both count as one document and are
    cut alike; null text is empty; an empty table stays empty."""
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    spec = Windows("byte", length, (max(1, length * 2 // 5), max(1, length * 5 // 6)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.flat_text(batch.column("text"))
            gone = covered(batch.column("__spans"), offsets)
            if whole_characters:
                character = np.cumsum((data & 0xC0) != 0x80)
                cut_into = np.zeros(len(data) + 1, dtype=bool)
                cut_into[character[gone]] = True
                gone = cut_into[character]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            filled = offsets[:-1][np.diff(offsets) > 0]
            begins[filled] = gone[filled]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
                              for x in (gone, begins))
            sizes = np.diff(offsets)
            ends = np.concatenate([[0], np.cumsum(sizes - removed)])
            left = data[~gone].tobytes()
            kept = [left[a:b] for a, b in zip(ends, ends[1:])]
            plain = batch.drop_columns(["__spans"])
            yield pa.RecordBatch.from_arrays(
                [*plain.columns, pa.array(kept, pa.binary()), pa.array(sizes),
                 pa.array(removed), pa.array(spans)],
                names=[*plain.schema.names, "kept", "n_bytes", "n_removed", "n_spans"])

    found = with_repeats(docs, spec, keep_first=True, sketch_rows=sketch_rows,
                         sketch_bits=sketch_bits)
    return found.mapInArrow(cut, T.extended(docs, "kept binary, n_bytes long, n_removed long, n_spans long"))
