"""Removal of repeated passages, against direct comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from couplet.llm.suffix_dedup import remove_earlier_strings
from couplet.llm.window_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, kept string, extra int"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, other = prose(40), prose(25)
    rows = [(i, f"{prose(rng.randint(0, 60))}\n{passage}\t {prose(rng.randint(0, 30))}")
            for i in range(12)]
    rows += [(20 + i, prose(30) + " " + other[i:] + " " + prose(9)) for i in range(9)]
    whole = prose(300)
    rows += [(40, whole), (41, whole), (42, whole[:400] + "x" + whole[401:]), (43, "ab " * 200)]
    rows += [(50, ""), (51, None), (52, "  \n "), (None, passage), (53, "short"), (54, "short")]
    rows += [(55, prose(70))] * 2
    return rows


def test_repeated_passages_match_direct_comparison(spark, texts):
    size = 12
    split = {row: re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in texts}
    counts = Counter(tuple(w[i:i + size]) for w in split.values() for i in range(len(w) - size + 1))
    want = {}
    for row, w in split.items():
        gone = {j for i in range(len(w) - size + 1) if counts[tuple(w[i:i + size])] > 1
                for j in range(i, i + size)}
        want[row] = (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))
    docs = spark.createDataFrame([(*r, "old", 7) for r in texts], SCHEMA).repartition(5)
    got = remove_repeated_passages(docs, window=size, sketch_bits=21).collect()
    assert len(got) == len(texts)
    assert all(r.extra == 7 and want[r.doc_id, r.text] == (r.kept, r.n_words, r.n_removed)
               for r in got)
    assert sum(r.n_removed for r in got) > 500


def test_earlier_strings_match_direct_comparison(spark, texts):
    size, seen, want = 30, set(), {}
    for row in sorted(set(texts), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (row[1] or "").encode()
        gone = set()
        for i in range(len(data) - size + 1):
            if data[i:i + size] in seen:
                gone.update(range(i, i + size))
            seen.add(data[i:i + size])
        spans = sum(i - 1 not in gone for i in gone)
        want[row] = (bytes(b for i, b in enumerate(data) if i not in gone), len(data),
                     len(gone), spans)
    docs = spark.createDataFrame([(*r, "old", 7) for r in texts], SCHEMA).repartition(5)
    got = remove_earlier_strings(docs, length=size, sketch_bits=21).collect()
    assert len(got) == len(texts)
    assert all(want[r.doc_id, r.text] == (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
               for r in got)
    assert sum(r.n_removed for r in got) > 2000


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_earlier_strings])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA), sketch_bits=21).collect() == []


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_earlier_strings])
def test_thousands_of_texts_without_id_or_with_one_id(spark, operator):
    """Each text is told apart from all others of its id: only those with the passage lose it."""
    passage = " ".join(f"common{k}" for k in range(14))
    rows = [(None if i % 3 else 7, f"first{i} {passage if i % 2 else i} last{i}", "old", i) for i in range(9000)]
    size = {"window": 12} if operator is remove_repeated_passages else {"length": 60}
    got = operator(spark.createDataFrame(rows, SCHEMA).repartition(6), sketch_bits=21, **size).collect()
    assert len(got) == len(rows)
    cut = {r.extra for r in got if r.n_removed}
    odd = {i for i in range(9000) if i % 2}
    assert cut <= odd and len(odd - cut) == (operator is remove_earlier_strings)
    assert min(r.n_removed for r in got if r.n_removed) >= (14 if "window" in size else len(passage))
