"""Stages of the corpus pipeline."""

from __future__ import annotations

import random
from collections import defaultdict

from corpus_pipeline import STAGES, distinct_documents, documents_without_earlier_strings, run


def test_one_row_of_each_group_stays(spark, scratch):
    a, b, c = (" ".join(f"{k}{i}" for i in range(30)) for k in "abc")
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in distinct_documents(spark, docs, scratch).collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (3, c), (None, None), (4, "")], key=str)


def test_only_characters_cut_in_two_are_dropped(spark, scratch):
    shared = " ".join(f"word{i}" for i in range(20))
    # Made up for the test: a replacement character that stood in the text, and
    # two letters that share their first byte.
    rows = [(1, f"{shared}é"), (2, f"a\ufffdb{shared}è end")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in documents_without_earlier_strings(spark, docs, scratch).collect()}
    assert got == {1: (rows[0][1], len(rows[0][1])), 2: ("a\ufffdb end", 7)}


def test_all_stages_turn_documents_into_batches(spark, scratch):
    """Made-up prose with copies, and junk that the labels call poor."""
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))
    rows = [(i, prose(rng.randint(60, 120)), "en", rng.choice("xyz")) for i in range(240)]
    rows += [(300 + i, rows[i][1], "en", "x") for i in range(30)]
    rows += [(400 + i, "### $$$ " * rng.randint(40, 60), "en", "y") for i in range(80)]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(r[0], int(r[0] < 400), 0) for r in rows if r[0] % 2], "doc_id long, quality int, toxic int")
    docs.repartition(4).write.parquet(f"{scratch}/full/documents.parquet")
    labels.write.parquet(f"{scratch}/full/labels.parquet")
    texts = {r[0]: r[1] for r in rows}
    got = run(spark, f"{scratch}/full").collect()
    assert len(STAGES) == 5 and {r.doc_id for r in got} <= set(range(240))
    assert len({r.doc_id for r in got}) > 150
    batches = defaultdict(list)
    for r in got:
        assert r.text == texts[r.doc_id] and r.n_tokens == len(r.text.split())
        batches[r.batch].append(r.doc_id)
    assert all(len(set(b)) == len(b) for b in batches.values())
    docs.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    labels.write.parquet(f"{scratch}/empty/labels.parquet")
    assert run(spark, f"{scratch}/empty").collect() == []
