"""Ranked search and hard negatives."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
from pyspark.sql import functions as F

from couplet.llm.hard_negatives import hilbert_index, mine_hard_negatives
from couplet.llm.lexical_search import search_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ranked(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    """Every document scored for every item."""
    counts = [(i, Counter(re.findall(TERM, ascii_lower(t)))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts]
    n_docs, total = sum(n > 0 for *_, n in counts), sum(n for *_, n in counts)
    out = []
    for item, text in set(items):
        scores = []
        weights = {t: floor(1000 * log((2 * n_docs + 2) / (2 * sum(t in c for _, c, _ in counts) + 1)))
                   for t in set(re.findall(TERM, ascii_lower(text)))}
        for i, c, n in counts:
            mass = 50 + 50 * n * n_docs // total
            score = sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 20 * mass)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, k + 1, i, -s) for k, (s, _, _, i) in enumerate(sorted(scores)[:best])]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(5)
    common = ["the", "of", "Ünder", "ÉTÉ", "x1", "don"]
    words = common * 30 + ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(400)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "'", "  "]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 3, 40, 200]))) for i in range(900)]
    docs += [(None, docs[5][1]), (None, None), (2000, None), (2001, "... !"), (2002, "THE the The"), docs[7],
             (2003, "the " * 5000), (2004, "y" * 300_000 + " of"), (2005, text(20_000))]
    docs += [(3000 + i, docs[7][1]) for i in range(60)]
    items = [(i, text(12)) for i in range(20)] + [(50, None), (51, ""), (52, "zzzz"), (None, "the"), (53, "y" * 300_000)]
    items += [items[0], (items[0][0], "another text of the same id")]
    frame = spark.createDataFrame([(*d, "old", 1) for d in docs], "doc_id long, text string, score string, rank int")
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, doc_id int")
    want = ranked(docs, [i for i in items if i[1]], 50)
    for repeated in (frame.repartition(3), frame.repartition(40)):
        got = search_documents(repeated, asked).collect()
        assert sorted((tuple(r) for r in got), key=str) == want
    assert search_documents(frame.limit(0), asked).collect() == []
    assert search_documents(frame, asked.limit(0)).collect() == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for bits, axes in ((3, 2), (2, 3), (2, 4)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def hard_negatives(rows: list[tuple]) -> list[tuple]:
    """Every vector compared with every anchor."""
    kept = {}
    for i, x, label in rows:
        if None in (i, x, label) or not x or not all(c is not None and np.isfinite(c) for c in x):
            continue
        row = (label, [floor(256 * c) for c in x])
        kept[i] = min(kept.get(i, row), row)
    out = []
    for a, (label, x) in kept.items():
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in kept.items()
                        if i != a and len(x) == len(y))
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            out += [(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_equal_comparing_every_vector(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    rows = [(i, [float(x) for x in np.round(centres[i % 12] + rng.normal(size=6) * 0.4, 1)], int(rng.integers(4)))
            for i in range(1500)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(40)] + [rows[10], rows[10], (20, rows[3][1], 0)]
    rows += [(3000 + i, [1.0, float(i)], i % 2) for i in range(30)] + [(3100, [0.0] * 6, 1), (3110, [-9e8] * 6, 2)]
    rows += [(3200, None, 1), (3210, [1.0] * 6, None), (3220, [None] * 6, 1), (3230, [float("nan")] * 6, 1),
             (3240, [], 1), (None, [1.0] * 6, 1), (3250, [float("inf")] * 6, 1)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, rank int")
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    anchors = F.col("vec_id") % 10 == 0
    want = hard_negatives(rows)
    assert len(want) > 5000
    for options in ({}, {"part_anchors": 60}):
        got = mine_hard_negatives(frame.repartition(5), anchors, **options).select(columns).collect()
        assert sorted(map(tuple, got)) == want
    assert mine_hard_negatives(frame.limit(0), anchors).collect() == []
    assert mine_hard_negatives(frame, F.lit(False)).collect() == []
