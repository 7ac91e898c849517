"""Mixing, packing, quality rules and the quality classifier."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from couplet.llm.mixing import mix_sources
from couplet.llm.packing import best_lengths, pack_documents
from couplet.llm.quality_classifier import fit_quality, score_quality
from couplet.llm.quality_rules import apply_quality_rules

SCHEMA = "doc_id long, text string, source string, size string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_sources_reach_their_targets(spark):
    rng = random.Random(1)
    names = ["b"] * 1500 + ["a"] * 300 + ["Z"] * 40 + [None] * 300 + ["é"] * 100
    rows = [(i, prose(rng, rng.randint(0, 30)), s, "old") for i, s in enumerate(names)]
    rows += [(9000, None, "a", "old"), (9001, "  ", "empty", "old"), (None, "one two", "b", "old")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.size == len((r.text or "").split()) and r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    want, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while True:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    want |= {s: level * weight[s] for s in free}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 30 for s in order)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id or -1, r.taken) for r in got) == sorted((r.doc_id or -1, r.taken) for r in again)
    assert mix_sources(docs.limit(0)).collect() == []


def test_bucket_lengths_give_the_least_padding():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.unique(rng.integers(1, 60, 9))
        counts = rng.integers(1, 20, len(lengths))
        cost = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
        best = min(cost([*c, lengths[-1]]) for k in range(3) for c in combinations(lengths[:-1], k))
        got = best_lengths(lengths, counts, 3)
        assert len(got) <= 3 and cost(got) == best


def test_packing_keeps_every_token(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.choice([0, 3, 20, 64, 65, 300])), "s", "") for i in range(400)]
    rows += [(7, None, "s", ""), (8, "x " * 130, "s", ""), (8, "x " * 130, "s", "")]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), max_tokens=64, batch_tokens=256,
                         buckets=3, rows_per_group=200).collect()
    assert sum(r.n_tokens for r in got) == sum(len((t or "").split()) for _, t, *_ in rows)
    batches = defaultdict(list)
    for r in got:
        assert r.n_tokens <= r.padded_tokens <= 64 and r.first_token == 64 * r.piece
        batches[r.batch].append(r.padded_tokens)
    assert all(len(set(b)) == 1 and sum(b) <= 256 for b in batches.values())
    part = sum(sum(b) + b[0] <= 256 for b in batches.values())
    assert part <= 3 * (len(got) // 200 + 1)
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_packed_texts_are_whole_and_never_twice_in_a_batch(spark):
    rng = random.Random(9)
    rows = [(i, f" {prose(rng, rng.choice([3, 64, 65, 300]))}\n\n{i}\t", "s", "") for i in range(60)] * 3
    rows += [(None, "no id", "s", "")] * 4 + [(70, None, "s", ""), (71, " ", "s", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = pack_documents(docs, texts=True, max_tokens=64, batch_tokens=640, buckets=3).collect()
    whole, batches = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.text.split()) == r.n_tokens
        whole[r.doc_id, r.piece].append(r.text)
        batches[r.batch].append((r.doc_id, r.piece))
    for i, text, *_ in rows[:60]:
        pieces = [whole[i, k] for k in range(len(text.split()) // 64 + 1) if (i, k) in whole]
        assert all(len(p) == 3 and len(set(p)) == 1 for p in pieces) and "".join(p[0] for p in pieces) == text
    assert whole[None, 0] == ["no id"] * 4
    assert all(len(set(b)) == len(b) for b in batches.values())


def statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose is good; text full of symbols or of one repeated phrase is poor."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        text = "\n".join(prose(rng, rng.randint(20, 40)) for _ in range(3))
        kind = i % 5
        if kind == 0:
            text = re.sub(" ", "### ", text)
        elif kind == 1 and i % 2:
            text = (text[:20] + " again\n") * 40
        rows.append((i, text, "s", ""))
        labels.append((i, int(not (kind == 0 or (kind == 1 and i % 2)))))
    rows += [(2000, None, "s", ""), (2001, "", "s", ""), (2002, "a b c a b c\na b c", None, ""), (None, "x", "", "")]
    return (spark.createDataFrame(rows, SCHEMA).repartition(4),
            spark.createDataFrame([*labels, (2000, None)], "doc_id long, quality int"))


def test_rules_follow_statistics_and_labels(spark, labelled):
    docs, labels = labelled
    text = {r.doc_id: r.text for r in docs.collect()}
    good = {r.doc_id: r.quality for r in labels.collect()}
    got = apply_quality_rules(docs, labels).collect()
    assert len(got) == len(text)
    for r in got:
        want = statistics(text[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    judged = [r.kept == bool(good[r.doc_id]) for r in got if good.get(r.doc_id) is not None]
    assert np.mean(judged) > 0.97
    plain = apply_quality_rules(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in plain)
    assert apply_quality_rules(docs.limit(0), labels).collect() == []


def test_classifier_on_held_out_documents(spark, labelled):
    docs, labels = labelled
    model = fit_quality(docs, labels.where("doc_id % 3 <> 1"))
    good = {r.doc_id: r.quality for r in labels.collect()}
    got = score_quality(docs, model).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id % 3 == 1 and good.get(r.doc_id) is not None]
    assert np.mean([(r.score >= 0.5) == bool(good[r.doc_id]) for r in held]) > 0.97
    blind = fit_quality(docs, labels.where("quality = 1"))
    assert {r.score for r in score_quality(docs, blind).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).collect() == []
