"""Near-duplicates, licence notices and token files, against plain versions."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
import pytest

from couplet.llm.license_scan import NOTICES, PHRASES, scan_licenses
from couplet.llm.near_dedup import near_duplicates
from couplet.llm.token_files import document_tokens
from couplet.llm.vector_dedup import near_vectors


def components(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("block_rows", [512, 3])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr("couplet.llm.near_dedup.BLOCK_ROWS", block_rows)
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefÉ") for _ in range(5)) for _ in range(900)]
    texts = []
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 200))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 2, 6])):
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 3])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join(words).upper().replace("É", "É"))
    template = [rng.choice(vocabulary) for _ in range(150)]
    for _ in range(60):  # many similar texts, of which only some are near-duplicates
        words = list(template)
        for _ in range(rng.randint(1, 9)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += ["", None, " \t", "one", "ONE", "one two", "one two", "Two one"]
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(list(sets), links)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string").repartition(3)
    got = near_duplicates(docs, shingle=3, similarity=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(links) > 50 and len(got) == len(texts)
    odd = spark.createDataFrame([(None, "a b c d"), (None, "e f g h"), (3, "a b c d"), (3, "a b c d")],
                                "doc_id long, text string")
    assert sorted(r.kept for r in near_duplicates(odd).collect()) == [False, False, True, True]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_near_duplicates_with_misleading_sketches(spark):
    """Pairs that share 40 of 50 shingles, but few registers for that."""
    texts = []
    for seed in (3779, 8490, 14949, 24866):
        rng = random.Random(seed)
        words = [f"{rng.randrange(1 << 32):x}" for _ in range(54)]
        texts += [" ".join(words[:49]), " ".join(words[:44] + words[49:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 16))
    near = np.repeat(base[:30], 8, axis=0) + rng.normal(size=(240, 16)) * rng.uniform(0.05, 0.5, (240, 1))
    x = np.vstack([base, near, base[:20], base[:5] * 3]).astype(np.float32)
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    want = components(list(range(len(x))), [(int(a), int(b)) for a, b in np.argwhere(close)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v, 2) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept int").repartition(4)
    got = {r.vec_id: r for r in near_vectors(table, region_rows=60).collect()}
    assert len(got) == len(rows)
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (close[i].sum(), want[i], want[i] == i)
    assert all((got[1000 + i].n_links, got[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))
    assert near_vectors(table.limit(0)).collect() == []


def test_license_scan_finds_phrases_and_notices(spark):
    texts = {
        1: "Some text.\nReleased under the MIT-license, MIT License",
        2: "x\nLicensed under cc by_nc 4.0!\nmore",
        3: "mit\nlicense general public LICENSE",
        4: "plain words only", 5: "", 6: None,
        7: "a summit license is no such phrase, nor is mitélicense",
        8: "Redistribution and use in source and binary forms, with and without modification, are permitted "
           "provided that the following conditions are met",
    }
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts.items()], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    places = {i: [(p["at"], p["label"]) for p in r.places] for i, r in got.items()}
    assert places == {1: [(5, "mit"), (7, "mit")], 2: [], 3: [(0, "mit"), (2, "gpl")], 4: [], 5: [], 6: [], 7: [], 8: []}
    assert {i: r.labels for i, r in got.items()} == {
        1: ["mit"], 2: ["creative-commons"], 3: ["gpl", "mit"], 4: [], 5: [], 6: [], 7: [], 8: ["bsd"]}
    assert got[2].score == 1 and 0.9 <= got[8].score < 1 and got[4].score == 0
    assert got[1].n_words == 9 and got[6].n_words == 0
    words = lambda t: set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower()))
    rng = random.Random(8)
    notices = {k: [" ".join(w for w in n.split() if rng.random() < 0.95) for n in v] for k, v in NOTICES.items()}
    lines = spark.createDataFrame([(i, n) for i, n in enumerate(sum(notices.values(), []))], "doc_id long, text string")
    for r, text in zip(sorted(scan_licenses(lines).collect()), sum(notices.values(), [])):
        phrases = {k for phrase, k in PHRASES.items() if phrase in text.lower()}
        assert r.labels == sorted(phrases | {k for k, v in NOTICES.items() if any(
            len(words(n) & words(text)) >= 0.9 * len(words(n)) for n in v)})


def test_near_vectors_of_mixed_lengths(spark):
    rows = [(0, [1.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]),
            (5, [0.0, 0.0, 1.0]), (6, [2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(vectors).collect()}
    assert got == {0: (1, 0), 1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (1, 0)}


@pytest.mark.parametrize("prefix", ["", "# ", " * ", "dnl "])
def test_license_scan_finds_wrapped_notices(spark, prefix):
    filler = "\n".join(f"line {i} of other words" for i in range(40))
    notices = [(k, n) for k in ("bsd", "mit", "gpl") for n in NOTICES[k]]
    texts = [f"{filler}\n{textwrap.indent(textwrap.fill(n, 60), prefix)}\n{filler}" for _, n in notices]
    scattered = f"\n{filler}\n".join(NOTICES["bsd"][0].split())
    docs = spark.createDataFrame(list(enumerate([*texts, scattered])), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).collect()}
    assert got == {i: ([k], 1.0) for i, (k, _) in enumerate(notices)} | {len(notices): ([], 0.0)}


def test_license_scan_knows_common_licenses(spark):
    texts = {
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["mpl"],
        "The contents of this file are subject to the Netscape Public License": [],
        "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is "
        "hereby granted, provided that the above\ncopyright notice and this permission notice appear in all "
        "copies.": ["isc"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "To the extent possible under law, Ada has waived all copyright and related or neighboring rights to "
        "Poems.": ["cc0"],
        "This work is licensed under CC BY-ND 4.0": ["creative-commons"],
        "Licensed under CC BY-NC-SA 3.0": ["creative-commons"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 Generic License.":
            ["creative-commons"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == dict(enumerate(texts.values()))


@pytest.mark.parametrize("block", [3, 1000])
def test_token_counts_of_files(spark, scratch, block):
    rng = np.random.default_rng(7)
    want = []
    for k in range(4):
        parts = [rng.integers(1, 60000, n) for n in [*rng.integers(0, 12, 20), 50]]
        ids = np.concatenate([np.append(p, 0) for p in parts])[:None if k else -1]
        ids.astype("<u2").tofile(f"{scratch}/{k}.bin")
        starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
        want += [(f"{k}.bin", int(s), len(p)) for s, p in zip(starts, parts)]
    open(f"{scratch}/empty.bin", "wb").close()
    got = document_tokens(spark, scratch, separator=0, block_tokens=block).collect()
    assert sorted((r.file.rsplit("/", 1)[1], r.start, r.n_tokens) for r in got) == sorted(want)
