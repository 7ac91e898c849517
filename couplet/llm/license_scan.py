"""Find licence notices in documents."""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the scan: letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Label of each phrase that marks a licence wherever it stands.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Usual notices of each licence.  Versions and variants that share a label are
#: left out, so that one notice finds them all.  Where one word tells a licence
#: from another, the notice is short enough to need every word.
NOTICES = {
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Licensed under the BSD License",
        "governed by a BSD-style license",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ],
    "mpl": ["subject to the Mozilla Public License"],
    "epl": ["available under the terms of the Eclipse Public License"],
    "cddl": ["subject to the terms of the Common Development and Distribution License"],
    "boost": ["Distributed under the Boost Software License"],
    "zlib": [
        "The origin of this software must not be misrepresented; you must not claim that you wrote "
        "the original software",
    ],
    "unlicense": ["free and unencumbered software released into the public domain"],
    "cc0": [
        "has waived all copyright and related or neighboring rights",
        "CC0 1.0 Universal",
    ],
    "creative-commons": [
        "Licensed under CC BY",
        "Licensed under Creative Commons Attribution",
        "To view a copy of this license, visit https://creativecommons.org/licenses/by",
    ],
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _phrase_at(words: Column, i: Column, phrase: str) -> Column:
    found = F.lit(True)
    for k, word in enumerate(phrase.split()):
        found = found & F.coalesce(F.get(words, i + k) == word, F.lit(False))
    return found


def _phrase_places(words: Column) -> Column:
    """Start and label of every place where a phrase stands."""
    def label(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            found = F.when(_phrase_at(words, i, phrase), name).otherwise(found)
        return found
    starts = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: label(i).isNotNull())
    return F.transform(starts, lambda i: F.struct(i.cast("long").alias("at"), label(i).alias("label")))


def _listed(notices: dict[str, list[str]]) -> list[tuple[str, list[str]]]:
    """Label and words of every notice."""
    return [(label, re.findall(WORD, text.lower())) for label, texts in notices.items() for text in texts]


def word_counts(docs: DataFrame, notices: dict[str, list[str]]) -> dict[str, int]:
    """How often each word of a notice stands in the corpus."""
    known = F.array(*map(F.lit, sorted({w for _, words in _listed(notices) for w in words})))
    found = docs.select(F.explode(F.filter(_words(F.col("text")), lambda w: F.array_contains(known, w))).alias("word"))
    return {row.word: row["count"] for row in found.groupBy("word").count().collect()}


def _matching_notices(words: Column, notices: dict[str, list[str]], threshold: float,
                      counts: dict[str, int]) -> Column:
    """Label and containment of every notice found in ``words``: the largest
    share of the notice's distinct words that a block has, if at least
    ``threshold``.

    A block is a run of three times the notice's words.  Blocks start one notice
    apart, so all that stands within twice its words is in one of them.  Blocks and
    notices are joined as sets of words, all in one order, the rarest of the corpus
    first (``counts``):

    * prefix: a block that has enough of a notice's words has one of its rarest, so
      only blocks around those words are looked at;
    * length: the block has at least as many words as are needed;
    * position: what follows the first shared word in both sets is enough."""
    rarest_first = lambda own: sorted(set(own), key=lambda w: (counts.get(w, 0), w))
    text = lambda own: F.array(*map(F.lit, own))
    listed = []
    for label, own in _listed(notices):
        distinct = rarest_first(own)
        need = ceil(len(distinct) * threshold - 1e-9)
        listed.append(F.struct(F.lit(label).alias("label"), text(distinct).alias("words"),
                               text(distinct[:len(distinct) - need + 1]).alias("prefix"),
                               F.lit(len(own)).alias("length"), F.lit(need).alias("need")))
    if not listed:
        return F.array().cast("array<struct<label:string,contained:double>>")
    vocabulary = text(rarest_first(w for _, own in _listed(notices) for w in own))

    def shared(notice: Column, block: Column) -> Column:
        """How many of the notice's words ``block`` has, or 0 where they can't be enough."""
        known = F.array_intersect(vocabulary, block)
        first = F.get(F.array_intersect(notice["prefix"], known), 0)
        after = F.least(F.size(notice["words"]) - F.array_position(notice["words"], first),
                        F.size(known) - F.array_position(known, first))
        return F.when((F.size(block) >= notice["need"]) & (after + 1 >= notice["need"]),
                      F.size(F.array_intersect(known, notice["words"]))).otherwise(0)

    def contained(notice: Column) -> Column:
        at = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                      lambda i: F.array_contains(notice["prefix"], F.get(words, i)))
        block = lambda i: F.floor(i / notice["length"]).cast("int")
        blocks = F.array_distinct(F.flatten(F.transform(
            at, lambda i: F.sequence(F.greatest(block(i) - 2, F.lit(0)), block(i)))))
        most = F.array_max(F.transform(blocks, lambda b: shared(
            notice, F.slice(words, b * notice["length"] + 1, notice["length"] * 3))))
        return F.struct(notice["label"].alias("label"), (most / F.size(notice["words"])).alias("contained"),
                        (most >= notice["need"]).alias("enough"))

    # The same filters on the whole document leave few notices to look for in blocks.
    likely = F.flatten(F.transform(F.array(F.array_intersect(vocabulary, words)), lambda known: F.filter(
        F.array(*listed), lambda n: (F.size(known) >= n["need"]) & F.arrays_overlap(n["prefix"], known)
        & (F.size(F.array_intersect(known, n["words"])) >= n["need"]))))
    found = F.filter(F.transform(likely, contained), lambda n: n["enough"])
    return F.transform(found, lambda n: F.struct(n["label"].alias("label"), n["contained"].alias("contained")))


def scan_licenses(docs: DataFrame, *, notices: dict[str, list[str]] = NOTICES,
                  threshold: float = 0.9) -> DataFrame:
    """``docs`` without ``text`` but with ``n_words``, ``places`` (start word and
    label of every phrase of :data:`PHRASES`), ``labels`` (sorted; from phrases
    and from ``notices``) and ``score`` (1 for a phrase, else the best share of
    a notice's words found close together, else 0).

    Notices may be wrapped over lines and stand in comments.  See
    :func:`_matching_notices` for ``threshold``.  Needs ``text``.  Null text is
    empty, columns with the names added are replaced, and an empty table stays
    empty."""
    docs = docs.drop("n_words", "places", "labels", "score")
    counts = word_counts(docs, notices)
    # Only texts with a phrase's last word can hold a phrase.
    may_hold = F.lower("text").contains("license")
    none = F.array().cast("array<struct<at:bigint,label:string>>")
    words = F.element_at(F.transform(F.array(_words(F.coalesce("text", F.lit("")))), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.when(may_hold, _phrase_places(w)).otherwise(none).alias("places"),
        F.when(F.size(w) > 0, _matching_notices(w, notices, threshold, counts)).alias("found"))), 1)
    own = [c for c in docs.columns if c != "text"]
    found = F.coalesce("__words.found", F.array().cast("array<struct<label:string,contained:double>>"))
    return (docs.select(*own, words.alias("__words"))
            .select(*own, "__words.n_words", "__words.places", found.alias("__found"))
            .withColumn("labels", F.array_sort(F.array_union("places.label", "__found.label")))
            .withColumn("score", F.when(F.size("places") > 0, 1.0).otherwise(
                F.coalesce(F.array_max("__found.contained"), F.lit(0.0))))
            .drop("__found"))
