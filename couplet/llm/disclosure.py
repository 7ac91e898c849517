"""Remove personal data, and the terms that would give it away.

Addresses and numbers of persons are found by their form.  Each such value is a
protected entity.  A name or a nickname has no form, but it gives an entity away
if it is rarely seen without it.  How much it tells is estimated from the corpus:
the pointwise mutual information of term and entity, as a share of all that there
is to know about the entity.  That share is 1 for a term that never occurs in a
document without the entity next to it, and about 0 for a term that is as common
elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from couplet.llm.sketch import repeated_values
from couplet.llm.terms import Terms
from couplet.llm.text import mix
from couplet.session import checkpoint_dir

#: Kinds of personal data found by their form, in order of the spans.
KINDS = ("email", "ip", "card", "phone")
#: What happens to a term that discloses at least this share of an entity.
DISCLOSURE = {"removed": 0.9, "generalised": 0.7}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NOT_DIGIT = re.compile("[^0-9]+")

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    before = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > before and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            before = domain.end()
            yield start, before


def _luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all addresses and numbers in ``text``, by kind.

    IP parts are at most 255, card numbers have 13 to 19 digits and a right
    check digit, and phone numbers start with + and have 9 to 15 digits."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _entity(kind: str, value: str) -> int:
    """One number for a value, however it is written."""
    plain = value.lower() if kind in ("email", "ip") else _NOT_DIGIT.sub("", value)
    return int.from_bytes(blake2b(f"{kind} {plain}".encode(), digest_size=8).digest(), "little", signed=True)


def _around(text: str, spans: list[tuple[str, int, int]], reach: int) -> dict[int, set[str]]:
    """The terms within ``reach`` characters of each entity, without entities."""
    plain = list(text)
    for _, start, end in spans:
        plain[start:end] = " " * (end - start)
    plain = f" {''.join(plain)} "
    near: dict[int, set[str]] = {}
    for kind, start, end in spans:
        lo, hi = max(0, start + 1 - reach), min(len(plain), end + 1 + reach)
        terms = [m[0] for m in _TERM.finditer(plain, lo, hi)
                 if not (m.start() == lo and _TERM.match(plain[lo - 1:lo])) and m.end() < hi]
        near.setdefault(_entity(kind, text[start:end]), set()).update(terms)
    return near


def _key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def _detect(docs: DataFrame, reach: int) -> DataFrame:
    """Base spans of each document and the terms around each of its entities.

    ``context`` and ``other`` are the two least hashes among the terms, so copies
    of a passage mostly share them."""
    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, near = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = personal_data(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                entities = []
                for entity, terms in _around(text, found, reach).items() if found else ():
                    hashes = np.unique(Terms(pa.array(list(terms), pa.string())).hashes)
                    least = np.sort(mix(hashes))[:2].view(np.int64).tolist()
                    entities.append({"entity": entity, "terms": hashes.view(np.int64).tolist(),
                                     "least": mix(hashes).argmin().item() if len(hashes) else 0,
                                     "context": least[0] if least else 0, "other": least[-1] if least else 0})
                near.append(entities)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(spans, target[0]), pa.array(near, target[1])],
                names=["doc_id", "text_hash", "spans", "near"])

    number = pa.int64()
    target = (pa.list_(pa.struct([("kind", pa.string()), ("start", number), ("end", number)])),
              pa.list_(pa.struct([("entity", number), ("terms", pa.list_(number)), ("least", number),
                                  ("context", number), ("other", number)])))
    return _key(docs).mapInArrow(
        detect, f"doc_id bigint, text_hash bigint, spans {SPANS}, near array<struct<entity:bigint,"
                "terms:array<bigint>,least:bigint,context:bigint,other:bigint>>")


def _candidates(near: DataFrame, min_contexts: float) -> DataFrame:
    """Terms next to an entity in several different contexts: ``entity``, ``term``,
    ``together`` (documents) and ``holders`` (documents with the entity).

    Contexts are weighed by how evenly they are spread, so that a thousand near
    copies of one passage count as little more than one."""
    context = F.when(F.col("at") == F.col("least"), F.col("other")).otherwise(F.col("context"))
    seen = near.select("*", F.posexplode("terms").alias("at", "term")).groupBy(
        "entity", "term", context.alias("context")).count()
    pairs = seen.groupBy("entity", "term").agg(
        F.sum("count").alias("together"), F.sum(F.col("count").cast("double") * F.col("count")).alias("squares"))
    pairs = pairs.where(F.col("together").cast("double") * F.col("together") >= min_contexts * F.col("squares"))
    return pairs.drop("squares").join(near.groupBy("entity").agg(F.count("*").alias("holders")), "entity")


def _known_terms(terms: DataFrame):
    """A filter of fixed size that every term passes, and few others."""
    twice = lambda batch: np.repeat(batch.column("term").to_numpy().view(np.uint64), 2)
    return repeated_values(terms.select("term"), twice, rows=2, width_bits=25)


def _document_counts(docs: DataFrame, known) -> DataFrame:
    """How many documents hold each known ``term``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = Terms(batch.column("text"))
            held = known(terms.hashes)
            pair = np.unique(np.column_stack([terms.text[held].astype(np.uint64), terms.hashes[held]]), axis=0)
            term, held_by = np.unique(pair[:, 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(held_by)], names=["term", "held_by"])
    counts = docs.select("text").mapInArrow(count, "term bigint, held_by bigint")
    return counts.groupBy("term").agg(F.sum("held_by").alias("held_by"))


def _places(docs: DataFrame, known) -> DataFrame:
    """Every place of a known term, in code points."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = Terms(batch.column("text"))
            at = np.flatnonzero(known(terms.hashes))
            points = np.concatenate([[0], np.cumsum((terms.data & 0xC0) != 0x80)])
            row = terms.text[at]
            first = points[terms.offsets[row]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_hash")),
                 pa.array(terms.hashes[at].view(np.int64)), pa.array(points[terms.start[at]] - first),
                 pa.array(points[terms.end[at]] - first)], names=["doc_id", "text_hash", "term", "start", "end"])
    return _key(docs).mapInArrow(places, "doc_id bigint, text_hash bigint, term bigint, start bigint, end bigint")


def disclosing_terms(docs: DataFrame, near: DataFrame, min_contexts: float = 3) -> DataFrame:
    """``term`` (hash) and ``kind`` (what happens to it) of terms that disclose an entity."""
    candidates = _candidates(near, min_contexts).checkpoint()
    documents = docs.count()
    if candidates.isEmpty():
        return candidates.select("term", F.lit("removed").alias("kind"))
    held = _document_counts(docs, _known_terms(candidates))
    information = F.log(F.lit(documents) / F.col("holders"))
    shared = F.log(F.col("together") * F.lit(float(documents)) / (F.col("held_by") * F.col("holders")))
    share = candidates.join(held, "term").groupBy("term").agg(F.max(F.try_divide(shared, information)).alias("share"))
    kind = F.lit(None).cast("string")
    for name, least in sorted(DISCLOSURE.items(), key=lambda item: item[1]):
        kind = F.when(F.col("share") >= least, name).otherwise(kind)
    return share.select("term", kind.alias("kind")).where("kind is not null").checkpoint()


def find_disclosures(docs: DataFrame, *, reach: int = 80, min_contexts: float = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` (kind, start, end in code points) for each
    row of ``docs`` (``doc_id``, ``text``).

    Spans are addresses and numbers of persons, then terms that disclose one: those to
    be removed and those to be generalised (see :data:`DISCLOSURE`).  A term counts as
    next to an entity within ``reach`` characters, and needs ``min_contexts`` different
    surroundings with it.  It is then marked wherever it stands.

    Null text is empty and has no spans.  Every row counts as a document."""
    checkpoint_dir(docs.sparkSession)
    found = _detect(docs, reach).checkpoint()
    near = found.select(F.explode("near").alias("n")).select("n.*")
    terms = disclosing_terms(docs, near, min_contexts)
    found = found.drop("near")
    if terms.isEmpty():
        return found
    places = _places(docs, _known_terms(terms)).join(terms, "term")
    marks = places.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).cast(SPANS).alias("marks"))
    same = F.col("f.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("f.text_hash") == F.col("m.text_hash"))
    free = F.filter(F.coalesce("marks", F.array().cast(SPANS)), lambda m: ~F.exists("spans", lambda s: (
        s["start"] < m["end"]) & (m["start"] < s["end"])))
    of_kind = lambda kind: F.filter(free, lambda m: m["kind"] == kind)
    later = F.concat(*map(of_kind, DISCLOSURE))
    return found.alias("f").join(marks.alias("m"), same, "left").select(
        "f.doc_id", "f.text_hash", F.concat("spans", later).alias("spans"))


@F.pandas_udf(StringType())
def _sanitised(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with a general word in place of each span."""
    def clean(text: str | None, marks) -> str | None:
        if text is None or marks is None:
            return text
        out, at = [], 0
        for start, end, kind in sorted((m["start"], m["end"], m["kind"]) for m in marks):
            if kind == "generalised":
                term = text[start:end]
                kind = "number" if term.isdigit() else "name" if term[:1].isupper() else "word"
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*out, text[at:]])
    return pd.Series([clean(t, s) for t, s in zip(texts, spans)], dtype=object)


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with ``spans`` as in :func:`find_disclosures`, and ``text`` with a general
    word such as ``[email]`` or ``[name]`` in place of each; replaces a column ``spans``.

    Null text stays null.  Repeated rows stay."""
    found = find_disclosures(docs, **options).dropDuplicates(["doc_id", "text_hash"])
    key = F.col("f.doc_id").eqNullSafe(F.col("d.doc_id").cast("long")) & (
        F.col("f.text_hash") == F.xxhash64("d.text"))
    others = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("text", "spans")]
    joined = docs.alias("d").join(found.alias("f"), key, "left")
    return joined.select(*others, _sanitised("d.text", "f.spans").alias("text"), F.col("f.spans").alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
