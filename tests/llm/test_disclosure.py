"""Personal data by form, and terms that disclose it.  All persons, addresses and
numbers are made up for the test."""

from __future__ import annotations

import random
import re

from couplet.llm.disclosure import find_disclosures, personal_data, sanitise


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    """The same kinds by one plain pattern each."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s: str) -> bool:
        total = 0
        for k, d in enumerate(reversed(digits(s))):
            d = int(d) * (1 + k % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) < 256),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(s)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (p, good) in patterns.items() for m in re.finditer(p, text) if good(m[0])]


def test_personal_data_equals_plain_patterns():
    rng = random.Random(4)
    pieces = ["a", "Z", "é", "1", "25", "0", "7", ".", ".", "@", "@", "-", " ", "+", "(", ")", "_", "%", "\n",
              "4111111111111111", "4111 1111-1111 1111", "+1 (743) 555-3824", "10.0.0.1", "a.b@c-d.org"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert personal_data(text) == by_pattern(text), repr(text)
    assert personal_data("1" * 2_000_000 + "a" * 2_000_000) == []


def corpus() -> tuple[list[tuple], random.Random]:
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, prose(80)) for i in range(300)]
    docs += [(1000 + i, f"é {prose(20)} Quixley wrote from quix@post.example on {prose(20)}") for i in range(8)]
    docs += [(1100, f"{prose(10)} Quixley alone {prose(10)}")]
    copied = f"{prose(15)} Rarename zebulon other@post.example {prose(15)}".split()
    for i in range(60):
        copy = list(copied)
        copy[rng.randrange(12)] = rng.choice(words)
        docs.append((1200 + i, " ".join(copy)))
    return docs, rng


def test_terms_that_disclose_an_entity(spark):
    docs, _ = corpus()
    docs += [(None, None), (None, None), (5000, ""), (None, "Quixley again"), (None, "Quixley again")]
    frame = spark.createDataFrame([(*d, "old", 3) for d in docs], "doc_id long, text string, spans string, term int")
    texts = dict((d for d in docs if d[0] is not None))
    found = find_disclosures(frame.repartition(6)).collect()
    assert len(found) == len(docs)
    for row in found:
        text = texts.get(row.doc_id, "Quixley again" if row.spans else "") or ""
        spans = [tuple(s) for s in row.spans]
        assert [s for s in spans if s[0] == "email"] == personal_data(text)
        terms = {text[s:e].lower() for kind, s, e in spans if kind != "email"}
        assert terms == ({"quixley"} if "Quixley" in text else set()) | ({"wrote"} if " wrote " in text else set()) | (
            {"from"} if " from " in text else set()) | ({"on"} if " on " in text else set())
    clean = {(r.doc_id, r.text) for r in sanitise(frame).collect()}
    assert len(clean) == len(set(docs))
    assert not [t for _, t in clean if t and ("Quixley" in t or "@" in t)]
    assert {d for d in docs if d[0] is not None and d[0] < 300} <= clean
    assert sanitise(frame).columns == ["doc_id", "term", "text", "spans"]
    assert find_disclosures(frame.limit(0)).collect() == []
