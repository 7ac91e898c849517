"""Quality rules: document statistics and decision lists learnt from labels."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couplet.llm.mixing import WORD
from couplet.session import checkpoint_dir

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, evaluating ``value`` once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"])
                        | (x["h"] == F.get(s, k - 1)["h"]))

    def covered(found: Column) -> Column:
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            F.array_sort(F.transform(found, lambda x: x["i"])), start,
            lambda acc, i: F.struct(i.alias("last"),
                                    (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
            lambda acc: acc["n"])
    return F.when(F.size(words) >= 4, covered(_bind(F.array_sort(windows(words)), repeated))
                  ).otherwise(0).cast("long")


def document_statistics(text: Column) -> list[Column]:
    """The columns :data:`STATISTICS` of a text; null text is empty."""
    text = F.coalesce(text, F.lit(""))
    remaining = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")

    def duplicates(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    words = _bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeat_words(w).alias("n_repeat_words")))
    return [words.alias("__words"), remaining(r"[\x20\x09-\x0D]+").alias("word_chars"),
            remaining(r"[^#*$%&|<>]+").alias("n_symbols"), _bind(lines, duplicates).alias("n_dup_lines"),
            remaining(r"[^A-Z]+").alias("n_upper")]


def _ratios() -> dict[str, Column]:
    """What the rules may test."""
    words, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars"))
    return {"n_words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
            "symbol_share": F.col("n_symbols") / chars, "upper_share": F.col("n_upper") / chars,
            "repeat_share": F.col("n_repeat_words") / words,
            "dup_line_share": F.col("n_dup_lines") / words}


def _test(rule: list[tuple[str, str, float]]) -> Column:
    ratios = _ratios()
    return reduce(lambda a, b: a & b, [
        ratios[name] > edge if side == ">" else ratios[name] <= edge for name, side, edge in rule])


def learn_rules(labelled: DataFrame, *, max_rules: int = 6, max_conditions: int = 3,
                steps: int = 32, min_precision: float = 0.8,
                min_rows: int = 5) -> list[list[tuple[str, str, float]]]:
    """Conjunctions of thresholds that pick out documents labelled 0.

    Sequential covering: a rule grows by the condition with the highest
    information gain on two thirds of the rows, then loses trailing conditions
    while that helps on the other third.  A rule stays if at least
    ``min_precision`` of the held-back rows it picks are labelled 0; its rows
    are then set aside for the next rule.  ``labelled`` has the statistics,
    ``doc_id`` and ``quality``.  The driver sees counts only, at most
    ``steps`` for each statistic."""
    ratios = _ratios()
    rows = labelled.where("quality is not null").select(
        *STATISTICS, (F.col("quality") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")).checkpoint()
    quantiles = [k / steps for k in range(steps + 1)]
    edges = rows.select([F.percentile_approx(c, quantiles, 1000).alias(n)
                         for n, c in ratios.items()]).first()
    values = {n: sorted(set(edges[n] or [])) for n in ratios}
    edges = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in values.items()}

    def passed(thresholds: list[float], value: Column) -> Column:
        return F.size(F.filter(F.lit(thresholds), lambda edge: edge < value))

    def grow(pool: DataFrame) -> list[tuple[str, str, float]]:
        rule: list[tuple[str, str, float]] = []
        precision = 0.0
        while any(edges.values()) and len(rule) < max_conditions and precision < 1:
            left = pool.where(_test(rule)) if rule else pool
            # How many thresholds each row exceeds gives all counts in one pass.
            above = F.explode(F.array(*[F.struct(
                F.lit(n).alias("name"), passed(edges[n], c).alias("above"))
                for n, c in ratios.items() if edges[n]]))
            counts = left.select("bad", above.alias("x")).groupBy("x.name", "x.above").agg(
                F.count("*").alias("n"), F.sum("bad").alias("bad")).collect()
            some = counts[0].name if counts else ""
            total = sum(r.n for r in counts if r.name == some)
            bad = sum(r.bad for r in counts if r.name == some)
            best = (0.0, None, 0.0)
            for name in ratios:
                own = [r for r in counts if r.name == name]
                for k, edge in enumerate(edges[name]):
                    high = [r for r in own if r.above > k]
                    n, p = sum(r.n for r in high), sum(r.bad for r in high)
                    for side, n, p in ((">", n, p), ("<=", total - n, bad - p)):
                        if p >= min_rows and p / n > bad / total:
                            gain = p * log2(p * total / (n * bad))
                            best = max(best, (gain, (name, side, edge), p / n), key=lambda b: b[0])
            if best[1] is None or best[2] <= precision:
                break
            rule.append(best[1])
            precision = best[2]
        return rule

    rules: list[list[tuple[str, str, float]]] = []
    pool = rows
    while len(rules) < max_rules:
        rule = grow(pool.where("not held"))
        if not rule:
            break
        held = pool.where("held").agg(*[F.struct(
            F.coalesce(F.sum(F.when(_test(rule[:k]), 1)), F.lit(0)).alias("n"),
            F.coalesce(F.sum(F.when(_test(rule[:k]), F.col("bad"))), F.lit(0)).alias("p")).alias(f"k{k}")
            for k in range(1, len(rule) + 1)]).first()
        size = max(range(1, len(rule) + 1), key=lambda k: (
            (2 * held[k - 1].p - held[k - 1].n) / max(held[k - 1].n, 1), -k))
        if held[size - 1].n == 0 or held[size - 1].p < min_precision * held[size - 1].n:
            break
        rules.append(rule[:size])
        pool = pool.where(~_test(rule[:size]))
    return rules


def apply_quality_rules(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """``docs`` without ``text`` but with the columns :data:`STATISTICS`,
    ``base_failed``, ``rule`` (the number of the first learnt rule that rejects
    the document, else null) and ``kept``.

    The fixed part rejects documents of fewer than 50 words, or with over half
    of their words in repeated 3-word windows.  The learnt part is a decision
    list from :func:`learn_rules` (which takes ``settings``), applied as one
    conditional expression.  Without usable labels it rejects nothing.  Needs
    ``doc_id`` and ``text``, and ``doc_id`` and ``quality`` in ``labels``.  Null
    text has no words.  Repeated rows are judged alike, and columns with the
    names added are replaced."""
    checkpoint_dir(docs.sparkSession)
    own = [c for c in docs.columns if c not in (
        "text", *STATISTICS, "base_failed", "rule", "kept", "__words")]
    stats = docs.select(*own, *document_statistics(F.col("text"))).select(
        *own, "__words.*", "word_chars", "n_symbols", "n_dup_lines", "n_upper").checkpoint()
    known = labels.select("doc_id", "quality").join(stats.select("doc_id", *STATISTICS), "doc_id")
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(learn_rules(known, **settings), 1))):
        verdict = F.when(_test(rule), number).otherwise(verdict)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).withColumn("rule", verdict).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
