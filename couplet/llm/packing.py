"""Pack documents into batches of similar length."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from couplet.llm.mixing import word_count
from couplet.session import checkpoint_dir


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets over sorted ``lengths`` that
    give the least padding."""
    n = len(lengths)
    amount = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    best, choices = np.concatenate([[0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        # Cost of padding items start..end-1 to the length of the last of them.
        new, choice = best.copy(), np.full(n + 1, -1)
        for end in range(1, n + 1):
            cost = best[:end] + (amount[end] - amount[:end]) * lengths[end - 1]
            start = int(np.argmin(cost))
            if cost[start] < new[end]:
                new[end], choice[end] = cost[start], start
        best = new
        choices.append(choice)
    bounds, end = [], n
    for choice in reversed(choices):
        if end and choice[end] >= 0:
            bounds.append(int(lengths[end - 1]))
            end = int(choice[end])
    return bounds[::-1]


def _cut(text: Column, max_tokens: int) -> Column:
    """``text`` in pieces of ``max_tokens`` words with the white space after them; the
    first has that before it too."""
    @F.pandas_udf(ArrayType(StringType()))
    def pieces(texts: pd.Series) -> pd.Series:
        starts = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]")

        def cut(text: str) -> list[str]:
            at = [m.start() for m in starts.finditer(text)][max_tokens::max_tokens]
            return [text[a:b] for a, b in zip([0, *at], [*at, None])]
        return pd.Series([cut(t) for t in texts], dtype=object)
    return pieces(text)


def pack_documents(docs: DataFrame, *, texts: bool = False, max_tokens: int = 2048, batch_tokens: int = 16384,
                   buckets: int = 8, rows_per_group: int = 100_000) -> DataFrame:
    """One row for each sequence of a document: ``doc_id``, ``piece``,
    ``first_token``, ``n_tokens``, ``padded_tokens`` (its bucket's length) and
    ``batch``; with ``texts``, also the sequence's ``text``.

    Tokens are words.  A document longer than ``max_tokens`` becomes several
    sequences and keeps every token; one without words has no sequence.
    Dynamic programming over the histogram of all lengths (at most
    ``max_tokens`` numbers) chooses the bucket lengths with the least padding.
    Sequences of a bucket fill batches of at most ``batch_tokens`` padded tokens
    in groups of about ``rows_per_group``; only a group's last batch may have
    room left.  Needs ``doc_id`` and ``text``.  Repeated rows are packed each on
    its own, the first of all documents before the second of any, so no batch holds
    a sequence twice.  An empty table gives no rows."""
    checkpoint_dir(docs.sparkSession)
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold the longest sequence")
    own = F.xxhash64("text").alias("__text")
    sized = docs.select("doc_id", own, word_count(F.col("text")).alias("size"), *(["text"] if texts else []))
    pieces = sized.where("size > 0").withColumn("piece", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("size") - 1) / max_tokens).cast("int"))))
    if texts:
        long = sized.where(F.col("size") > max_tokens).select(
            "doc_id", "__text", "size", F.posexplode(_cut(F.col("text"), max_tokens)).alias("piece", "text"))
        short = sized.where((F.col("size") > 0) & (F.col("size") <= max_tokens)).withColumn("piece", F.lit(0))
        pieces = short.unionByName(long)
    shown = ["doc_id", "piece", "first_token", "n_tokens", "padded_tokens", "batch", *(["text"] if texts else [])]
    pieces = pieces.withColumns({
        "first_token": F.col("piece").cast("long") * max_tokens,
        "n_tokens": F.least(F.lit(max_tokens), F.col("size") - F.col("piece").cast("long") * max_tokens),
    }).drop("size").checkpoint()
    histogram = sorted(pieces.groupBy("n_tokens").count().collect())
    if not histogram:
        return pieces.withColumns({"padded_tokens": F.col("n_tokens"), "batch": F.lit("")}).select(shown)
    lengths, counts = (np.array(x, dtype=np.int64) for x in zip(*histogram))
    bounds = F.lit(best_lengths(lengths, counts, buckets))
    groups = int(counts.sum() // rows_per_group) + 1
    key = ["doc_id", "__text", "piece"]
    placed = pieces.withColumns({
        "padded_tokens": F.array_min(F.filter(bounds, lambda b: b >= F.col("n_tokens"))).cast("long"),
        "group": F.pmod(F.xxhash64(*key), F.lit(groups))})
    within = Window.partitionBy("padded_tokens", "group")
    copies = placed.withColumn("copy", F.row_number().over(within.orderBy(*key)) - F.rank().over(within.orderBy(*key)))
    order = Window.partitionBy("padded_tokens", "group", "copy").orderBy(*key)
    number = F.floor((F.row_number().over(order) - 1)
                     / F.floor(F.lit(batch_tokens) / F.col("padded_tokens")))
    return copies.withColumn("batch", F.concat_ws("-", "padded_tokens", "group", "copy", number)).select(shown)
