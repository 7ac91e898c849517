"""Exact quantiles without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here a sketch (``percentile_approx``, bounded memory,
map-side partial aggregation) brackets each target rank, and one pass counts the
values below and inside the bracket.  While too many lie inside, a sketch of those
alone narrows the bracket further; each round leaves about a two-hundredth of them.
Only then are the values inside ranked, by running counts of distinct values.  No
task ranks more than a fixed number, whatever the size of the data.

Quantiles follow the linear rule: position ``h = p * (n - 1)`` between the
order statistics ``floor(h)`` and ``ceil(h)`` (0-based), so the median of
an even count is the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couplet.session import checkpoint_dir


def unpivot(df: DataFrame, columns: list[str], name_col: str = "column_name",
            value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Wide to long: one row per input row and column, values as doubles."""
    keep = keep or []
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return df.selectExpr(*[f"`{k}`" for k in keep],
                         f"stack({len(columns)}, {pairs}) AS (`{name_col}`, `{value_col}`)")


def settled(table: DataFrame, small: int = 100_000) -> DataFrame:
    """``table`` computed once: held by the session up to ``small`` rows, and written to the
    shared folder beyond.

    Spark doesn't know the size of rows that come from the session.  A held table is therefore
    marked for broadcast, or a join would shuffle the rows that it meets."""
    table = table.persist()
    rows = table.limit(small + 1).collect()
    if len(rows) <= small:
        out = F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))
    else:
        checkpoint_dir(table.sparkSession)
        out = table.checkpoint()
    table.unpersist()
    return out


def _narrowed(table: DataFrame, keep: list[str], parts: int) -> DataFrame:
    """``table`` with closer bounds ``lo`` and ``hi`` of the values at ``r_lo`` and ``r_hi``.

    ``grid`` cuts the ``inner`` values between the old bounds into ``parts``; ``upto``
    values come before them.  A null bound is open."""
    share = lambda rank: (F.col(rank) - F.col("upto") + 1) / F.col("inner") * parts
    low, high = F.floor(share("r_lo")).cast("int") - 1, F.ceil(share("r_hi")).cast("int") + 1
    before, after = F.col("r_hi") < F.col("upto"), F.col("r_lo") >= F.col("upto") + F.col("inner")
    lo = (F.when(after, F.col("hi")).when((F.col("r_lo") < F.col("upto")) | (low < 0), F.col("lo"))
          .otherwise(F.get("grid", low)))
    hi = (F.when(before, F.col("lo")).when((F.col("r_hi") >= F.col("upto") + F.col("inner")) | (high > parts),
                                           F.col("hi")).otherwise(F.get("grid", high)))
    return table.select(*keep, lo.alias("next_lo"), hi.alias("next_hi"))


def exact_quantiles(long: DataFrame, groups: list[str], value: str, probs: list[float], *,
                    accuracy: int = 10_000, max_ranked: int = 100_000,
                    positions: list[int] | None = None, observed: bool = False) -> DataFrame:
    """One row per group with a value: ``n`` (non-null values) and ``q_<i>``
    for each probability ``probs[i]``.  Null is a group like any other.

    Reads the values three times, and twice more for each further narrowing, which
    takes some hundred million of them in a group.  Store ``long`` first if it is dear to
    compute.  ``max_ranked`` bounds the distinct values that a task ranks.
    ``positions`` (0-based ranks, one per probability) picks these order
    statistics, in the type of ``value``, instead of ``p * (n - 1)``.  With ``observed``,
    a quantile is the smallest value that at least a share ``p`` of the values don't
    exceed.  Whole numbers
    beyond 2^53 are too close to each other for the sketch and aren't supported."""
    parts = min(1000, max(4, accuracy // 5))
    shares = [k / parts for k in range(parts + 1)]
    v = F.col(value)
    present = v.isNotNull() & ~F.isnan(v) if dict(long.dtypes)[value] in ("double", "float") else v.isNotNull()
    vals = long.where(present).select(*groups, value)
    sketch = lambda column: F.percentile_approx(column, shares, accuracy)
    kind = dict(vals.dtypes)[value]

    first = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), sketch(v).alias("grid"))
    if positions is not None:
        ranks = [F.lit(float(r)) for r in positions]
    elif observed:
        # Decimals, as 0.07 * 100 is above 7 in doubles.
        ranks = [F.greatest(F.ceil(F.lit(Decimal(str(p))) * F.col("n")).cast("double") - 1, F.lit(0.0)) for p in probs]
    else:
        ranks = [F.lit(p) * (F.col("n") - 1) for p in probs]
    targets = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.floor(h).alias("r_lo"), F.ceil(h).alias("r_hi"),
                                           (h - F.floor(h)).alias("frac")) for i, h in enumerate(ranks)]))
    info = ["i", "n", "r_lo", "r_hi", "frac"]
    open_ = F.lit(None).cast(kind)
    table = first.select(*groups, "n", "grid", targets.alias("t")).select(*groups, "n", "grid", "t.*").withColumns(
        {"lo": open_, "hi": open_, "upto": F.lit(0), "inner": F.col("n")})
    table = settled(_narrowed(table, [*groups, *info], parts))

    def tagged(brackets: DataFrame) -> DataFrame:
        """Every value beside the brackets of its group."""
        names = [f"__group_{k}" for k in range(len(groups))]
        match = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(m)) for g, m in zip(groups, names)], F.lit(True))
        return vals.join(brackets.withColumnsRenamed(dict(zip(groups, names))), match).drop(*names)

    count = lambda condition: F.count(F.when(condition, 1))
    while True:
        table = table.withColumnsRenamed({"next_lo": "lo", "next_hi": "hi"})
        inner = (F.col("lo").isNull() | (v > F.col("lo"))) & (F.col("hi").isNull() | (v < F.col("hi")))
        keys = [*groups, *info, "lo", "hi"]
        measured = tagged(table).groupBy(*keys).agg(
            count(v < F.col("lo")).alias("under"), count(v <= F.col("lo")).alias("upto"),
            count(inner).alias("inner"), sketch(F.when(inner, v)).alias("grid"))
        table = settled(_narrowed(measured, [*keys, "under", "inner"], parts))
        if (table.agg(F.max("inner")).first()[0] or 0) <= max_ranked:
            break
        table = table.drop("lo", "hi", "under", "inner")

    inside = tagged(table.drop("next_lo", "next_hi")).where(
        (F.col("lo").isNull() | (v >= F.col("lo"))) & (F.col("hi").isNull() | (v <= F.col("hi"))))
    # Rows of one value are counted before the shuffle, so ties cost one row.
    distinct = inside.groupBy(*groups, *info, "under", value).agg(F.count(F.lit(1)).alias("same"))
    w = Window.partitionBy(*groups, "i").orderBy(value)
    ranked = distinct.withColumn("end", F.col("under") + F.sum("same").over(w)).withColumn(
        "start", F.col("end") - F.col("same"))
    holds = lambda rank: (F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("end"))
    at = lambda i, rank: F.max(F.when((F.col("i") == i) & holds(rank), v))
    share = lambda i: F.max(F.when(F.col("i") == i, F.col("frac")))
    between = lambda i: F.when(at(i, "r_lo") == at(i, "r_hi"), at(i, "r_lo")).otherwise(
        at(i, "r_lo") + share(i) * (at(i, "r_hi") - at(i, "r_lo")))
    found = [at(i, "r_lo") if positions is not None else between(i) for i in range(len(probs))]
    return settled(ranked.groupBy(*groups).agg(F.first("n").alias("n"), *[q.alias(f"q_{i}") for i, q in enumerate(found)]))


def approx_quantiles(long: DataFrame, groups: list[str], value: str, probs: list[float], *,
                     accuracy: int = 10_000) -> DataFrame:
    """One row per group: ``n`` and ``q_<i>``, each a value of the group whose
    rank is within ``n / accuracy`` of the exact rank (bounded memory)."""
    vals = long.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    agg = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx(value, probs, accuracy).alias("__q"))
    return agg.select(*groups, "n", *[F.col("__q")[i].alias(f"q_{i}") for i in range(len(probs))])


def exact_medians(rows: DataFrame, columns: list[str], *, sample_rows: int = 50_000,
                  margin: float = 0.01) -> dict[str, float]:
    """The median of each column that has values; nulls and NaN are skipped.

    A sample puts each median between two bounds.  One pass then counts all values: those
    outside the bounds as a whole, and those between them by value, in ``parts`` of the way from
    one to the other.  Only the part that holds the median is shuffled and ranked.  If the
    bounds miss a median, they are widened and the pass is repeated for its column."""
    parts, found, left = 100, {}, list(columns)
    size = rows.count()
    inputs = lambda names: F.array(*[F.col(c).cast("double") for c in names]).alias("inputs")
    some = rows if size <= sample_rows else rows.sample(fraction=sample_rows / size, seed=17)
    sample = np.array([r[0] for r in some.select(inputs(columns)).collect()], float).reshape(-1, len(columns))
    known = {c: np.sort(v[~np.isnan(v)]) for c, v in zip(columns, sample.T)}

    def bounds(column: str) -> tuple[float, float]:
        values = known[column]
        low, high = int((0.5 - margin) * len(values)) - 1, int((0.5 + margin) * len(values)) + 1
        return (float(values[low]) if low >= 0 else -np.inf), (float(values[high]) if high < len(values) else np.inf)

    while left:
        between = [bounds(c) for c in left]

        def count(batches: Iterator[pa.RecordBatch], between=between) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(between))
                for i, (lo, hi) in enumerate(between):
                    inner, same = np.unique(x[(x[:, i] >= lo) & (x[:, i] <= hi), i], return_counts=True)
                    way = hi - lo
                    part = np.zeros(len(inner), int) if not 0 < way < np.inf else np.minimum(
                        (inner - lo) / way * parts, parts - 1).astype(int)
                    codes = np.concatenate([[0, parts + 1], part + 1]) + i * (parts + 2)
                    counts = np.concatenate([[(x[:, i] < lo).sum(), (x[:, i] > hi).sum()], same])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes, pa.int32()), pa.array(np.concatenate([[lo, hi], inner]), pa.float64()),
                         pa.array(counts, pa.int64())], ["code", "value", "same"])

        kept = rows.select(inputs(left)).mapInArrow(count, "code int, value double, same long").persist(
            StorageLevel.MEMORY_AND_DISK)
        sums = {r["code"]: r["n"] for r in kept.groupBy("code").agg(F.sum("same").alias("n")).collect()}
        asked, missed = [], []
        for i, c in enumerate(left):
            own = [sums.get(i * (parts + 2) + k, 0) for k in range(parts + 2)]
            ends = np.cumsum(own)
            if not ends[-1]:
                continue
            ranks = [(int(ends[-1]) - 1) // 2, int(ends[-1]) // 2]
            at = [int(np.searchsorted(ends, r, side="right")) for r in ranks]
            if at[0] == 0 or at[1] == parts + 1:
                missed.append(c)
            else:
                asked += [(i * (parts + 2) + k, r - int(ends[k]) + own[k], c, end) for k, r, end in zip(at, ranks, (0, 1))]
        if asked:
            wanted = F.broadcast(rows.sparkSession.createDataFrame(asked, "code int, rank long, name string, end int"))
            counted = kept.where(F.col("code").isin(sorted({a[0] for a in asked}))).groupBy("code", "value").agg(
                F.sum("same").alias("same"))
            upto = F.sum("same").over(Window.partitionBy("code").orderBy("value"))
            hit = (F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("same"))
            ends = {(r["name"], r["end"]): r["value"] for r in
                    counted.withColumn("upto", upto).join(wanted, "code").where(hit).collect()}
            for c in {a[2] for a in asked}:
                lo, hi = ends[c, 0], ends[c, 1]
                found[c] = lo if lo == hi else lo + 0.5 * (hi - lo)
        kept.unpersist()
        left, margin = missed, margin * 8
    return found
