"""Skew-aware left join of per-group results back onto rows.

One molecule (or any key) may hold a large share of all rows, and a plain
shuffle join sends that whole group to one task.  Keys are therefore counted
in hash ranges, on a sample of the key columns.  The larger the table, the finer
the ranges.  A range far above the average holds at least one hot key.  Left rows of such a range
are spread over as many salts as it is larger than the average, and its right
rows are copied once for each salt.  Every hot key is covered, the driver
gets one number for each range, and the right side at most about doubles,
whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
LEAST_RANGES, MOST_RANGES = 1 << 10, 1 << 16
#: Rows for each task when whole groups are dealt out; few enough to sort in memory.
ROWS_TOGETHER = 250_000


@dataclass(frozen=True)
class HotRanges:
    """How many salts each hash range of ``keys`` needs, and about how many rows there are."""

    keys: tuple[str, ...]
    salts: tuple[int, ...]
    rows: float = 0.0

    def of(self, columns: list[Column]) -> Column:
        numbers = F.expr(f"array({','.join(map(str, self.salts))})")
        return F.get(numbers, _range(columns, len(self.salts)))


def _range(columns: list[Column], ranges: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(ranges)).cast("int")


def estimate_hot_keys(source: DataFrame, keys: list[str], *, rows_per_task: int,
                      sample_fraction: float = 0.01, seed: int = 17) -> HotRanges:
    """The salts needed to join rows like ``source`` on ``keys``.

    There are about as many ranges as tasks of ``rows_per_task`` rows.  One counts as hot
    above that number and twice the average.  Counts are scaled up from a Bernoulli
    sample.  They steer the salting only; results never depend on them."""
    fraction = min(sample_fraction, 1.0)
    sample = source.select(*keys)
    if fraction < 1:
        sample = sample.sample(fraction=fraction, seed=seed)
    rows = sample.groupBy(_range([F.col(k) for k in keys], MOST_RANGES).alias("range")).count().collect()
    total = sum(r["count"] for r in rows) / fraction
    ranges = LEAST_RANGES
    while ranges < MOST_RANGES and ranges * rows_per_task < total:
        ranges *= 2
    counts = [0.0] * ranges
    for r in rows:
        counts[r["range"] % ranges] += r["count"] / fraction
    usual = max(total / ranges, rows_per_task)
    return HotRanges(tuple(keys), tuple(ceil(c / usual) if c > 2 * usual else 1 for c in counts), total)


#: Lets rows that are dealt out by one key be joined on that key and others where they are.
#: Spark's default shuffles them by all keys, lest a hot key fills one task.
JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def together(tables: list[DataFrame], group: str, *, rows_per_task: int = 1_000_000,
             sample_fraction: float = 0.01) -> list[DataFrame]:
    """``tables`` dealt out by ``group`` in the same way.

    In a session with :data:`JOIN_IN_PLACE`, joins and aggregates on ``group`` and any
    further keys then shuffle none of their rows again.  Groups are counted in the first
    table.  If a range of them is hot, the tables come back as they are, and each join
    spreads its own hot keys."""
    hot = estimate_hot_keys(tables[0], [group], rows_per_task=rows_per_task, sample_fraction=sample_fraction)
    if max(hot.salts) > 1:
        return tables
    usual = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(usual, ceil(hot.rows / ROWS_TOGETHER))
    return [t.repartition(tasks, group) for t in tables]


def apart(tables: list[DataFrame], group: str) -> list[list[DataFrame]]:
    """``tables`` without the groups that fill more than one task (see :data:`ROWS_TOGETHER`),
    and after them, if there are any, ``tables`` with these groups only.

    Groups are counted in the first table.  The others can then be dealt out
    :func:`together`; rows of a large one must be spread by further keys."""
    counts = tables[0].where(F.col(group).isNotNull()).groupBy(group).count()
    names = [r[0] for r in counts.where(F.col("count") > ROWS_TOGETHER).select(group).collect()]
    if not names:
        return [tables]
    large = F.coalesce(F.col(group).isin(names), F.lit(False))
    return [[t.where(~large) for t in tables], [t.where(large) for t in tables]]


def _key_match(left: str, right: str, keys: list[str], right_names: list[str],
               null_safe: Collection[str]) -> Column:
    conds = []
    for k, rk in zip(keys, right_names):
        lc, rc = F.col(f"{left}.`{k}`"), F.col(f"{right}.`{rk}`")
        conds.append(lc.eqNullSafe(rc) if k in null_safe else lc == rc)
    return reduce(lambda a, b: a & b, conds)


def salted_left_join(left: DataFrame, right: DataFrame, keys: list[str], *,
                     hot: HotRanges | None = None, null_safe: Collection[str] = ()) -> DataFrame:
    """``left`` left-joined to ``right`` on ``keys``; equals a plain left join, but nulls
    match each other in the ``null_safe`` keys.

    ``hot`` (from :func:`estimate_hot_keys`) is keyed by a prefix of ``keys``.
    Where no range is hot there is nothing to spread, and the join is a plain
    one that can reuse an earlier shuffle.  The result has the columns of
    ``left`` followed by the non-key columns of ``right``."""
    value_cols = [c for c in right.columns if c not in keys]
    right_names = [f"__key_{i}" for i in range(len(keys))]
    right = right.select(*[F.col(k).alias(r) for k, r in zip(keys, right_names)], *value_cols)
    columns = left.columns
    salted = hot is not None and max(hot.salts) > 1
    if salted:
        if hot.keys != tuple(keys[:len(hot.keys)]):
            raise ValueError(f"hot keys {hot.keys} are not a prefix of the join keys {keys}")
        row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in columns], F.spark_partition_id())
        salts = hot.of([F.col(f"`{k}`") for k in hot.keys])
        left = left.withColumn(SALT, F.pmod(row_hash, salts).cast("int"))
        copies = hot.of([F.col(n) for n in right_names[:len(hot.keys)]])
        right = right.withColumn(SALT, F.explode(F.sequence(F.lit(0), copies - 1)))
    match = _key_match("a", "b", keys, right_names, null_safe)
    if salted:
        match = match & (F.col(f"a.{SALT}") == F.col(f"b.{SALT}"))
    return left.alias("a").join(right.alias("b"), match, "left").select(
        *[F.col(f"a.`{c}`") for c in columns], *[F.col(f"b.`{c}`") for c in value_cols])
