"""Group-relative statistics copied back to every row.

A :class:`GroupStat` names one statistic of one value column over the rows
sharing a set of keys, optionally with the row-relative ``diff``
(statistic minus the row's value) and ``div`` (statistic over the row's
value, null where that is 0 or null).  Semantics:

* a group is all rows sharing the keys; repeated rows count;
* statistics skip nulls; ``std`` is the sample deviation, null below two
  values; ``count`` counts rows;
* a null key gives null statistics.

Each key set is computed with ``groupBy(keys).agg(...)``, which Spark
pre-aggregates on the map side, so a hot group never travels as rows.  The
results are joined back onto the rows with :func:`salted_left_join`.  Key
sets that are coarse (a handful of groups per molecule) share one *cell*
aggregate keyed by the union of their keys, holding mergeable state; each
coarse statistic is rolled up from the small cell table, and the whole
family reaches the rows in a single join.  A window over the rows
partitioned by molecule would instead put a whole molecule, however large,
into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couplet.functions.numeric import safe_ratio
from couplet.operators.skew import estimate_hot_keys, salted_left_join

STATS = ("count", "mean", "min", "max", "std")
_ROWS = "__rows"


@dataclass(frozen=True)
class GroupStat:
    """One group statistic and its row-relative companions."""

    name: str
    keys: tuple[str, ...]
    value: str | None
    stat: str
    diff: bool = False
    div: bool = False

    def __post_init__(self):
        if self.stat not in STATS:
            raise ValueError(f"unknown statistic {self.stat!r}")
        if self.stat != "count" and self.value is None:
            raise ValueError(f"{self.name}: statistic {self.stat} needs a value column")

    def aggregate(self) -> Column:
        if self.stat == "count":
            return F.count(F.lit(1))
        v = F.col(self.value)
        return {"mean": F.avg(v), "min": F.min(v), "max": F.max(v),
                "std": F.stddev_samp(v)}[self.stat]

    def output_columns(self) -> list[str]:
        out = [self.name]
        if self.diff:
            out.append(f"{self.name}_diff")
        if self.div:
            out.append(f"{self.name}_div")
        return out


def _all_not_null(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_aggregate(rows: DataFrame, keys: tuple[str, ...], specs: list[GroupStat]) -> DataFrame:
    """One row per group of ``keys`` with the statistics of ``specs``; null
    for a group whose key is null.  ``groupBy`` pre-aggregates on the map
    side, so only partial results are shuffled."""
    stats = rows.groupBy(*keys).agg(*[s.aggregate().alias(s.name) for s in specs])
    guard = _all_not_null(keys)
    return stats.select(*keys, *[F.when(guard, F.col(s.name)).alias(s.name) for s in specs])


def _state(v: str) -> list[str]:
    return [f"__n_{v}", f"__s_{v}", f"__m2_{v}", f"__min_{v}", f"__max_{v}"]


def cell_aggregate(rows: DataFrame, cell_keys: tuple[str, ...], values: list[str]) -> DataFrame:
    """One row per cell with mergeable state per value column: count, sum,
    sum of squared deviations (M2), min and max, plus the row count."""
    aggs = [F.count(F.lit(1)).alias(_ROWS)]
    for v in values:
        n, s, m2, lo, hi = _state(v)
        aggs += [F.count(v).alias(n), F.sum(v).alias(s),
                 F.coalesce(F.var_pop(v) * F.count(v), F.lit(0.0)).alias(m2),
                 F.min(v).alias(lo), F.max(v).alias(hi)]
    return rows.groupBy(*cell_keys).agg(*aggs)


def roll_up(cells: DataFrame, keys: tuple[str, ...], specs: list[GroupStat]) -> DataFrame:
    """Merge cell state over each group of ``keys`` and put the group's
    statistics on every cell of the group.

    Variance uses the pairwise update of Chan et al.: the M2 of a union is
    the sum of the parts' M2 plus each part's count times its squared
    distance from the union's mean.  The cell table holds a few rows per
    molecule, so these windows are small."""
    w = Window.partitionBy(*keys)
    guard = _all_not_null(keys)
    values = sorted({s.value for s in specs if s.value is not None})
    means = {}
    out = cells
    for v in values:
        n, s, _, _, _ = _state(v)
        means[v] = f"__mean_{v}_{'_'.join(keys)}"
        out = out.withColumn(means[v], F.try_divide(F.sum(s).over(w), F.sum(n).over(w)))
    cols = []
    for spec in specs:
        if spec.stat == "count":
            expr = F.sum(_ROWS).over(w)
        else:
            n, s, m2, lo, hi = _state(spec.value)
            mean = F.col(means[spec.value])
            if spec.stat == "mean":
                expr = mean
            elif spec.stat == "min":
                expr = F.min(lo).over(w)
            elif spec.stat == "max":
                expr = F.max(hi).over(w)
            else:
                part_mean = F.try_divide(F.col(s), F.col(n))
                spread = F.coalesce(F.col(n) * (part_mean - mean) * (part_mean - mean),
                                    F.lit(0.0))
                total_n = F.sum(n).over(w)
                total_m2 = F.sum(F.col(m2) + spread).over(w)
                expr = F.when(total_n >= 2, F.sqrt(total_m2 / (total_n - 1)))
        cols.append(F.when(guard, expr).alias(spec.name))
    return out.select(*cells.columns, *cols)


def values_of(specs: list[GroupStat]) -> list[str]:
    """The value columns that the statistics summarise."""
    return sorted({s.value for s in specs if s.value is not None})


def statistics_of_cells(cells: DataFrame, cell_keys: tuple[str, ...], specs: list[GroupStat]) -> DataFrame:
    """Every statistic of ``specs`` for each row of ``cells``."""
    for keys in dict.fromkeys(s.keys for s in specs):
        cells = roll_up(cells, keys, [s for s in specs if s.keys == keys])
    return cells.select(*cell_keys, *[s.name for s in specs])


def _ordered_union(key_sets, first: set[str]) -> tuple[str, ...]:
    seen: list[str] = []
    for ks in key_sets:
        for k in ks:
            if k not in seen:
                seen.append(k)
    return tuple(sorted(seen, key=lambda k: (k not in first, seen.index(k))))


def _hot(key_source: DataFrame, keys: tuple[str, ...], rows_per_task: int,
         sample_fraction: float):
    prefix = []
    for k in keys:
        if k not in key_source.columns:
            break
        prefix.append(k)
    if not prefix:
        return None
    return estimate_hot_keys(key_source, prefix, rows_per_task=rows_per_task,
                             sample_fraction=sample_fraction)


def attach_group_stats(rows: DataFrame, specs: list[GroupStat],
                       batches: list[list[tuple[str, ...]]] | None = None, *,
                       key_source: DataFrame | None = None, rows_per_task: int = 1_000_000,
                       sample_fraction: float = 0.01) -> DataFrame:
    """Add every statistic of ``specs`` (and its diff / div) to ``rows``.

    ``batches`` lists which key sets share one join: key sets in the same
    batch are computed from one cell aggregate keyed by the union of their
    keys and reach the rows in one join.  By default every key set is its
    own batch.  ``key_source`` is a cheap table with the same rows' keys
    (for example the pair table before atoms are attached) used to estimate
    hot keys; ``rows_per_task`` and ``sample_fraction`` tune the salting of hot groups."""
    by_keys: dict[tuple[str, ...], list[GroupStat]] = {}
    for s in specs:
        by_keys.setdefault(tuple(s.keys), []).append(s)
    if batches is None:
        batches = [[k] for k in by_keys]
    covered = {tuple(k) for b in batches for k in b}
    missing = set(by_keys) - covered
    if missing:
        raise ValueError(f"key sets not in any batch: {sorted(missing)}")
    source = rows if key_source is None else key_source

    base_cols = rows.columns
    out = rows
    for batch in batches:
        batch = [tuple(k) for k in batch if tuple(k) in by_keys]
        if not batch:
            continue
        if len(batch) == 1:
            keys = batch[0]
            stats = group_aggregate(rows, keys, by_keys[keys])
            hot = _hot(source, keys, rows_per_task, sample_fraction)
            out = salted_left_join(out, stats, list(keys), hot=hot)
            continue
        cell_keys = _ordered_union(batch, set(source.columns))
        batch_specs = [s for k in batch for s in by_keys[k]]
        cells = statistics_of_cells(cell_aggregate(rows, cell_keys, values_of(batch_specs)), cell_keys, batch_specs)
        hot = _hot(source, cell_keys, rows_per_task, sample_fraction)
        # A null in a key of every statistic leaves none to attach, so that key needs no match.
        partial = [k for k in cell_keys if not all(k in keys for keys in batch)]
        out = salted_left_join(out, cells, list(cell_keys), hot=hot, null_safe=partial)

    return with_relative(out, base_cols, specs)


def with_relative(rows: DataFrame, base_cols: list[str], specs: list[GroupStat]) -> DataFrame:
    """``base_cols``, then each statistic with its diff and div against the row's value."""
    relative = []
    for s in specs:
        relative.append(F.col(s.name))
        if s.diff:
            relative.append((F.col(s.name) - F.col(s.value)).alias(f"{s.name}_diff"))
        if s.div:
            relative.append(safe_ratio(s.name, s.value).alias(f"{s.name}_div"))
    return rows.select(*base_cols, *relative)
