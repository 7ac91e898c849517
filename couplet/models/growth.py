"""Grow many regression trees at once, one pass over the rows for each level.

Inputs are cut into a few bins first, so a row takes about a byte for each input and
one for each bootstrap sample.  In a pass, every task counts its rows by bin for the open
nodes of all trees.  The counts of a node meet in one group, which finds the best split;
only that reaches the driver.  Time and storage therefore hardly depend on the number
of trees.

Labels are summed as whole numbers, at most 2^30 in size.  Such sums are exact in any order,
so the same rows give the same trees however they are dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows from which the bins are taken; they are many more than there are bins.
SPLIT_ROWS = 10_000
#: Counts that a task may hold in one pass.
MOST_COUNTS = 4_000_000
BITS = 30


@dataclass(frozen=True)
class TreeSpec:
    """One tree: its label, how far it grows, and what it draws.

    ``sample`` numbers the bootstrap sample (None: all rows).  Rows whose ``fold`` is
    ``unseen_fold`` take no part."""

    label: str
    depth: int
    max_leaves: int | None
    per_split: int
    seed: int
    number: int
    sample: int | None = None
    unseen_fold: int | None = None


def split_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` values that cut ``values`` into parts of about equal weight.

    Values count as equal if they are so in single precision, lest a split lies between
    results that differ by rounding only."""
    found, counts = np.unique(values[np.isfinite(values)].astype(np.float32), return_counts=True)
    if len(found) <= bins:
        last = np.arange(len(found) - 1)
    else:
        ends = counts.cumsum()
        last = np.unique(np.searchsorted(ends, ends[-1] * np.arange(1, bins) / bins))
        last = last[last < len(found) - 1]
    found = found.astype(np.float64)
    return (found[last] + found[last + 1]) / 2 if len(last) else np.empty(0)


def _open_leaves(tree: dict, depth: int, path: tuple = ()) -> Iterator[tuple[dict, tuple]]:
    """The leaves ``depth`` splits below the root that hold two rows or more, and their paths."""
    if "feature" in tree:
        for side in ("left", "right"):
            yield from _open_leaves(tree[side], depth, (*path, (tree["feature"], tree["bin"], side == "left")))
    elif len(path) == depth and tree["count"] > 1:
        yield tree, path


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _best_split(counts: np.ndarray) -> tuple:
    """Feature, bin and gain of the best split, then rows and label sum on its left and in all.

    ``counts`` has rows and label sums by feature and bin."""
    rows, sums = counts.cumsum(axis=2)
    n, s = int(rows[0, -1]), int(sums[0, -1])
    left, right = rows[:, :-1].astype(float), (n - rows[:, :-1]).astype(float)
    apart = sums[:, :-1] / np.maximum(left, 1) - (s - sums[:, :-1]) / np.maximum(right, 1)
    # Means of such whole numbers are exact to about 1e-7.
    real = (left > 0) & (right > 0) & (np.abs(apart) > 1e-6)
    gain = np.where(real, left * right / max(n, 1) * apart ** 2, 0.0)
    f, b = np.unravel_index(gain.argmax(), gain.shape)
    return int(f), int(b), float(gain[f, b]), int(rows[f, b]), int(sums[f, b]), n, s


def grow(data: DataFrame, features: list[str], specs: list[TreeSpec], *, bins: int, draws: list[Column],
         bounds: list[float], prune, id_col: str = "id") -> list[dict]:
    """The trees of ``specs`` on ``data``, as nested dictionaries.

    ``draws`` are numbers from 0 to 1, one for each bootstrap sample; a row counts as often
    as there are ``bounds`` up to its draw.  ``prune(tree, max_leaves)`` keeps the best splits.
    Rows without a label are left out of its trees."""
    labels = list(dict.fromkeys(s.label for s in specs))
    number = lambda c: F.col(c).cast("double")
    known = lambda c: F.when(~F.isnan(number(c)), number(c))
    size = data.agg(F.count(F.lit(1)).alias("n"), *[f(known(c)).alias(f"{name}{i}") for i, c in enumerate(labels)
                                                   for name, f in (("lo", F.min), ("hi", F.max))]).first()
    ranges = [(size[f"lo{i}"], size[f"hi{i}"]) for i in range(len(labels))]
    for c, (lo, _) in zip(labels, ranges):
        if lo is None:
            raise ValueError(f"no row has a value in {c}")
    scales = [2.0 ** (BITS - math.frexp(max(abs(lo), abs(hi)))[1]) for lo, hi in ranges]

    inputs = F.array(*[number(c) for c in features])
    wanted = max(SPLIT_ROWS, bins * bins) / size["n"]
    chosen = F.pmod(F.xxhash64(F.col(id_col), F.lit("splits")), F.lit(1 << 30)) < int(min(wanted, 1.0) * (1 << 30))
    sample = np.array([r[0] for r in data.where(chosen).select(inputs).collect()], float).reshape(-1, len(features))
    points = [split_points(sample[:, i], bins) for i in range(len(features))]
    usable = [i for i, p in enumerate(points) if len(p)] or [0]
    kind, n_draws = np.min_scalar_type(bins - 1).str, len(draws)

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(features))
            drawn = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), n_draws)
            binned = np.empty(x.shape, kind)
            for i, p in enumerate(points):
                binned[:, i] = np.searchsorted(p, x[:, i])
            times = np.searchsorted(bounds, drawn, side="right").astype(np.uint8)
            packed = [pa.array([row.tobytes() for row in m], pa.binary()) for m in (binned, times)]
            yield pa.RecordBatch.from_arrays([*packed, *batch.columns[2:]], ["bins", "times", *batch.schema.names[2:]])

    fold = F.col("fold") if any(s.unseen_fold is not None for s in specs) else F.lit(-1)
    rows = data.select(inputs.alias("inputs"), F.array(*draws).cast("array<double>").alias("draws"),
                       fold.cast("int").alias("fold"), *[known(c).alias(f"label{i}") for i, c in enumerate(labels)])
    kept = rows.mapInArrow(compact, "bins binary, times binary, fold int, " + ", ".join(
        f"label{i} double" for i in range(len(labels)))).persist(StorageLevel.MEMORY_AND_DISK)

    def best_splits(nodes: list[tuple[TreeSpec, tuple, list[int]]]) -> dict[int, tuple]:
        """The best split of each node, given by its tree, path and the features it may use."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [np.zeros((2, len(own), bins), np.int64) for _, _, own in nodes]
            for batch in batches:
                x, times = _matrix(batch.column(0), kind, len(features)), _matrix(batch.column(1), "u1", n_draws)
                folds = batch.column(2).to_numpy(zero_copy_only=False)
                y = [np.rint(c.to_numpy(zero_copy_only=False) * s) for c, s in zip(batch.columns[3:], scales)]
                for total, (spec, path, own) in zip(found, nodes):
                    label = y[labels.index(spec.label)]
                    inside = ~np.isnan(label)
                    if spec.sample is not None:
                        inside &= times[:, spec.sample] > 0
                    if spec.unseen_fold is not None:
                        inside &= folds != spec.unseen_fold
                    for f, b, left in path:
                        inside &= (x[:, f] <= b) == left
                    at = np.flatnonzero(inside)
                    weight = np.ones(len(at)) if spec.sample is None else times[at, spec.sample].astype(float)
                    cells = (x[np.ix_(at, own)] + np.arange(len(own)) * bins).ravel()
                    for k, values in enumerate((weight, weight * label[at])):
                        total[k] += np.bincount(cells, np.repeat(values, len(own)), len(own) * bins).reshape(
                            len(own), bins).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(nodes)), pa.int32()), pa.array(
                [total.tobytes() for total in found], pa.binary())], ["node", "counts"])

        def best(group: pd.DataFrame) -> pd.DataFrame:
            node = int(group["node"].iloc[0])
            total = sum(np.frombuffer(c, np.int64) for c in group["counts"])
            return pd.DataFrame([(node, *_best_split(total.reshape(2, -1, bins)))])

        split = "node int, f int, b int, gain double, left_n long, left_sum long, n long, sum long"
        found = kept.mapInArrow(count, "node int, counts binary").groupBy("node").applyInPandas(best, split)
        return {r[0]: tuple(r)[1:] for r in found.collect()}

    def leaf(spec: TreeSpec, n: int, total: int) -> dict:
        i = labels.index(spec.label)
        lo, hi = ranges[i]
        return {"value": min(max(total / max(n, 1) / scales[i], lo), hi), "count": float(n)}

    trees = [{"value": 0.0, "count": math.inf} for _ in specs]
    for depth in range(max(s.depth for s in specs)):
        opened = []
        for t, spec in enumerate(specs):
            if depth < spec.depth:
                for node, path in _open_leaves(trees[t], depth):
                    draw = Random(f"{spec.seed} {spec.number} {path}")
                    own = sorted(draw.sample(usable, min(spec.per_split, len(usable))))
                    opened.append((t, node, (spec, path, own)))
        step = max(1, MOST_COUNTS // (2 * bins * len(features)))
        for begin in range(0, len(opened), step):
            part = opened[begin:begin + step]
            for k, (f, b, gain, left_n, left_sum, n, total) in best_splits([p[2] for p in part]).items():
                t, node, (spec, _, own) = part[k]
                node.update(leaf(spec, n, total))
                if gain > 0:
                    node.update(feature=own[f], bin=b, threshold=float(points[own[f]][b]),
                                gain=gain / n / scales[labels.index(spec.label)] ** 2,
                                left=leaf(spec, left_n, left_sum), right=leaf(spec, n - left_n, total - left_sum))
        if not opened:
            break
        # A split that is not among the best ones by now never will be.
        trees = [prune(tree, spec.max_leaves) for tree, spec in zip(trees, specs)]
    kept.unpersist()
    return trees
