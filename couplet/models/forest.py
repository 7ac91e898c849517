"""Random forests with a leaf cap, explicit bagging and out-of-bag scoring.

MLlib has neither a leaf cap nor an out-of-bag score, and a fit for each tree would read
and keep all rows again.  Here all trees of all forests grow together
(:mod:`couplet.models.growth`):

* **Bagging** - each tree's bootstrap sample is a Poisson(1) weight per row,
  drawn from a hash of the row id, tree number and seed.  The weight is a
  pure function of the row, so it is the same after repartitioning or on
  recomputation, and it is known again at scoring time, which gives exact
  out-of-bag predictions.
* **Leaf cap** - a tree limited to ``L`` leaves grown best-first takes the
  root split, then repeatedly the split with the largest weighted impurity
  decrease.  The best split of a node does not depend on the order in
  which nodes are grown, so growing level by level and keeping the best
  ``L - 1`` splits in that order gives the same tree.
* **Scoring** - a pruned forest is a nested ``CASE WHEN`` per tree averaged
  over trees: a plain column expression, evaluated in generated code.

Fitted trees are tiny (a few nodes), so they live on the driver as plain
dictionaries and are saved as JSON with the model.
"""

from __future__ import annotations

import heapq
from concurrent.futures import ThreadPoolExecutor
import json
import math
from dataclasses import dataclass, field, replace

from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couplet.models.growth import TreeSpec, grow


@dataclass(frozen=True)
class ForestPreset:
    """Forest settings.  ``features_per_split`` is a count as text, or
    ``"all"``, ``"sqrt"``, ``"log2"``, ``"onethird"``."""

    trees: int
    max_leaves: int | None = None
    max_depth: int | None = None
    features_per_split: str = "all"
    seed: int = 42
    max_bins: int = 32
    bootstrap: bool = True

    def fit_depth(self) -> int:
        depth = self.max_depth if self.max_depth is not None else 30
        if self.max_leaves is not None:
            depth = min(depth, max(1, self.max_leaves - 1))
        return depth

    def with_(self, **kw) -> "ForestPreset":
        return replace(self, **{k: v for k, v in kw.items() if v is not None})


# Poisson(1) cumulative probabilities P(K <= k) for k = 0..11; a uniform draw
# below the k-th bound gives weight k.
def _poisson_bounds(kmax: int = 11) -> list[float]:
    out, total, term = [], 0.0, math.exp(-1.0)
    for k in range(kmax + 1):
        total += term
        out.append(total)
        term /= (k + 1)
    return out


POISSON_BOUNDS = _poisson_bounds()


def bootstrap_draw(id_col: str, tree: int, seed: int) -> Column:
    """A number from 0 to 1 that decides how often a tree's bootstrap sample holds a row."""
    h = F.xxhash64(F.col(id_col), F.lit(tree), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def bootstrap_weight(id_col: str, tree: int, seed: int) -> Column:
    """Poisson(1) multiplicity of a row in one tree's bootstrap sample."""
    u = bootstrap_draw(id_col, tree, seed)
    expr = F.lit(len(POISSON_BOUNDS)).cast("double")
    for k in range(len(POISSON_BOUNDS) - 1, -1, -1):
        expr = F.when(u < F.lit(POISSON_BOUNDS[k]), F.lit(float(k))).otherwise(expr)
    return expr


# ------------------------------------------------------------------ trees

def _improvement(node: dict) -> float:
    return node["gain"] * node["count"]


def prune(tree: dict, max_leaves: int | None) -> dict:
    """Keep the best-first ``max_leaves - 1`` splits; other nodes become leaves."""
    if max_leaves is None:
        return tree
    keep: set[int] = set()
    heap: list[tuple[float, int, dict]] = []
    counter = 0
    if "feature" in tree:
        heapq.heappush(heap, (-_improvement(tree), counter, tree))
    leaves = 1
    while heap and leaves < max_leaves:
        _, _, node = heapq.heappop(heap)
        keep.add(id(node))
        leaves += 1
        for child in (node["left"], node["right"]):
            if "feature" in child:
                counter += 1
                heapq.heappush(heap, (-_improvement(child), counter, child))

    def copy(node: dict) -> dict:
        base = {"value": node["value"], "count": node["count"]}
        if id(node) in keep:
            base.update({k: node[k] for k in ("feature", "bin", "threshold", "gain")})
            base["left"], base["right"] = copy(node["left"]), copy(node["right"])
        return base

    return copy(tree)


def leaves(tree: dict) -> int:
    return 1 if "feature" not in tree else leaves(tree["left"]) + leaves(tree["right"])


def tree_expression(tree: dict, features: list[str]) -> Column:
    """The tree as a nested ``CASE WHEN``; ``x <= threshold`` goes left."""
    if "feature" not in tree:
        return F.lit(tree["value"])
    return F.when(F.col(features[tree["feature"]]) <= F.lit(tree["threshold"]),
                  tree_expression(tree["left"], features)).otherwise(
        tree_expression(tree["right"], features))


def forest_expression(trees: list[dict], features: list[str]) -> Column:
    total = tree_expression(trees[0], features)
    for t in trees[1:]:
        total = total + tree_expression(t, features)
    return total / F.lit(float(len(trees)))


def importances(trees: list[dict], n_features: int) -> list[float]:
    """Mean over trees of each feature's share of the tree's total weighted
    impurity decrease; sums to 1 (or 0 when no tree splits)."""
    acc = [0.0] * n_features
    for tree in trees:
        per = [0.0] * n_features

        def visit(node):
            if "feature" in node:
                per[node["feature"]] += _improvement(node)
                visit(node["left"])
                visit(node["right"])
        visit(tree)
        s = sum(per)
        if s > 0:
            for i in range(n_features):
                acc[i] += per[i] / s
    total = sum(acc)
    return [a / total if total > 0 else 0.0 for a in acc]


# ------------------------------------------------------------------ model

class ForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted, pruned forest: ``transform`` adds ``predictionCol``, the mean
    of the trees' outputs, computed from the named feature columns."""

    featuresCols = Param(Params._dummy(), "featuresCols", "feature columns in model order",
                         typeConverter=TypeConverters.toListString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column",
                          typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label the forest was fitted on",
                     typeConverter=TypeConverters.toString)
    treesJson = Param(Params._dummy(), "treesJson", "pruned trees as JSON",
                      typeConverter=TypeConverters.toString)

    def __init__(self, featuresCols=None, predictionCol="prediction", labelCol="label",
                 trees=None):
        super().__init__()
        self._setDefault(featuresCols=[], predictionCol="prediction", labelCol="label",
                         treesJson="[]")
        self._set(featuresCols=list(featuresCols or []), predictionCol=predictionCol,
                  labelCol=labelCol)
        if trees is not None:
            self._set(treesJson=json.dumps(trees))

    def trees(self) -> list[dict]:
        return json.loads(self.getOrDefault(self.treesJson))

    def features(self) -> list[str]:
        return self.getOrDefault(self.featuresCols)

    def prediction_col(self) -> str:
        return self.getOrDefault(self.predictionCol)

    def label_col(self) -> str:
        return self.getOrDefault(self.labelCol)

    def expression(self) -> Column:
        return forest_expression(self.trees(), self.features())

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.prediction_col(), self.expression())

    def feature_importances(self) -> list[float]:
        return importances(self.trees(), len(self.features()))


@dataclass
class ForestFit:
    """A fitted forest and what the fit measured."""

    model: ForestModel
    preset: ForestPreset
    rows_fitted: int = 0
    oob: dict = field(default_factory=dict)


def _per_split(preset: ForestPreset, n_features: int) -> int:
    """How many features a split considers."""
    s = preset.features_per_split
    named = {"all": n_features, "sqrt": math.ceil(math.sqrt(n_features)), "onethird": math.ceil(n_features / 3),
             "log2": math.ceil(math.log2(n_features))}
    return max(1, min(named[s] if s in named else int(s), n_features))


#: Rows that all running fits may hold together, where one fit alone doesn't exceed them.
ROWS_AT_ONCE = 30_000_000


def fits_at_once(rows: int, most: int) -> int:
    """How many fits on ``rows`` rows to run side by side.

    Every running fit keeps its rows in a compact form, in memory and then on disk.  Small
    fits leave a cluster idle unless several run at once; a large one fills it alone."""
    return max(1, min(most, ROWS_AT_ONCE // max(rows, 1)))


@dataclass(frozen=True)
class ForestSpec:
    """What one forest learns: its inputs, label, preset and output column.  Rows whose
    ``fold`` is ``unseen_fold`` take no part."""

    features: tuple[str, ...]
    label: str
    preset: ForestPreset
    prediction_col: str = "prediction"
    unseen_fold: int | None = None


def fit_forests(data: DataFrame, specs: list[ForestSpec], *, id_col: str = "id",
                oob: bool = True, parallelism: int = 8) -> list[ForestFit]:
    """Fit several forests on the same rows.

    ``data`` holds ``id_col``, the feature columns and the labels.  Forests with the same
    features grow together, and a tree that several of them have in common grows once.
    Each forest uses the rows with a non-null label.  With ``oob=True`` the out-of-bag
    R-squared is measured, up to ``parallelism`` forests at once."""
    planned = [[TreeSpec(s.label, s.preset.fit_depth(), s.preset.max_leaves, _per_split(s.preset, len(s.features)),
                         s.preset.seed, t, t if s.preset.bootstrap else None, s.unseen_fold)
                for t in range(s.preset.trees)] for s in specs]
    grown: dict[tuple, dict] = {}
    for features, bins in dict.fromkeys((s.features, s.preset.max_bins) for s in specs):
        trees = list(dict.fromkeys(t for s, own in zip(specs, planned) for t in own
                                   if (s.features, s.preset.max_bins) == (features, bins)))
        samples = list(dict.fromkeys((t.sample, t.seed) for t in trees if t.sample is not None))
        numbered = [t if t.sample is None else replace(t, sample=samples.index((t.sample, t.seed))) for t in trees]
        found = grow(data, list(features), numbered, bins=bins, id_col=id_col, prune=prune, bounds=POISSON_BOUNDS,
                     draws=[bootstrap_draw(id_col, t, seed) for t, seed in samples])
        grown.update({(features, bins, t): tree for t, tree in zip(trees, found)})

    def measured(i: int) -> ForestFit:
        spec, preset = specs[i], specs[i].preset
        trees = [grown[spec.features, preset.max_bins, t] for t in planned[i]]
        fit = ForestFit(ForestModel(list(spec.features), spec.prediction_col, spec.label, trees), preset)
        rows = data.where(F.col(spec.label).isNotNull())
        if spec.unseen_fold is not None:
            rows = rows.where(F.col("fold") != spec.unseen_fold)
        if oob and preset.bootstrap:
            fit.oob = oob_score(rows, fit.model, preset, id_col)
            fit.rows_fitted = fit.oob["rows"]
        else:
            fit.rows_fitted = rows.count()
        return fit

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(measured, range(len(specs))))


def fit_forest(data: DataFrame, features: list[str], label: str, preset: ForestPreset, *,
               prediction_col: str = "prediction", id_col: str = "id",
               oob: bool = True, parallelism: int = 8) -> ForestFit:
    """Fit one forest; see :func:`fit_forests`."""
    spec = ForestSpec(tuple(features), label, preset, prediction_col)
    return fit_forests(data, [spec], id_col=id_col, oob=oob, parallelism=parallelism)[0]


def oob_score(rows: DataFrame, model: ForestModel, preset: ForestPreset,
              id_col: str = "id") -> dict:
    """Out-of-bag R-squared: each row predicted by the mean of the trees
    whose bootstrap weight for it is 0; rows in every sample are left out.
    One aggregate over the fitted rows."""
    trees, feats, label = model.trees(), model.features(), model.label_col()
    total, votes = F.lit(0.0), F.lit(0)
    for t, tree in enumerate(trees):
        out = bootstrap_draw(id_col, t, preset.seed) < POISSON_BOUNDS[0]
        total = total + F.when(out, tree_expression(tree, feats)).otherwise(F.lit(0.0))
        votes = votes + F.when(out, F.lit(1)).otherwise(F.lit(0))
    scored = rows.select(F.col(label).alias("y"), total.alias("s"), votes.alias("k"))
    in_oob = F.col("k") > 0
    y = F.when(in_oob, F.col("y"))
    err = F.when(in_oob, F.col("y") - F.col("s") / F.col("k"))
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.count(y).alias("m"),
                   F.sum(err * err).alias("sse"), F.var_pop(y).alias("var")).collect()[0]
    n, m = r["n"], r["m"]
    r2 = None
    if m and r["var"]:
        r2 = 1.0 - r["sse"] / (r["var"] * m)
    return {"rows": n, "oob_rows": m, "coverage": (m / n) if n else None, "oob_r2": r2}
