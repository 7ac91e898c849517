"""Model evaluation: contiguous folds, k-fold RMSE, grid search and a
fixed per-type baseline."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couplet.models.forest import ForestPreset, ForestSpec, fit_forests
from couplet.operators.quantiles import exact_quantiles, settled


def fold_sizes(n: int, k: int = 3) -> list[int]:
    return [n // k + (1 if f < n % k else 0) for f in range(k)]


def _ids_at(distinct: DataFrame, id_col: str, ranks: list[int]) -> list[int]:
    """The ids at these 0-based ranks.

    Sketches work on doubles, which can't tell ids beyond 2^53 apart.  Of such ids, the
    upper 32 bits are ranked first, and the lower ones among those that share them."""
    if not ranks:
        return []
    upper, lower = F.shiftright(F.col(id_col).cast("long"), 32), F.col(id_col).cast("long").bitwiseAND(0xFFFFFFFF)
    halves = distinct.select(upper.alias("upper"), lower.alias("lower"))

    def at(rows: DataFrame, half: str, wanted: list[int]) -> list[int]:
        found = exact_quantiles(rows, [], half, [0.0] * len(wanted), positions=wanted).first()
        return [found[f"q_{i}"] for i in range(len(wanted))]

    if distinct.agg(F.max(F.abs(F.col(id_col).cast("double")))).first()[0] < 2 ** 53:
        return at(distinct, id_col, ranks)
    ids = []
    for rank, high in zip(ranks, at(halves, "upper", ranks)):
        before = halves.where(F.col("upper") < high).count()
        ids.append((high << 32) + at(halves.where(F.col("upper") == high), "lower", [rank - before])[0])
    return ids


def contiguous_folds(ids: DataFrame, k: int = 3, id_col: str = "id") -> DataFrame:
    """Distinct ids in ascending order cut into ``k`` contiguous folds; the
    first ``n mod k`` folds get one extra id.

    Fold boundaries are the ids at two exact ranks, found with
    :func:`exact_quantiles`; no step orders all ids in one task."""
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return distinct.select(id_col, _fold_of(distinct, k, id_col).alias("fold"))


def _fold_of(distinct: DataFrame, k: int, id_col: str) -> Column:
    """The contiguous fold of an id among the ``distinct`` ones."""
    kept = distinct.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.count()
    sizes = fold_sizes(n, k)
    starts, acc = [], 0
    for s in sizes[:-1]:
        acc += s
        starts.append(acc)
    bounds = _ids_at(kept, id_col, [r for r in starts if r < n])
    kept.unpersist()
    fold = F.lit(len(bounds))
    for i in range(len(bounds) - 1, -1, -1):
        fold = F.when(F.col(id_col) < F.lit(bounds[i]), F.lit(i)).otherwise(fold)
    return fold.cast("int")


def fold_data(rows: DataFrame, label: str, k: int = 3, id_col: str = "id") -> DataFrame:
    """Rows with an id and a label, and their contiguous fold.

    An id's fold follows from its value, so no row is shuffled to learn it."""
    labelled = rows.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    return labelled.withColumn("fold", _fold_of(labelled.select(id_col).distinct(), k, id_col))


def _fold_scores(data: DataFrame, features: list[str], label: str, presets: list[ForestPreset],
                 k: int) -> dict[ForestPreset, list[tuple]]:
    """For each preset, (fold, held-out rows, RMSE) per fold.

    The forests of all presets and folds grow together."""
    sizes = {r["fold"]: r["n"] for r in
             data.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    scored = [f for f in range(k) if 0 < sizes.get(f, 0) < sum(sizes.values())]
    asked = [(p, f) for p in presets for f in scored]
    fits = fit_forests(data, [ForestSpec(tuple(features), label, p, "__p", unseen_fold=f) for p, f in asked],
                       oob=False) if asked else []

    def rmse(task: tuple) -> float:
        (_, f), fit = task
        err = F.col(label) - F.col("__p")
        return fit.model.transform(data.where(F.col("fold") == f)).agg(F.sqrt(F.avg(err * err))).first()[0]

    with ThreadPoolExecutor(max_workers=8) as pool:
        errors = dict(zip(asked, pool.map(rmse, zip(asked, fits))))
    return {p: [(f, sizes.get(f, 0), errors.get((p, f))) for f in range(k)] for p in presets}


def _summary(results: list[tuple]) -> tuple:
    scores = [r for _, _, r in results if r is not None]
    mean = sum(scores) / len(scores) if scores else None
    std = (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5 if scores else None
    return mean, std


def kfold_rmse(rows: DataFrame, features: list[str], label: str, preset: ForestPreset,
               k: int = 3, id_col: str = "id") -> DataFrame:
    """Per fold: rows, RMSE of the preset fitted on the other folds, and the
    mean and population deviation of the fold RMSEs on every row.

    ``rows`` holds one row per id; ids with a null label are not used."""
    data = fold_data(rows, label, k, id_col)
    results = _fold_scores(data, features, label, [preset], k)[preset]
    mean, std = _summary(results)
    return rows.sparkSession.createDataFrame(
        [(f, n, r, mean, std) for f, n, r in results],
        "fold int, rows long, rmse double, mean_rmse double, std_rmse double")


def grid_candidates(trees=(30, 40), features=(8, 16), depths=(2, 6)) -> list[tuple]:
    """Union of four grids: trees; trees x features; trees x depth; and all
    three.  Unset settings are None."""
    out = [(t, None, None) for t in trees]
    out += [(t, f, None) for t, f in product(trees, features)]
    out += [(t, None, d) for t, d in product(trees, depths)]
    out += [(t, f, d) for t, f, d in product(trees, features, depths)]
    return out


def grid_search(rows: DataFrame, features: list[str], label: str, base: ForestPreset,
                candidates: list[tuple] | None = None, k: int = 3) -> DataFrame:
    """Mean k-fold RMSE of each candidate (trees, features per split, depth);
    unset settings take ``base``.  Ranked from the lowest mean RMSE.

    Folds are assigned once.  Candidates that allow the same trees, as a leaf cap may leave a
    depth limit without effect, share their forests."""
    candidates = candidates or grid_candidates()
    data = fold_data(rows, label, k)

    def preset(trees: int | None, feats: int | None, depth: int | None) -> ForestPreset:
        own = base.with_(trees=trees, features_per_split=None if feats is None else str(feats), max_depth=depth)
        return own.with_(max_depth=own.fit_depth())

    presets = [preset(*c) for c in candidates]
    scores = _fold_scores(data, features, label, list(dict.fromkeys(presets)), k)
    results = [(*c, _summary(scores[p])[0]) for c, p in zip(candidates, presets)]
    df = rows.sparkSession.createDataFrame(results, "trees int, max_features int, max_depth int, "
                                                    "mean_rmse double")
    w = Window.orderBy(F.col("mean_rmse").asc_nulls_last(), "trees", "max_features", "max_depth")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def type_mean_baseline(train: DataFrame, target: str = "scalar_coupling_constant") -> DataFrame:
    """Errors of predicting each target by its type's mean, per type and
    overall ('ALL'), over distinct ids with a target.

    The per-type means are broadcast back to the rows while they are few, so the
    common types are never shuffled as rows."""
    rows = train.dropDuplicates(["id"]).where(F.col(target).isNotNull()).select("type", target)
    means = rows.groupBy("type").agg(F.avg(target).alias("mean_target"),
                                     F.count(F.lit(1)).alias("rows"))
    scored = rows.join(settled(means.select("type", "mean_target")), "type")
    err = F.col(target) - F.col("mean_target")
    per_type = scored.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.first("mean_target").alias("mean_target"),
        F.sum(err * err).alias("sse"), F.sum(F.abs(err)).alias("sae"),
        F.sum(target).alias("total"))
    per_type = per_type.persist(StorageLevel.MEMORY_AND_DISK)
    overall = per_type.agg(
        F.lit("ALL").alias("type"), F.sum("rows").alias("rows"),
        (F.sum("total") / F.sum("rows")).alias("mean_target"),
        F.sqrt(F.sum("sse") / F.sum("rows")).alias("rmse"),
        (F.sum("sae") / F.sum("rows")).alias("mae"))
    types = per_type.select("type", "rows", "mean_target",
                            F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
                            (F.col("sae") / F.col("rows")).alias("mae"))
    return types.unionByName(overall).select("type", F.col("rows").cast("long"),
                                             "mean_target", "rmse", "mae")
