"""Stacked regression: four component forests, then a final forest.

The component forests (``fc``, ``sd``, ``pso``, ``dso``) predict the four
parts of the coupling constant from the 51 scaled inputs.  Their
predictions are appended as four more inputs, all 55 columns are
standardised again on train, and a final forest predicts the constant.

Train rows get in-sample component predictions, never the true
components, so the final forest sees inputs of the same kind at fit and
score time.  Because those predictions are in-sample, cross-validated
errors of the final forest are optimistic.

The fitted model is one ``PipelineModel``: type codes, fill values,
medians, scaler, the four component forests, the re-scaler and the final
forest.  It turns pair features into a ``prediction`` column with
projections only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.models.forest import ForestFit, ForestPreset, ForestSpec, fit_forest, fit_forests
from couplet.models.stages import Standardizer
from couplet.plans.features import MODEL_INPUTS, TARGET
from couplet.session import checkpoint_dir

COMPONENTS = ["fc", "sd", "pso", "dso"]
PREDICTIONS = [f"{c}_pred" for c in COMPONENTS]
STACKED_INPUTS = MODEL_INPUTS + PREDICTIONS

# Forest presets: trees, leaf cap, depth limit and features per split; all
# bootstrapped with seed 42.
PRESETS: dict[str, ForestPreset] = {
    "fc": ForestPreset(trees=20, max_leaves=3, max_depth=6, features_per_split="7"),
    "sd": ForestPreset(trees=7, max_leaves=3, max_depth=8, features_per_split="5"),
    "pso": ForestPreset(trees=7, max_leaves=3, max_depth=5, features_per_split="5"),
    "dso": ForestPreset(trees=5, max_leaves=3, max_depth=5, features_per_split="all"),
    "final": ForestPreset(trees=2, max_leaves=4, max_depth=2, features_per_split="2"),
}
LABELS = {"fc": "fc", "sd": "sd", "pso": "pso", "dso": "dso", "final": TARGET}
MODELS = ["fc", "sd", "pso", "dso", "final"]


#: Repeated ids that every task may hold.
MOST_REPEATS = 1_000_000


def distinct_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with one row for each id.

    Only ids are shuffled to find those that repeat.  While they are few, one row of each is
    stored, and the other rows stay where they are and cost no more than their source.
    Otherwise all rows are dealt and sorted by id, and kept."""
    checkpoint_dir(rows.sparkSession)
    repeated = rows.groupBy("id").count().where("count > 1").select(F.col("id").alias("__id")).checkpoint()
    found = repeated.count()
    if found == 0:
        return rows
    if found > MOST_REPEATS:
        return rows.dropDuplicates(["id"]).sortWithinPartitions("id").persist(StorageLevel.MEMORY_AND_DISK)
    match = F.col("id").eqNullSafe(F.col("__id"))
    firsts = rows.join(F.broadcast(repeated), match, "left_semi").dropDuplicates(["id"]).sortWithinPartitions("id")
    return rows.join(F.broadcast(repeated), match, "left_anti").unionByName(firsts.checkpoint())


@dataclass
class StackedFit:
    pipeline: PipelineModel
    fits: dict[str, ForestFit]
    train_scored: DataFrame
    final_inputs: DataFrame
    extras: dict = field(default_factory=dict)

    def forest(self, name: str):
        return self.fits[name].model

    def release(self) -> None:
        """Drop the rows kept for the fit, if any; ``train_scored`` is then computed anew."""
        self.extras["rows"].unpersist()


def fit_stacked(scaled_train: DataFrame, front_stages: list,
                presets: dict[str, ForestPreset] | None = None,
                oob: bool = True, unique: bool = False) -> StackedFit:
    """Fit the four component forests and the final forest.

    ``scaled_train`` holds ``id``, the 51 scaled inputs and the targets;
    exact repeats are removed here (see :func:`distinct_rows`), unless ids are ``unique``:
    such rows are kept in their order for the fit.  What is computed from the rows, such as
    predictions and stacked inputs, is cheap and never kept.  ``front_stages`` are the fitted
    preparation stages (codes, fill, medians, scaler) that go first in the
    returned pipeline."""
    presets = {**PRESETS, **(presets or {})}
    rows = scaled_train.select("id", *MODEL_INPUTS, TARGET, *COMPONENTS)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK) if unique else distinct_rows(rows)
    specs = [ForestSpec(tuple(MODEL_INPUTS), c, presets[c], f"{c}_pred") for c in COMPONENTS]
    fits: dict[str, ForestFit] = dict(zip(COMPONENTS, fit_forests(rows, specs, oob=oob)))
    stacked = rows
    for c in COMPONENTS:
        stacked = fits[c].model.transform(stacked)
    rescaler = Standardizer(inputCols=STACKED_INPUTS).fit(stacked)
    raw = {f"__raw_{p}": F.col(p) for p in PREDICTIONS}
    final_inputs = rescaler.transform(stacked.withColumns(raw))
    fits["final"] = fit_forest(final_inputs.drop(*raw), STACKED_INPUTS, TARGET, presets["final"],
                               prediction_col="prediction", oob=oob)
    pipeline = PipelineModel(stages=[*front_stages, *[fits[c].model for c in COMPONENTS],
                                     rescaler, fits["final"].model])
    scored = _with_raw_predictions(fits["final"].model.transform(final_inputs))
    return StackedFit(pipeline, fits, scored, final_inputs.drop(*raw), {"rescaler": rescaler, "rows": rows})


def _with_raw_predictions(df: DataFrame) -> DataFrame:
    """Swap the re-scaled component predictions for the raw ones."""
    return df.drop(*PREDICTIONS).withColumnsRenamed({f"__raw_{p}": p for p in PREDICTIONS})


def score_scaled(pipeline: PipelineModel, scaled: DataFrame,
                 refit_rescaler: bool = False) -> DataFrame:
    """Rows already median-filled and scaled, with the raw component
    predictions ``fc_pred`` .. ``dso_pred`` and the final ``prediction``.

    ``refit_rescaler`` standardises the 55 stacked inputs with statistics of
    these rows instead of the fitted train statistics."""
    stages = pipeline.stages
    out = scaled
    for stage in stages[4:8]:
        out = stage.transform(out)
    rescaler = Standardizer(inputCols=STACKED_INPUTS).fit(out) if refit_rescaler else stages[8]
    out = out.withColumns({f"__raw_{p}": F.col(p) for p in PREDICTIONS})
    out = stages[9].transform(rescaler.transform(out))
    return _with_raw_predictions(out)


def fit_report(fit: StackedFit) -> DataFrame:
    """One row per model: label, trees, leaf cap, rows fitted, training RMSE."""
    scored = fit.train_scored
    aggs = []
    for m in MODELS:
        label, pred = LABELS[m], ("prediction" if m == "final" else f"{m}_pred")
        err = F.when(F.col(label).isNotNull(), F.col(label) - F.col(pred))
        aggs += [F.sqrt(F.avg(err * err)).alias(f"rmse_{m}")]
    row = scored.agg(*aggs).collect()[0]
    spark = scored.sparkSession
    data = [(m, LABELS[m], fit.fits[m].preset.trees, fit.fits[m].preset.max_leaves,
             int(fit.fits[m].rows_fitted), row[f"rmse_{m}"]) for m in MODELS]
    return spark.createDataFrame(data, "model string, label string, trees int, max_leaves int, "
                                       "rows_fitted long, train_rmse double")


def training_errors(fit: StackedFit) -> DataFrame:
    """Rows, RMSE and MAE of each forest against its own label, one pass."""
    scored = fit.train_scored
    aggs = []
    for m in MODELS:
        label, pred = LABELS[m], ("prediction" if m == "final" else f"{m}_pred")
        err = F.when(F.col(label).isNotNull(), F.col(label) - F.col(pred))
        aggs += [F.count(err).alias(f"n_{m}"), F.sqrt(F.avg(err * err)).alias(f"rmse_{m}"),
                 F.avg(F.abs(err)).alias(f"mae_{m}")]
    row = scored.agg(*aggs).collect()[0]
    return scored.sparkSession.createDataFrame(
        [(m, row[f"n_{m}"], row[f"rmse_{m}"], row[f"mae_{m}"]) for m in MODELS],
        "model string, rows long, rmse double, mae double")


def oob_report(fit: StackedFit) -> DataFrame:
    spark = fit.train_scored.sparkSession
    rows = []
    for m in MODELS:
        o = fit.fits[m].oob
        rows.append((m, o.get("oob_rows"), o.get("coverage"), o.get("oob_r2")))
    return spark.createDataFrame(rows, "model string, oob_rows long, coverage double, "
                                       "oob_r2 double")


def importance_table(fit: StackedFit) -> DataFrame:
    """Each final-model input's share of impurity decrease, in percent."""
    model = fit.fits["final"].model
    imp = model.feature_importances()
    return fit.train_scored.sparkSession.createDataFrame(
        [(f, 100.0 * v) for f, v in zip(model.features(), imp)],
        "feature string, importance double")


def important_features(importance: DataFrame, threshold: float = 1.5, keep: int = 40,
                       ascending: bool = True) -> DataFrame:
    """Features above ``threshold`` percent, ranked by importance (ties by
    name), first ``keep`` kept."""
    from pyspark.sql import Window
    order = F.col("importance").asc() if ascending else F.col("importance").desc()
    kept = importance.where(F.col("importance") > threshold).orderBy(order, "feature").limit(keep)
    w = Window.orderBy(order, F.col("feature"))
    return kept.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def errors_by_type(fit: StackedFit, train: DataFrame, floor: float = 1e-9) -> DataFrame:
    """Final model's in-sample error per coupling type: rows, MAE and log
    MAE; an 'ALL' row holds all rows, the overall MAE and the mean of the
    per-type log MAE (each type weighs the same, however common).

    ``train`` supplies each id's type; one aggregate, no skewed join (ids
    are unique on both sides)."""
    types = train.select("id", "type").dropDuplicates(["id"])
    scored = fit.train_scored.where(F.col(TARGET).isNotNull()).select(
        "id", F.abs(F.col(TARGET) - F.col("prediction")).alias("err"))
    per = scored.join(types, "id").groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("err").alias("mae"))
    per = per.select("type", "rows", "mae",
                     F.log(F.greatest(F.col("mae"), F.lit(floor))).alias("log_mae"))
    overall = per.agg(F.lit("ALL").alias("type"), F.sum("rows").alias("rows"),
                      (F.sum(F.col("mae") * F.col("rows")) / F.sum("rows")).alias("mae"),
                      F.avg("log_mae").alias("log_mae"))
    return per.unionByName(overall).select("type", F.col("rows").cast("long"), "mae", "log_mae")
