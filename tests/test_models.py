"""Forest and stacked-model laws: leaf caps, prediction ranges, out-of-bag
coverage, importances, save and load, folds and held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from couplet import jobs
from couplet.models.evaluate import contiguous_folds, fold_sizes, grid_candidates
from couplet.models.forest import ForestPreset, bootstrap_weight, fit_forest, leaves
from couplet.models.registry import FeatureSet
from couplet.models.stacking import COMPONENTS, PRESETS, important_features


def test_leaf_cap_keeps_best_first_splits(spark):
    df = spark.createDataFrame([(i, float(i), float(y)) for i, y in
                                enumerate([0, 0, 1, 1, 10, 10, 14, 14])],
                               "id long, x double, y double")
    fit = fit_forest(df, ["x"], "y", ForestPreset(trees=1, max_leaves=3, bootstrap=False),
                     oob=False)
    preds = [r.prediction for r in fit.model.transform(df).orderBy("id").collect()]
    assert preds == [0.5, 0.5, 0.5, 0.5, 10.0, 10.0, 14.0, 14.0]


def test_bootstrap_weights_are_poisson_and_stable(spark):
    df = spark.range(20000).select(bootstrap_weight("id", 3, 42).alias("w"))
    stats = df.agg(F.avg("w"), F.var_pop("w"), F.avg((F.col("w") == 0).cast("double"))).collect()[0]
    assert abs(stats[0] - 1.0) < 0.03 and abs(stats[1] - 1.0) < 0.05
    assert abs(stats[2] - 0.3679) < 0.02
    again = spark.range(20000).repartition(7).select("id", bootstrap_weight("id", 3, 42).alias("w"))
    first = spark.range(20000).select("id", bootstrap_weight("id", 3, 42).alias("w"))
    assert again.exceptAll(first).count() == 0


def test_contiguous_folds_sizes(spark):
    ids = spark.createDataFrame([(i,) for i in (9, 3, 5, 1, 7, 11, 13)], "id long")
    folds = [r.fold for r in contiguous_folds(ids).orderBy("id").collect()]
    assert folds == [0, 0, 0, 1, 1, 2, 2]
    assert fold_sizes(7) == [3, 2, 2]


def test_grid_has_eighteen_candidates():
    assert len(grid_candidates()) == 18


def test_important_features_filter_and_order(spark):
    imp = spark.createDataFrame([("a", 60.0), ("b", 1.5), ("c", 38.5)],
                                "feature string, importance double")
    rows = important_features(imp).collect()
    assert [(r["rank"], r.feature) for r in rows] == [(1, "c"), (2, "a")]


@pytest.fixture(scope="module")
def fitted(spark, data_dir, tmp_path_factory):
    fs = FeatureSet(spark, f"{data_dir}/sf0.001", store_root=str(tmp_path_factory.mktemp("store")))
    return fs, fs.stacked


def test_presets_and_laws(fitted):
    fs, fit = fitted
    scored = fit.train_scored
    for name in COMPONENTS + ["final"]:
        model = fit.fits[name].model
        preset = PRESETS[name]
        assert len(model.trees()) == preset.trees
        assert all(leaves(t) <= preset.max_leaves for t in model.trees())
        label = model.label_col()
        pred = model.prediction_col()
        r = scored.where(F.col(label).isNotNull()).agg(
            F.min(label), F.max(label), F.min(pred), F.max(pred),
            F.sqrt(F.avg((F.col(label) - F.col(pred)) ** 2)), F.stddev_pop(label)).collect()[0]
        assert r[0] - 1e-9 <= r[2] and r[3] <= r[1] + 1e-9
        assert r[4] < r[5]
        oob = fit.fits[name].oob
        assert 0 < oob["coverage"] <= 1 and oob["oob_r2"] <= 1
    assert scored.select("prediction").distinct().count() <= 16
    imp = fit.fits["final"].model.feature_importances()
    assert abs(sum(imp) - 1.0) < 1e-9 and sum(1 for v in imp if v > 0) <= 6


def test_no_true_component_reaches_the_inputs(fitted):
    _, fit = fitted
    feats = set(fit.fits["final"].model.features())
    assert not feats & {"fc", "sd", "pso", "dso", "scalar_coupling_constant"}
    for c in COMPONENTS:
        assert not set(fit.fits[c].model.features()) & {"fc", "sd", "pso", "dso"}


def test_saved_model_scores_the_same(fitted, tmp_path):
    from couplet.plans.scoring import load_model, predict, save_model
    fs, fit = fitted
    path = save_model(fit.pipeline, str(tmp_path / "model"))
    before = predict(fit.pipeline, fs.test_features)
    after = predict(load_model(path), fs.test_features).withColumnRenamed("prediction", "p2")
    joined = before.join(after, "id", "full")
    assert joined.where(~F.col("prediction").eqNullSafe(F.col("p2"))).count() == 0
    assert joined.count() == fs.tables.test.select("id").distinct().count()


def test_roomier_forest_beats_the_mean_on_held_out_molecules(spark, data_dir, tmp_path):
    fs = FeatureSet(spark, f"{data_dir}/sf0.01", store_root=str(tmp_path / "store"))
    molecules = fs.tables.train.select("id", "molecule_name").dropDuplicates(["id"])
    rows = (fs.scaled_train.dropDuplicates(["id"]).where(F.col("fc").isNotNull())
            .join(molecules, "id"))
    held = F.abs(F.xxhash64("molecule_name")) % 5 == 0
    train, test = rows.where(~held), rows.where(held)
    from couplet.plans.features import MODEL_INPUTS
    preset = ForestPreset(trees=10, max_depth=6, features_per_split="onethird")
    model = fit_forest(train, MODEL_INPUTS, "fc", preset, oob=False).model
    mean = train.agg(F.avg("fc")).collect()[0][0]
    r = model.transform(test).agg(
        F.avg((F.col("fc") - F.col("prediction")) ** 2),
        F.avg((F.col("fc") - F.lit(mean)) ** 2)).collect()[0]
    assert r[0] < 0.5 * r[1]


def test_submission_covers_every_template_id(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = jobs.submission_export(spark, root)
    template = spark.read.parquet(f"{root}/sample_submission.parquet")
    assert out.count() == template.count()
    assert out.select("id").distinct().count() == template.count()
    test_ids = spark.read.parquet(f"{root}/test.parquet").select("id").distinct()
    missing = out.join(test_ids, "id", "left_anti")
    assert missing.where(F.col("scalar_coupling_constant").isNotNull()).count() == 0


def test_errors_by_type_average_log_mae_over_types(fitted):
    import math
    from couplet.models.stacking import errors_by_type
    fs, fit = fitted
    rows = {r.type: r for r in errors_by_type(fit, fs.tables.train).collect()}
    per = [r for t, r in rows.items() if t != "ALL"]
    assert abs(rows["ALL"].log_mae - sum(r.log_mae for r in per) / len(per)) < 1e-9
    assert rows["ALL"].rows == sum(r.rows for r in per)
    assert all(abs(r.log_mae - math.log(max(r.mae, 1e-9))) < 1e-9 for r in per)


def test_per_split_statistics_scale_test_with_its_own_values(spark, data_dir, tmp_path):
    from couplet.plans.features import MODEL_INPUTS
    fs = FeatureSet(spark, f"{data_dir}/sf0.001", store_root=str(tmp_path / "store"),
                    per_split_stats=True)
    scaled = fs.scaled_test
    r = scaled.agg(*[F.avg(c).alias(c) for c in MODEL_INPUTS[:5]]).collect()[0]
    assert all(abs(r[c]) < 1e-9 for c in MODEL_INPUTS[:5])
    preds = fs.stacked_test.select("id", "prediction")
    assert preds.where(F.col("prediction").isNull()).count() == 0
    assert preds.select("id").distinct().count() == fs.tables.test.select("id").distinct().count()


def test_metrics_are_written_beside_the_model(fitted, tmp_path):
    fs, _ = fitted
    folder = fs.save_metrics(str(tmp_path / "metrics"))
    spark = fs.spark
    cv = spark.read.parquet(f"{folder}/kfold_fc").orderBy("fold").collect()
    assert [r.fold for r in cv] == [0, 1, 2] and all(r.rmse > 0 for r in cv)
    assert abs(cv[0].mean_rmse - sum(r.rmse for r in cv) / 3) < 1e-9
    assert spark.read.parquet(f"{folder}/oob_r2").count() == 5
    assert spark.read.parquet(f"{folder}/kfold_final").count() == 3


def test_fewer_fits_run_at_once_on_large_tables():
    from couplet.models.forest import ROWS_AT_ONCE, fits_at_once
    assert fits_at_once(0, 8) == fits_at_once(100_000, 8) == 8
    assert fits_at_once(ROWS_AT_ONCE // 2, 8) == 2 and fits_at_once(10 * ROWS_AT_ONCE, 8) == 1


def test_one_row_for_each_id_without_shuffling_the_others(spark, monkeypatch):
    from couplet.models import stacking
    rows = spark.createDataFrame([(i % 50 if i < 53 else i, float(i % 50)) for i in range(80)] + [(None, 1.0)] * 2,
                                 "id long, v double")
    wanted = sorted(rows.distinct().select(F.coalesce("id", F.lit(-1))).distinct().toPandas().iloc[:, 0])
    few = stacking.distinct_rows(rows)
    assert "hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(stacking, "MOST_REPEATS", 1)
    for found in (few, stacking.distinct_rows(rows)):
        assert sorted(found.select(F.coalesce("id", F.lit(-1))).toPandas().iloc[:, 0]) == wanted


def test_folds_are_told_without_shuffling_rows(spark):
    from couplet.models.evaluate import fold_data
    rows = spark.range(90).withColumn("y", F.when(F.col("id") < 60, F.col("id") * 1.0))
    data = fold_data(rows, "y")
    assert "Join" not in data._jdf.queryExecution().executedPlan().toString()
    assert {(r.fold, r["count"]) for r in data.groupBy("fold").count().collect()} == {(0, 20), (1, 20), (2, 20)}


def test_trees_grow_together_and_alike_however_rows_are_dealt_out(spark):
    rows = spark.range(3000).select("id", *[(F.xxhash64("id", F.lit(i)) % 1000 / 7.0).alias(f"x{i}") for i in range(4)])
    rows = rows.withColumn("y", F.when(F.col("id") % 50 > 0, F.col("x1") * 0.3 + F.abs("x2") * 0.1))
    jobs_of = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)

    def fitted(data, trees):
        before = jobs_of()
        fit = fit_forest(data, ["x0", "x1", "x2", "x3"], "y", ForestPreset(trees=trees, max_leaves=4), oob=True)
        return fit, jobs_of() - before

    (one, few), (same, _), (_, many) = (fitted(rows.repartition(3), 2), fitted(rows.repartition(7, "x0"), 2),
                                        fitted(rows.repartition(3), 12))
    assert one.model.trees() == same.model.trees() and all(leaves(t) == 4 for t in one.model.trees())
    assert many == few and one.oob["oob_r2"] > 0.3


def test_candidates_that_allow_the_same_trees_share_their_forests(spark):
    from couplet.models.evaluate import grid_search
    rows = spark.range(600).select("id", (F.xxhash64("id") % 100 / 1.0).alias("a"), (F.col("id") % 7 / 1.0).alias("b"))
    rows = rows.withColumn("y", F.col("a") + F.col("b"))
    jobs_so_far = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)

    def searched(candidates):
        before = jobs_so_far()
        found = grid_search(rows, ["a", "b"], "y", ForestPreset(trees=2, max_leaves=3, max_depth=6), candidates)
        return found, jobs_so_far() - before

    _, alone = searched([(3, None, None)])
    found, together = searched([(3, None, None), (3, None, 2), (3, None, 6), (4, 1, 1)])
    ranked = found.orderBy("rank").collect()
    errors = {(r.trees, r.max_features, r.max_depth): r.mean_rmse for r in ranked}
    assert errors[3, None, None] == errors[3, None, 2] == errors[3, None, 6] > 0
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4] and [r.mean_rmse for r in ranked] == sorted(errors.values())
    assert together < 3 * alone
