"""Entry points: one function per job, each taking a session and the folder
that holds the source tables and returning a DataFrame.

These are thin compositions of the plans; the work is described in each
plan's module.  Jobs that need a fitted model share one fit per session and
folder (see :mod:`couplet.models.registry`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couplet.operators.joins import (attach_endpoints, load_test_pairs, load_train_pairs,
                                     pairs_of_both_splits)
from couplet.plans import features as feat
from couplet.sources.tables import Tables

PAIR_ID_COLS = ["id", "molecule_name", "atom_index_0", "atom_index_1", "type", "dist"]


def loaded_train(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load_train_pairs(t.train, t.contributions, t.structures)


def loaded_test(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return load_test_pairs(t.test, t.structures)


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the shared folder, for jobs that read them often."""
    from couplet.plans.scoring import run_folder
    path = run_folder(rows.sparkSession, "pairs")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _pair_features(spark: SparkSession, root: str, split: str, specs=None) -> DataFrame:
    """Pair features of ``split``.  Statistics read the loaded pairs often, so these are
    stored, and dealt out by molecule to join in place."""
    from couplet.operators.skew import JOIN_IN_PLACE, apart, together
    from couplet.session import session_with
    t = Tables(session_with(spark, JOIN_IN_PLACE), root)
    tables, load = {"train": ([t.train, t.contributions, t.structures], load_train_pairs),
                    "test": ([t.test, t.structures], load_test_pairs)}[split]
    usual, *large = apart(tables, feat.M)
    parts = [(together([_stored(load(*together(usual, feat.M)))], feat.M)[0], usual[0])]
    return feat.features_of_parts(parts + [(_stored(load(*part)), part[0]) for part in large], specs)


# ---------------------------------------------------------------- joins

def join_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Train pairs with their four target components (left join)."""
    from couplet.operators.joins import attach_contributions
    t = Tables(spark, root)
    return attach_contributions(t.train, t.contributions)


def join_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Train and test pairs with both atoms' element and coordinates."""
    t = Tables(spark, root)
    return attach_endpoints(pairs_of_both_splits(t.train, t.test), t.structures)


def load_train(spark: SparkSession, root: str) -> DataFrame:
    """Loaded train: components and both atoms attached (18 columns)."""
    return loaded_train(spark, root)


def load_test(spark: SparkSession, root: str) -> DataFrame:
    """Loaded test: both atoms attached (13 columns)."""
    return loaded_test(spark, root)


# ---------------------------------------------------------------- geometry

def pair_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance between the two atoms of every train and test pair."""
    pairs = feat.with_distance(join_endpoints(spark, root))
    return pairs.select("split", "id", "dist")


def axis_squared_distance(spark: SparkSession, root: str) -> DataFrame:
    """Squared coordinate differences per axis for every train and test pair."""
    from couplet.functions.geometry import axis_squared_distance as sq
    pairs = join_endpoints(spark, root)
    return pairs.select("split", "id", sq("x_0", "x_1").alias("dist_x"),
                        sq("y_0", "y_1").alias("dist_y"), sq("z_0", "z_1").alias("dist_z"))


# ---------------------------------------------------------------- group statistics

def source_distance_slice(spark: SparkSession, root: str) -> DataFrame:
    """Each train pair's distance compared with the other pairs sharing its
    first atom: mean, max, min and std with differences and ratios."""
    t = Tables(spark, root)
    pairs = _stored(feat.with_distance(attach_endpoints(t.train, t.structures)).select(
        "id", "molecule_name", "atom_index_0", "atom_index_1", "dist"))
    specs = [s for s in feat.PAIR_STATS if s.keys == feat.K_A0 and s.value == "dist"]
    from couplet.operators.group_stats import attach_group_stats
    out = attach_group_stats(pairs, specs, key_source=t.train)
    return out.select("id", "molecule_name", "atom_index_0", "atom_index_1", "dist",
                      *feat.stat_columns(specs))


def _train_stats(spark: SparkSession, root: str, keys, values=None) -> DataFrame:
    specs = [s for s in feat.PAIR_STATS if s.keys in keys
             and (values is None or s.value in values)]
    out = _pair_features(spark, root, "train", specs)
    return out.select(*PAIR_ID_COLS, *feat.stat_columns(specs))


def molecule_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per molecule: pair count and mean, min, max of distance, on each pair."""
    return _train_stats(spark, root, [feat.K_MOL])


def endpoint_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many pairs share each pair's first atom and its second atom."""
    specs = [s for s in feat.PAIR_STATS if s.stat == "count" and s.keys != feat.K_MOL]
    out = _pair_features(spark, root, "train", specs)
    return out.select(*PAIR_ID_COLS, *feat.stat_columns(specs))


def neighbour_coordinate_stats(spark: SparkSession, root: str) -> DataFrame:
    """Spread and level of partner coordinates among pairs sharing the first atom."""
    return _train_stats(spark, root, [feat.K_A0], values={"x_1", "y_1", "z_1"})


def source_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distance statistics over pairs sharing the first atom."""
    return _train_stats(spark, root, [feat.K_A0], values={"dist"})


def target_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distance statistics over pairs sharing the second atom."""
    return _train_stats(spark, root, [feat.K_A1], values={"dist"})


def element_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distance statistics over pairs whose partner has the same element."""
    return _train_stats(spark, root, [feat.K_ELEMENT])


def type_prefix_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distance spread over pairs with the same bond count."""
    return _train_stats(spark, root, [feat.K_BONDS])


def type_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distance statistics over pairs of the same coupling type."""
    return _train_stats(spark, root, [feat.K_TYPE])


def pair_features_train(spark: SparkSession, root: str) -> DataFrame:
    """All 76 columns of train pair features."""
    return _pair_features(spark, root, "train")


def pair_features_test(spark: SparkSession, root: str) -> DataFrame:
    """All 71 columns of test pair features."""
    return _pair_features(spark, root, "test")


# ---------------------------------------------------------------- preparation

def _features(spark: SparkSession, root: str):
    from couplet.models.registry import shared
    return shared(spark, root)


def type_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Integer code of each coupling type over train and test together."""
    from couplet.plans.prepare import fit_type_encoder, vocabulary_table
    t = Tables(spark, root)
    return vocabulary_table(fit_type_encoder(t.train, t.test))


def fill_with_max(spark: SparkSession, root: str) -> DataFrame:
    """Fill value per model input: its largest finite train value."""
    from couplet.plans.prepare import fill_table
    return fill_table(_features(spark, root).preparation)


def prepare_train_features(spark: SparkSession, root: str) -> DataFrame:
    """The 51 ordered finite model inputs of train, plus the targets."""
    return _features(spark, root).prepared_train


def prepare_test_features(spark: SparkSession, root: str) -> DataFrame:
    """The 51 model inputs of test, with train codes and fill values."""
    return _features(spark, root).prepared_test


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of each prepared train input."""
    from couplet.plans.prepare import median_table
    return median_table(_features(spark, root).imputer)


def impute_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median (rank error at most 1 percent) of each input."""
    from couplet.plans.prepare import fit_imputer, median_table
    f = _features(spark, root)
    return median_table(fit_imputer(f.prepared_train, exact=False, accuracy=1000))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of each imputed train input."""
    from couplet.plans.prepare import scaler_table
    return scaler_table(_features(spark, root).scaler)


def impute_and_scale(spark: SparkSession, root: str) -> DataFrame:
    """Train and test inputs, median-filled and standardised with train values."""
    from couplet.plans.features import MODEL_INPUTS
    f = _features(spark, root)
    tr = f.scaled_train.select(F.lit("train").alias("split"), "id", *MODEL_INPUTS)
    te = f.scaled_test.select(F.lit("test").alias("split"), "id", *MODEL_INPUTS)
    return tr.unionByName(te)


def describe_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each prepared train input."""
    from couplet.plans.prepare import describe
    return describe(_features(spark, root).prepared_train)


def pca_by_variance(spark: SparkSession, root: str) -> DataFrame:
    """Principal components of the scaled train inputs explaining over 90 percent."""
    from couplet.plans.prepare import principal_components
    table, _ = principal_components(_features(spark, root).scaled_train)
    return table


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Score of every train and test pair on each kept principal component.

    The components are fitted once, on train; the projections are stored."""
    from couplet.operators.quantiles import unpivot
    from couplet.plans.prepare import principal_components, project_components
    from couplet.plans.scoring import run_folder
    fs = _features(spark, root)
    _, model = principal_components(fs.scaled_train)
    out = run_folder(spark, "components")
    for split, rows in (("train", fs.scaled_train), ("test", fs.scaled_test)):
        project_components(model, rows).dropDuplicates(["id"]).write.parquet(f"{out}/split={split}")
    wide = spark.read.parquet(out)
    scores = unpivot(wide, [c for c in wide.columns if c.startswith("pc_")], "component", "score",
                     keep=["split", "id"])
    return scores.withColumn("component", F.substring("component", 4, 9).cast("int"))


# ---------------------------------------------------------------- profiles and checks

def profile_splits(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and distinct molecules of loaded train and test."""
    from couplet.plans.profile import profile_splits as run
    return run(loaded_train(spark, root), loaded_test(spark, root))


def distinct_molecules(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct molecules per split."""
    from couplet.plans.profile import distinct_molecules as run
    t = Tables(spark, root)
    return run(t.train, t.test)


def approx_distinct_molecules(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct molecules per split (HyperLogLog++, 1 percent rsd)."""
    from couplet.plans.profile import distinct_molecules as run
    t = Tables(spark, root)
    return run(t.train, t.test, approx_rsd=0.01)


def column_extrema(spark: SparkSession, root: str) -> DataFrame:
    """Min and max of every numeric column of loaded train."""
    from couplet.plans.profile import column_extrema as run
    return run(loaded_train(spark, root))


def narrow_numeric_types(spark: SparkSession, root: str) -> DataFrame:
    """Range and smallest enclosing integer type of each integer column."""
    from couplet.plans.profile import narrowing_report
    return narrowing_report({"train": loaded_train(spark, root), "test": loaded_test(spark, root)},
                            ["id", "atom_index_0", "atom_index_1"])


def target_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of the train target in 1,000 bins."""
    from couplet.plans.profile import target_histogram as run
    return run(Tables(spark, root).train)


def component_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histograms of fc, sd, pso and dso, 500 bins each."""
    from couplet.plans.profile import component_histograms as run
    return run(loaded_train(spark, root))


def distribution_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Spread of the target and of fc per coupling type."""
    from couplet.plans.profile import distribution_by_type as run
    return run(_stored(loaded_train(spark, root).select("type", feat.TARGET, "fc")))


def approx_dist_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of pair distance per coupling type."""
    from couplet.plans.profile import approx_dist_quantiles_by_type as run
    return run(feat.with_distance(loaded_train(spark, root)))


def molecule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per molecule: atoms, hydrogens, pair counts and mean pair distance."""
    from couplet.plans.profile import molecule_summary as run
    t = Tables(spark, root)
    tr = feat.with_distance(attach_endpoints(t.train, t.structures))
    te = feat.with_distance(attach_endpoints(t.test, t.structures))
    return run(t.structures, tr, te)


def orphan_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Train and test pairs whose first or second atom is missing."""
    from couplet.plans.validate import orphan_pairs as run
    t = Tables(spark, root)
    return run(t.train, t.test, t.structures)


def contribution_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Target minus the sum of its four components, per train id."""
    from couplet.plans.validate import contribution_residuals as run
    t = Tables(spark, root)
    return run(t.train, t.contributions)


def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the keys and references the jobs rely on."""
    from couplet.plans.validate import validate_inputs as run
    t = Tables(spark, root)
    return run(t.train, t.test, t.structures, t.contributions, t.sample_submission)


# ---------------------------------------------------------------- models

def _fit(spark: SparkSession, root: str):
    return _features(spark, root).stacked


def _score_prepared(pipeline, prepared: DataFrame) -> DataFrame:
    """Apply the stages after code and fill to already prepared rows."""
    out = prepared
    for stage in pipeline.stages[2:]:
        out = stage.transform(out)
    return out


def stacked_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the four component forests and the final forest; one row per model."""
    from couplet.models.stacking import fit_report
    fs = _features(spark, root)
    report = fit_report(fs.stacked)
    fs.saved_model_path
    fs.save_metrics(f"{fs.model_root}/metrics")
    return report


def _component(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _fit(spark, root).train_scored.select("id", f"{name}_pred")


def model_fc(spark: SparkSession, root: str) -> DataFrame:
    """In-sample fc prediction of every distinct train id."""
    return _component(spark, root, "fc")


def model_sd(spark: SparkSession, root: str) -> DataFrame:
    """In-sample sd prediction of every distinct train id."""
    return _component(spark, root, "sd")


def model_pso(spark: SparkSession, root: str) -> DataFrame:
    """In-sample pso prediction of every distinct train id."""
    return _component(spark, root, "pso")


def model_dso(spark: SparkSession, root: str) -> DataFrame:
    """In-sample dso prediction of every distinct train id."""
    return _component(spark, root, "dso")


def stack_component_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted fc, sd, pso and dso of every distinct train and test id."""
    from couplet.models.stacking import PREDICTIONS
    fs = _features(spark, root)
    tr = fs.stacked.train_scored.select(F.lit("train").alias("split"), "id", *PREDICTIONS)
    te = (fs.stacked_test.select(F.lit("test").alias("split"), "id", *PREDICTIONS)
          .dropDuplicates(["id"]))
    return tr.unionByName(te)


def model_final(spark: SparkSession, root: str) -> DataFrame:
    """Final forest's prediction of every distinct train id."""
    return _fit(spark, root).train_scored.select("id", "prediction")


def training_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Training RMSE and MAE of each forest against its own label."""
    from couplet.models.stacking import training_errors
    return training_errors(_fit(spark, root))


def oob_r2_scores(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-bag R-squared and coverage of each forest."""
    from couplet.models.stacking import oob_report
    return oob_report(_fit(spark, root))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity-decrease importance of the 55 final-model inputs, in percent."""
    from couplet.models.stacking import importance_table
    return importance_table(_fit(spark, root))


def important_features(spark: SparkSession, root: str) -> DataFrame:
    """Final-model inputs above 1.5 percent importance, ascending, first 40."""
    from couplet.models.stacking import important_features as run, importance_table
    return run(importance_table(_fit(spark, root)))


def contiguous_folds(spark: SparkSession, root: str) -> DataFrame:
    """Three contiguous folds over distinct train ids with a target."""
    from couplet.models.evaluate import contiguous_folds as run
    train = Tables(spark, root).train
    return run(train.where(F.col("scalar_coupling_constant").isNotNull()).select("id"))


def kfold_rmse_fc(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold RMSE of the fc preset on the 51 scaled inputs."""
    from couplet.models.evaluate import kfold_rmse
    from couplet.models.stacking import PRESETS, distinct_rows
    rows = distinct_rows(_features(spark, root).scaled_train)
    found = kfold_rmse(rows, feat.MODEL_INPUTS, "fc", PRESETS["fc"])
    rows.unpersist()
    return found


def kfold_rmse_final(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold RMSE of the final preset on the 55 stacked inputs."""
    from couplet.models.evaluate import kfold_rmse
    from couplet.models.stacking import PRESETS, STACKED_INPUTS
    fit = _fit(spark, root)
    return kfold_rmse(fit.final_inputs, STACKED_INPUTS, feat.TARGET, PRESETS["final"])


def grid_search_fc(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated search over trees, features per split and depth for fc."""
    from couplet.models.evaluate import grid_search
    from couplet.models.stacking import PRESETS, distinct_rows
    rows = distinct_rows(_features(spark, root).scaled_train)
    found = grid_search(rows, feat.MODEL_INPUTS, "fc", PRESETS["fc"])
    rows.unpersist()
    return found


def type_mean_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Errors of predicting each target by its type's mean, per type and overall."""
    from couplet.models.evaluate import type_mean_baseline
    return type_mean_baseline(Tables(spark, root).train)


# ---------------------------------------------------------------- scoring and export

def score_test_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Prediction for every template id, matched by id."""
    from couplet.plans.scoring import fill_template
    fs = _features(spark, root)
    preds = fs.stacked_test.select("id", "prediction").dropDuplicates(["id"])
    return fill_template(fs.tables.sample_submission, preds)


def submission_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the scored template as a headered CSV; return it as read back."""
    from couplet.plans.scoring import run_folder
    from couplet.sources.submission import read_submission, write_submission
    path = write_submission(score_test_pairs(spark, root),
                            f"{run_folder(spark, 'submission')}/submission.csv")
    return read_submission(spark, path)


def model_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the model in hand and of the same model saved and loaded."""
    from couplet.plans.scoring import load_model, run_folder, save_model
    fs = _features(spark, root)
    model = fs.stacked.pipeline
    loaded = load_model(save_model(model, f"{run_folder(spark, 'model')}/stacked"))
    before = _score_prepared(model, fs.prepared_test).select(
        "id", F.col("prediction").alias("prediction_before")).dropDuplicates(["id"])
    after = _score_prepared(loaded, fs.prepared_test).select(
        "id", F.col("prediction").alias("prediction_after")).dropDuplicates(["id"])
    return before.join(after, "id", "full")


def upsert_submission(spark: SparkSession, root: str) -> DataFrame:
    """Merge the predictions of all test pairs into the stored submission table.

    The table starts as the template and stays under the shared folder, one for
    each template; a later call updates it by id."""
    from couplet.session import checkpoint_dir
    from couplet.sources.store import input_fingerprint
    from couplet.sources.submission import SubmissionTable
    from couplet.sources.tables import table_path
    tables = Tables(spark, root)
    template = input_fingerprint(spark, [table_path(root, "sample_submission")])
    table = SubmissionTable(
        spark, f"{checkpoint_dir(spark).rstrip('/')}/couplet/submission-{template[:16]}")
    table.initialise(tables.sample_submission)
    return table.merge(score_test_pairs(spark, root).join(tables.test, "id", "left_semi"))


def end_to_end_submission(spark: SparkSession, root: str) -> DataFrame:
    """Load, build features, prepare, fit, score, save the model and write
    the submission; returns the exported rows."""
    from couplet.plans.pipeline import run
    return run(spark, root).submission


def feature_checkpoint_restart(spark: SparkSession, root: str) -> DataFrame:
    """Prepared train from the feature store, built once and reused."""
    fs = _features(spark, root)
    fs.ensure_prepared()
    return fs.store.read("prepared_train")


def ingest_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the eight source tables with declared schemas, quarantine rows
    that do not fit and write each as a table."""
    from couplet.plans.scoring import run_folder
    from couplet.sources.ingest import ingest
    from couplet.sources.schemas import SCHEMAS
    from couplet.sources.tables import table_path
    run = run_folder(spark, "ingest")
    return ingest(spark, {t: table_path(root, t) for t in SCHEMAS},
                  f"{run}/tables", f"{run}/quarantine", fmt="parquet")


def preview_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The first five loaded pairs of each split in id order, with distance.

    Left joins drop no pair, so only the first five are joined."""
    from couplet.plans.profile import preview
    cols = ["id", "molecule_name", "atom_index_0", "atom_index_1", "type", "dist"]
    t = Tables(spark, root)
    tr = preview(feat.with_distance(load_train_pairs(
        preview(t.train), t.contributions, t.structures)).select(*cols))
    te = preview(feat.with_distance(load_test_pairs(preview(t.test), t.structures)).select(*cols))
    return (tr.select(F.lit("train").alias("split"), *cols)
            .unionByName(te.select(F.lit("test").alias("split"), *cols)))


def training_error_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Final model's in-sample MAE and log MAE per coupling type, and their
    mean over types."""
    from couplet.models.stacking import errors_by_type
    fs = _features(spark, root)
    return errors_by_type(fs.stacked, fs.tables.train)


def property_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Per coupling type, how atom charges, shielding and energy go with the target."""
    from couplet.plans.properties import property_correlations as run
    t = Tables(spark, root)
    return run(t.train, t.mulliken_charges, t.magnetic_shielding_tensors, t.potential_energy)


# ---------------------------------------------------------------- atoms and molecules

def nearby_atoms(spark: SparkSession, root: str) -> DataFrame:
    """Every two atoms of a molecule that are at most 3 angstrom apart."""
    from couplet.operators.neighbours import distinct_points, points_within
    atoms = distinct_points(Tables(spark, root).structures, "molecule_name", "atom_index")
    return points_within(atoms, 3.0)


def predict_atom_charges(spark: SparkSession, root: str) -> DataFrame:
    """Known and predicted partial charge of every atom; saves the model."""
    from couplet.plans.atom_properties import predict_charges
    from couplet.plans.scoring import run_folder, save_model
    t = Tables(spark, root)
    charges, model = predict_charges(t.structures, t.mulliken_charges)
    save_model(model, run_folder(spark, "charge-model"))
    return charges


def predict_molecule_energy(spark: SparkSession, root: str) -> DataFrame:
    """Known and predicted potential energy of every molecule; saves the model."""
    from couplet.plans.atom_properties import predict_energies
    from couplet.plans.scoring import run_folder, save_model
    t = Tables(spark, root)
    energies, model = predict_energies(t.structures, t.potential_energy)
    save_model(model, run_folder(spark, "energy-model"))
    return energies


# ---------------------------------------------------------------- unseen molecules

def held_out_molecule_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each train pair predicted by a stacked model fitted without its molecule.

    Errors per fold and per coupling type are written beside the predictions."""
    from couplet.models.held_out import errors_by, predict_held_out
    from couplet.plans.prepare import fit_type_encoder
    from couplet.plans.scoring import run_folder
    t = Tables(spark, root)
    folder = run_folder(spark, "held-out")
    held = predict_held_out(pair_features_train(spark, root), fit_type_encoder(t.train, t.test), folder)
    for group in ("fold", "type"):
        errors_by(held, t.train, group).write.parquet(f"{folder}/errors_by_{group}")
    return held


def prediction_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's prediction with bounds that hold 90 percent of the targets of unseen
    molecules.  Train pairs are predicted without their molecule."""
    from couplet.models.intervals import error_bounds, with_intervals
    fs = _features(spark, root)
    t = fs.tables
    held = held_out_molecule_predictions(spark, root)
    types = pairs_of_both_splits(t.train, t.test).select("split", "id", "type").dropDuplicates(["split", "id"])
    predictions = held.select(F.lit("train").alias("split"), "id", "prediction").unionByName(
        fs.stacked_test.select(F.lit("test").alias("split"), "id", "prediction").dropDuplicates(["id"]))
    return with_intervals(types.join(predictions, ["split", "id"]), error_bounds(held, t.train)).select(
        "split", "id", "prediction", "lower", "upper")


def per_type_submission(spark: SparkSession, root: str) -> DataFrame:
    """Submission by one model per coupling type, which also sees predicted charges and
    energies.  Models and train errors per type are saved beside it."""
    from couplet.models.held_out import errors_by
    from couplet.plans.per_type import fit_by_type, score_by_type, with_properties
    from couplet.plans.scoring import fill_template, run_folder
    from couplet.sources.submission import read_submission, write_submission
    fs = _features(spark, root)
    t = fs.tables
    folder = run_folder(spark, "per-type")
    charges, energies = predict_atom_charges(spark, root), predict_molecule_energy(spark, root)
    train = with_properties(t.train, fs.stacked.train_scored, charges, energies)
    models = fit_by_type(train, folder)
    test = with_properties(t.test, fs.stacked_test, charges, energies)
    errors_by(score_by_type(train, models), t.train, "type").write.parquet(f"{folder}/train_errors")
    scored = fill_template(t.sample_submission, score_by_type(test, models).select("id", "prediction"))
    return read_submission(spark, write_submission(scored, f"{folder}/submission.csv"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each of the 51 prepared inputs differs between train and test."""
    from couplet.plans.drift import feature_drift as run
    fs = _features(spark, root)
    return run(fs.prepared_train, fs.prepared_test, feat.MODEL_INPUTS)


def bond_path_length(spark: SparkSession, root: str) -> DataFrame:
    """Bonds between the two atoms of each pair, beside the count its type claims."""
    from couplet.plans.bonds import bond_path_length as run
    t = Tables(spark, root)
    return run(pairs_of_both_splits(t.train, t.test), t.structures)


def pair_torsions(spark: SparkSession, root: str) -> DataFrame:
    """Twist of the bonds between the atoms of each three-bond pair, path by path."""
    from couplet.operators.skew import JOIN_IN_PLACE, together
    from couplet.plans.bonds import pair_torsions as run
    from couplet.session import session_with
    t = Tables(session_with(spark, JOIN_IN_PLACE), root)
    pairs = pairs_of_both_splits(t.train, t.test)
    return run(pairs, together([pairs, t.structures], feat.M)[1])
