"""The whole job: source tables in, fitted model and submission file out.

Steps: read the five source tables with declared schemas; attach
components and atoms; build pair features; fit the preparation and store
the prepared tables (reused on a rerun with unchanged inputs); fit the
stacked model and report its metrics (training RMSE, out-of-bag R-squared,
three-fold RMSE of fc and of the final forest, written beside the model);
save the model with every stage;
score the template by id; write the submission with a header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from couplet.models.registry import FeatureSet, shared


@dataclass
class RunResult:
    submission: DataFrame
    metrics: DataFrame
    oob: DataFrame
    model_path: str
    submission_path: str
    metrics_path: str


def run(spark: SparkSession, root: str, out_dir: str | None = None,
        features: FeatureSet | None = None) -> RunResult:
    from couplet.models.stacking import fit_report, oob_report
    from couplet.plans.scoring import fill_template, run_folder, save_model
    from couplet.sources.submission import read_submission, write_submission

    fs = features or shared(spark, root)
    out_dir = out_dir or run_folder(spark, "end-to-end")
    fit = fs.stacked
    metrics = fit_report(fit)
    oob = oob_report(fit)
    model_path = save_model(fit.pipeline, f"{out_dir}/model")
    metrics_path = fs.save_metrics(f"{out_dir}/metrics")
    preds = fs.stacked_test.select("id", "prediction").dropDuplicates(["id"])
    scored = fill_template(fs.tables.sample_submission, preds)
    path = write_submission(scored, f"{out_dir}/submission.csv")
    return RunResult(read_submission(spark, path), metrics, oob, model_path, path, metrics_path)
