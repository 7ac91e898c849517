"""Scoring test pairs with a fitted stacked model, exporting and storing
the results, and running the whole job end to end."""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couplet.session import checkpoint_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/couplet-runs/{name}-" \
           f"{int(time.time())}-{uuid.uuid4().hex[:8]}"


def predict(model: PipelineModel, test_features: DataFrame) -> DataFrame:
    """``id, prediction`` for every distinct test id (repeats give one row)."""
    return model.transform(test_features).select("id", "prediction").dropDuplicates(["id"])


def fill_template(template: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per template id with the prediction for that id (null when
    the id has no test pair); matched by id, never by position."""
    return (template.select("id").join(predictions, "id", "left")
            .select("id", F.col("prediction").alias("scalar_coupling_constant")))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
