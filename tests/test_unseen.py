"""Folds by molecule, one model per type, and drift between the splits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from couplet import jobs
from couplet.plans.drift import feature_drift
from couplet.plans.features import MODEL_INPUTS, TARGET
from couplet.sources.tables import Tables


def test_submission_by_type(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    got = jobs.per_type_submission(spark, root)
    assert got.columns == ["id", TARGET]
    assert got.select("id").exceptAll(t.sample_submission.select("id")).isEmpty()
    assert got.count() == t.sample_submission.count()
    ranges = t.train.groupBy("type").agg(F.min(TARGET).alias("low"), F.max(TARGET).alias("high"))
    known = got.join(t.test.dropDuplicates(["id"]), "id").join(ranges, "type", "left")
    assert known.where(f"high is not null and not ({TARGET} between low - 1e-6 and high + 1e-6)").isEmpty()
    assert got.where(f"{TARGET} is not null").count() == known.where("high is not null").count()


def largest_gap(a: np.ndarray, b: np.ndarray) -> float:
    values = np.union1d(a, b)
    share = lambda x: np.searchsorted(np.sort(x), values, side="right") / len(x)
    return float(np.abs(share(a) - share(b)).max())


def test_drift_equals_sorting_all_values(spark, data_dir):
    rng = np.random.default_rng(4)
    n = 5000
    made = lambda shift: pd.DataFrame({
        "normal": rng.normal(shift, 1, n), "ties": rng.integers(0, 4, n) * 1.0 + (shift > 0) * (rng.random(n) < 0.3),
        "constant": 3.0, "heavy": rng.standard_cauchy(n) * 1e6, "gaps": np.where(rng.random(n) < 0.5, np.nan, rng.random(n)),
        "empty": np.nan})
    a, b = made(0), made(0.4)
    columns = list(a.columns)
    one, two = spark.createDataFrame(a), spark.createDataFrame(b)
    got = {r.feature: r for r in feature_drift(one, two, columns).collect()}
    turned = {r.feature: r for r in feature_drift(two, one, columns).collect()}
    assert set(got) == set(columns)
    for c in columns[:-1]:
        x, y = a[c].dropna().to_numpy(), b[c].dropna().to_numpy()
        assert abs(got[c].ks - largest_gap(x, y)) < 0.01 and got[c].ks == pytest.approx(turned[c].ks)
        assert got[c].train_mean == pytest.approx(x.mean()) and got[c].test_mean == pytest.approx(y.mean())
        if c != "constant":
            assert got[c].shift == pytest.approx((y.mean() - x.mean()) / x.std())
    assert got["constant"].shift is None
    assert got["empty"].ks is None and got["empty"].train_mean is None
    rows = jobs.feature_drift(spark, f"{data_dir}/odd").collect()
    assert [r.feature for r in sorted(rows, key=lambda r: MODEL_INPUTS.index(r.feature))] == MODEL_INPUTS


def test_intervals_hold_most_targets(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    got = jobs.prediction_intervals(spark, root).persist()
    ids = t.train.select(F.lit("train").alias("split"), "id").union(t.test.select(F.lit("test"), "id")).distinct()
    assert got.count() == ids.count() and got.select("split", "id").exceptAll(ids).isEmpty()
    known = got.where("split = 'train'").join(t.train.where(f"{TARGET} is not null").dropDuplicates(["id"]), "id")
    inside = F.col(TARGET).between(F.col("lower") - 1e-9, F.col("upper") + 1e-9).cast("int")
    assert known.groupBy("type").agg(F.avg(inside).alias("share")).where("share < 0.9").isEmpty()
    got.unpersist()
