"""Stopped runs, reruns and projections."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from couplet.models.registry import FeatureSet
from couplet.sources.store import TableStore


def test_store_stopped_between_tables_is_rebuilt(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    fs = FeatureSet(spark, root, store_root=f"{scratch}/store")
    store = TableStore(spark, fs.store.root)
    stop = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("x"))
    with pytest.raises(Exception):
        store.build(fs.fingerprint, {"prepared_train": spark.range(3), "prepared_test": stop})
    assert store.complete_for(fs.fingerprint) is None
    assert fs.ensure_prepared() is True
    from couplet import jobs
    assert fs.prepared_train.count() == jobs.load_train(spark, root).count()
    assert FeatureSet(spark, root, store_root=f"{scratch}/store").ensure_prepared() is False


def test_train_is_prepared_without_test(spark, data_dir, scratch):
    fs = FeatureSet(spark, f"{data_dir}/sf0.001", store_root=f"{scratch}/store")
    assert fs.prepared_train.count() > 0 and fs.store.complete_for(fs.fingerprint) is None
    assert fs.ensure_prepared() is True
    assert fs.store.read("prepared_train").inputFiles() == fs.prepared_train.inputFiles()


def test_two_fresh_fits_score_the_same(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    a = FeatureSet(spark, root, store_root=f"{scratch}/a").stacked_test.select("id", "prediction")
    b = FeatureSet(spark, root, store_root=f"{scratch}/b").stacked_test.select(
        "id", F.col("prediction").alias("p2"))
    joined = a.join(b, "id", "full")
    assert joined.where(~F.col("prediction").eqNullSafe(F.col("p2"))).count() == 0


def test_pca_keeps_fewest_components_over_ninety_percent_and_projects(spark, data_dir, scratch):
    from couplet.plans.prepare import principal_components, project_components
    fs = FeatureSet(spark, f"{data_dir}/sf0.001", store_root=f"{scratch}/store")
    table, model = principal_components(fs.scaled_train)
    rows = table.orderBy("component").collect()
    assert rows[-1].cumulative_ratio > 0.9
    assert len(rows) == 1 or rows[-2].cumulative_ratio <= 0.9
    ratios = [r.explained_variance_ratio for r in rows]
    assert ratios == sorted(ratios, reverse=True)
    for df in (fs.scaled_train, fs.scaled_test):
        projected = project_components(model, df)
        assert projected.columns == ["id"] + [f"pc_{i + 1}" for i in range(len(rows))]
        assert projected.count() == df.count()


def test_narrowing_cast_applies_report(spark, data_dir):
    from couplet import jobs
    from couplet.plans.profile import narrow
    root = f"{data_dir}/sf0.001"
    report = jobs.narrow_numeric_types(spark, root)
    narrowed = narrow(jobs.load_train(spark, root), report, "train")
    types = dict(narrowed.dtypes)
    wanted = {r.column_name: r.new_type for r in report.where("split = 'train'").collect()}
    spark_names = {"byte": "tinyint", "short": "smallint", "int": "int", "long": "bigint"}
    assert all(types[c] == spark_names[t] for c, t in wanted.items())


def test_approximate_median_rank_within_one_percent(spark):
    import numpy as np
    from couplet.models.stages import MedianImputer
    rng = np.random.default_rng(3)
    values = rng.normal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    med = MedianImputer(inputCols=["v"], exact=False, accuracy=1000).fit(df).medians()["v"]
    rank = int((values < med).sum())
    assert abs(rank - 0.5 * len(values)) <= 0.01 * len(values)
