"""Fitted preparation stages on small hand-made columns."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from couplet.models.stages import MaxFill, MedianImputer, Standardizer, TypeEncoder
from couplet.operators.quantiles import exact_quantiles
from couplet.plans.prepare import describe


def test_type_codes_are_byte_ordered_over_both_splits(spark):
    train = spark.createDataFrame([("2JHN",), ("2JHN",), ("1JHC",), (None,)], "type string")
    test = spark.createDataFrame([("3JHN",), ("1jhc",)], "type string")
    model = TypeEncoder(inputCols=["type"]).fit(train.unionByName(test))
    assert model.vocabulary()["type"] == ["1JHC", "1jhc", "2JHN", "3JHN"]
    codes = [r.type for r in model.transform(train).collect()]
    assert codes == [2, 2, 0, None]


def test_fill_with_max_replaces_non_finite(spark):
    inf = float("inf")
    df = spark.createDataFrame([(1.0,), (2.0,), (inf,), (-inf,), (float("nan"),), (None,)], "v double")
    model = MaxFill(inputCols=["v"]).fit(df)
    assert model.fill_values() == {"v": 2.0}
    assert model.getState()["has_missing"] == {"v": True}
    assert [r.v for r in model.transform(df).collect()] == [1.0, 2.0, 2.0, 2.0, 2.0, 2.0]


def test_median_of_even_count_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    model = MedianImputer(inputCols=["v"]).fit(df)
    assert model.medians() == {"v": 2.5}
    assert [r.v for r in model.transform(df).collect()][-1] == 2.5


def test_median_of_empty_column_is_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert MedianImputer(inputCols=["v"]).fit(df).medians() == {"v": 0.0}


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0), (2.5, 5.0)],
                               "v double, c double")
    model = Standardizer(inputCols=["v", "c"]).fit(df)
    st = model.getState()
    assert abs(st["mean"]["v"] - 3.7) < 1e-12
    assert abs(st["scale"]["v"] - 3.218695) < 1e-6
    assert st["scale"]["c"] == 1.0
    out = model.transform(df).collect()
    assert all(r.c == 0.0 for r in out)
    vals = [r.v for r in out]
    mean = sum(vals) / len(vals)
    assert abs(mean) < 1e-12
    assert abs(math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)) - 1.0) < 1e-12


def test_describe_uses_linear_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = describe(df, ["v"]).collect()[0]
    assert (r["count"], r["mean"], r["min"], r["max"]) == (4, 4.0, 1.0, 10.0)
    assert abs(r["std"] - 4.082483) < 1e-6
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)


def test_exact_quantiles_match_sorting_with_ties_and_narrow_sketch(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    values = [float(v) for v in rng.integers(0, 40, 3000)]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "g int, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], accuracy=20).collect()}
    for g in range(3):
        part = np.array(values[g::3])
        for i, p in enumerate([0.1, 0.5, 0.9]):
            assert abs(got[g][f"q_{i}"] - float(np.quantile(part, p))) < 1e-9


def test_exact_quantiles_with_one_value_on_half_of_the_rows(spark):
    """Rows that share a value reach the ranking as one row."""
    import numpy as np
    values = [7.0] * 5000 + [float(k % 97) for k in range(4999)]
    df = spark.createDataFrame([(v,) for v in values], "value double").selectExpr("'a' AS g", "value")
    got = exact_quantiles(df, ["g"], "value", [0.1, 0.5, 0.9], accuracy=100).first()
    assert [got.q_0, got.q_1, got.q_2] == list(np.quantile(values, [0.1, 0.5, 0.9]))


def test_quantiles_rank_few_values_in_one_task(spark):
    """Narrowed again and again until 50 values are left, in groups of every kind."""
    import numpy as np
    rng = np.random.default_rng(8)
    groups = {"cauchy": rng.standard_cauchy(4000), "steps": np.repeat([1.0, 2.0, 3.0], 1300),
              None: rng.normal(size=999) * 1e-9 + 5, "inf": np.r_[rng.normal(size=50), [np.inf] * 30, [-np.inf] * 9],
              "one": np.array([4.0]), "two": np.array([1.0, 2.0])}
    df = spark.createDataFrame([(g, float(x)) for g, own in groups.items() for x in own] + [("one", None)],
                               "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    for accuracy in (20, 200):
        got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy, max_ranked=50).collect()}
        assert set(got) == set(groups)
        for g, own in groups.items():
            own = np.sort(own)
            for i, p in enumerate(probs):
                h = p * (len(own) - 1)
                a, b = own[int(h)], own[int(np.ceil(h))]
                want = a if a == b else a + (h - int(h)) * (b - a)
                assert got[g].n == len(own) and (got[g][f"q_{i}"] == want or abs(got[g][f"q_{i}"] - want) < 1e-12 * abs(want))


def test_large_ids_keep_their_fold(spark):
    from couplet.models.evaluate import contiguous_folds
    base = 2 ** 62
    ids = spark.range(base, base + 3000)
    folds = contiguous_folds(ids).groupBy("fold").agg(F.min("id").alias("low"), F.count("*").alias("n")).collect()
    assert sorted((r.fold, r.low - base, r.n) for r in folds) == [(0, 0, 1000), (1, 1000, 1000), (2, 2000, 1000)]


def test_projection_follows_the_covariance(spark, data_dir):
    """Scores of both splits: centred on train, uncorrelated, with the
    explained variance that NumPy finds in the scaled inputs."""
    import numpy as np
    from couplet import jobs
    from couplet.plans.features import MODEL_INPUTS
    root = f"{data_dir}/sf0.001"
    inputs = jobs._features(spark, root).scaled_train.select("id", *MODEL_INPUTS).toPandas()
    values = np.linalg.eigvalsh(np.cov(inputs[list(MODEL_INPUTS)].to_numpy().T))[::-1]
    k = int(np.argmax(np.cumsum(values) / values.sum() > 0.9)) + 1
    scores = jobs.pca_projection(spark, root).toPandas()
    assert set(scores.component) == set(range(1, k + 1)) and set(scores.split) == {"train", "test"}
    train = scores[scores.split == "train"].pivot(index="id", columns="component", values="score")
    train = train.loc[inputs.id].to_numpy()
    cov = np.cov(train.T)
    assert np.allclose(train.mean(axis=0), 0, atol=1e-6)
    assert np.allclose(cov, np.diag(values[:k]), atol=1e-6 * values[0])


def test_medians_are_exact_when_the_sample_is_small_or_misleads(spark):
    from couplet.operators.quantiles import exact_medians
    rows = spark.range(0, 20_001, 1, 7).selectExpr(
        "id * 1.5D AS even", "if(id % 3 = 0, null, sin(id)) AS gaps", "CAST(id % 5 AS int) AS ties",
        "if(id % 2 = 0, double('NaN'), double(id)) AS odd", "CAST(null AS double) AS none", "if(id < 10001, -1e300, id * 1D) AS steep")
    table = rows.toPandas()
    for sample_rows in (50_000, 40):
        found = exact_medians(rows, rows.columns, sample_rows=sample_rows, margin=0.001)
        assert found == pytest.approx({c: table[c].astype(float).median() for c in table.columns if c != "none"}, rel=1e-14)
