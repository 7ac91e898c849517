"""Pair features against window-function statements of the same statistics,
on the regular tables and on the copy with nulls, repeats and missing atoms."""

from __future__ import annotations

from importlib import resources

import pytest
from pyspark.sql import functions as F

from couplet import jobs
from couplet.plans import features as feat
from tests.frames import assert_same_rows, to_pandas

QUERIES = ["source_distance_slice", "molecule_stats", "endpoint_counts",
           "neighbour_coordinate_stats", "source_distance_stats", "target_distance_stats",
           "element_distance_stats", "type_prefix_distance_stats", "type_distance_stats"]


def _sql(name: str) -> str:
    return resources.files("couplet.plans").joinpath(f"sql/{name}.sql").read_text()


def test_salting_does_not_change_results(spark, data_dir):
    """Forcing almost every key to count as hot spreads groups over many
    buckets; the statistics must not move."""
    root = f"{data_dir}/odd"
    loaded = jobs.loaded_train(spark, root)
    plain = feat.pair_features(loaded)
    salted = feat.pair_features(loaded, rows_per_task=2, sample_fraction=1.0,
                                key_source=loaded)
    assert_same_rows(to_pandas(salted), to_pandas(plain))


def test_hand_fixture(spark):
    structures = spark.createDataFrame(
        [("m1", 0, "C", 0.0, 0.0, 0.0), ("m1", 1, "H", 3.0, 4.0, 0.0), ("m1", 2, "H", 0.0, 0.0, 2.0),
         ("m1", 3, "N", 3.0, 4.0, 12.0), ("m2", 0, "C", 1.0, 1.0, 1.0), ("m2", 1, "H", 1.0, 1.0, 1.0),
         ("m3", 0, "H", 0.0, 0.0, 0.0)],
        "molecule_name string, atom_index int, atom string, x double, y double, z double")
    train = spark.createDataFrame(
        [(0, "m1", 1, 0, "1JHC", 85.0), (1, "m1", 1, 3, "2JHN", 3.0), (2, "m1", 2, 0, "1JHC", 90.0),
         (3, "m2", 1, 0, "1JHC", 80.0), (4, "m3", 0, 9, "2JHH", -10.0)],
        "id long, molecule_name string, atom_index_0 int, atom_index_1 int, type string, "
        "scalar_coupling_constant double")
    contributions = spark.createDataFrame(
        [], "molecule_name string, atom_index_0 int, atom_index_1 int, type string, "
            "fc double, sd double, pso double, dso double")
    from couplet.operators.joins import load_train_pairs
    rows = feat.pair_features(load_train_pairs(train, contributions, structures)).orderBy("id")
    got = {r["id"]: r for r in rows.collect()}
    assert got[0]["dist"] == 5.0 and got[1]["dist"] == 12.0 and got[3]["dist"] == 0.0
    assert got[4]["dist"] is None
    assert got[0]["molecule_couples"] == 3 and got[4]["molecule_couples"] == 1
    assert got[0]["molecule_atom_index_0_dist_mean"] == 8.5
    assert got[1]["molecule_atom_index_0_dist_mean_diff"] == -3.5
    assert abs(got[1]["molecule_atom_index_0_dist_mean_div"] - 0.708333) < 1e-6
    assert abs(got[0]["molecule_atom_index_0_dist_std"] - 4.949747) < 1e-6
    assert got[2]["molecule_atom_index_0_dist_std"] is None
    assert got[0]["molecule_atom_index_0_y_1_mean_div"] is None
    assert got[1]["molecule_atom_index_0_y_1_mean_div"] == 0.5
    assert got[3]["molecule_atom_index_0_dist_mean_div"] is None
    assert got[0]["molecule_atom_1_dist_mean"] == 3.5
    assert got[4]["molecule_atom_1_dist_mean"] is None
    assert got[4]["molecule_atom_index_0_dist_mean"] is None


def test_feature_jobs_leave_nothing_cached(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    cached = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    before = cached()
    jobs.pair_features_test(spark, root).count()
    jobs.molecule_stats(spark, root).count()
    assert cached() <= before


def test_one_statistic_reads_only_its_columns(spark, data_dir):
    plan = jobs.type_prefix_distance_stats(spark, f"{data_dir}/sf0.001")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "mulliken" not in text and "scalar_coupling_constant" not in text and "fc#" not in text


def test_ranges_grow_with_the_table(spark):
    """A key of a thousandth of the rows is split once it would fill several tasks."""
    from couplet.operators.skew import estimate_hot_keys
    rows = spark.range(400_000).select(F.when(F.col("id") % 1000 == 0, -1).otherwise(F.col("id")).alias("k"))
    few = estimate_hot_keys(rows, ["k"], rows_per_task=1_000, sample_fraction=1.0)
    many = estimate_hot_keys(rows, ["k"], rows_per_task=20, sample_fraction=1.0)
    assert len(few.salts) == 1024 and max(few.salts) == 1
    assert len(many.salts) == 32768 and max(many.salts) > 15 and sum(s > 1 for s in many.salts) < 1000


def test_statistics_join_the_inputs_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (jobs.molecule_stats, jobs.endpoint_counts, jobs.source_distance_slice, jobs.distribution_by_type):
        plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        assert "structures.parquet" not in plan and plan.count("Join") <= 2, job.__name__


def test_molecule_too_large_for_a_task_is_spread_and_keeps_its_features(spark, scratch, monkeypatch):
    """Made-up molecules: 20 with 30 pairs each and one with 930."""
    from couplet.models.registry import FeatureSet
    from couplet.operators import skew
    from couplet.session import session_with
    atoms = spark.range(20).selectExpr("concat('m', id) AS molecule_name", "6 AS n").unionByName(
        spark.createDataFrame([("large", 31)], "molecule_name string, n int"))
    atoms = atoms.selectExpr("molecule_name", "explode(sequence(0, n - 1)) AS atom_index").selectExpr(
        "*", "if(atom_index % 2 = 0, 'H', 'C') AS atom", "sin(atom_index) AS x", "cos(3 * atom_index) AS y",
        "atom_index / 7D AS z")
    ends = atoms.selectExpr("molecule_name", "atom_index AS atom_index_0").join(
        atoms.selectExpr("molecule_name", "atom_index AS atom_index_1"), "molecule_name").where(
        "atom_index_0 <> atom_index_1")
    pairs = ends.selectExpr("abs(xxhash64(*)) AS id", "*", "concat(1 + atom_index_1 % 3, 'JHC') AS type")
    pairs.selectExpr("*", "atom_index_0 / 3D AS scalar_coupling_constant").write.parquet(f"{scratch}/train.parquet")
    pairs.where("molecule_name <> 'large'").write.parquet(f"{scratch}/test.parquet")
    atoms.write.parquet(f"{scratch}/structures.parquet")
    pairs.selectExpr("molecule_name", "atom_index_0", "atom_index_1", "type", "1D AS fc", "2D AS sd", "3D AS pso",
                     "4D AS dso").write.parquet(f"{scratch}/scalar_coupling_contributions.parquet")
    own = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1",
                               "spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def features(name):
        return FeatureSet(own, scratch, store_root=f"{scratch}/{name}").train_features

    whole = to_pandas(features("whole"))
    monkeypatch.setattr(skew, "ROWS_TOGETHER", 500)
    spread = features("spread")
    assert_same_rows(to_pandas(spread), whole)
    tasks = spread.where("molecule_name = 'large'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 930
