"""Plan shape: no Python evaluation, no window over whole molecules on the
pair rows, salting equals a plain join, column pruning reaches the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from couplet import jobs
from couplet.operators.skew import estimate_hot_keys, salted_left_join
from tests.frames import assert_same_rows, to_pandas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_over_pairs(plan: str) -> list[str]:
    """Window nodes whose input carries the pair id (the row table)."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if line.strip().lstrip("+- :").startswith("Window ["):
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if " id#" in child or "[id#" in child:
                found.append(line)
    return found


def test_feature_plan_has_no_python_and_no_window_over_pair_rows(spark, data_dir):
    df = jobs.pair_features_train(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window [" in plan
    assert _windows_over_pairs(plan) == []


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.pair_distance(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [l for l in plan.splitlines() if "structures.parquet" in l]
    assert schemas and all("atom:string" not in l for l in schemas)
    assert any("ReadSchema: struct<molecule_name:string,atom_index:int,x:double,y:double,z:double>"
               in l for l in schemas)


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(300)],
                                 "id long, k string")
    right = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", float(i)) for i in range(0, 300, 3)],
                                  "k string, v double")
    hot = estimate_hot_keys(left, ["k"], rows_per_task=10, sample_fraction=1.0)
    salted = salted_left_join(left, right, ["k"], hot=hot)
    plain = left.join(right, "k", "left").select("id", "k", "v")
    assert_same_rows(to_pandas(salted), to_pandas(plain))
    assert max(hot.salts) > 10 and "__salt" in _plan(salted)


def test_forced_salting_of_endpoint_join_keeps_rows(spark, data_dir):
    """Every atom key counted as hot: repeated atom rows still multiply and
    missing atoms still give nulls, exactly as a plain left join."""
    from couplet.operators.joins import skew_safe_left_join
    root = f"{data_dir}/odd"
    pairs = spark.read.parquet(f"{root}/train.parquet")
    atoms = spark.read.parquet(f"{root}/structures.parquet").selectExpr(
        "molecule_name", "atom_index AS atom_index_0", "x AS x_0")
    salted = skew_safe_left_join(pairs, atoms, ["molecule_name", "atom_index_0"],
                                 rows_per_task=1, sample_fraction=1.0)
    plain = pairs.join(atoms, ["molecule_name", "atom_index_0"], "left").select(
        *pairs.columns, "x_0")
    assert_same_rows(to_pandas(salted), to_pandas(plain))


def test_rows_that_meet_a_small_settled_table_are_not_shuffled(spark):
    from couplet.operators.quantiles import settled
    rows = spark.range(100).withColumn("k", F.col("id") % 3)
    met = rows.join(settled(spark.createDataFrame([(0, "a"), (1, "b")], "k long, name string")), "k")
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert met.count() == 67


def test_tables_dealt_out_together_join_in_place(spark):
    from couplet.operators.skew import JOIN_IN_PLACE, together
    from couplet.session import session_with
    own = session_with(spark, {**JOIN_IN_PLACE, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = own.range(200).selectExpr("concat('m', id % 9) AS m", "id % 4 AS k", "id AS v")
    names = own.range(36).selectExpr("concat('m', id % 9) AS m", "id % 4 AS k", "id AS name")
    a, b = together([rows, names], "m", sample_fraction=1.0)
    joined = salted_left_join(a, b, ["m", "k"])
    assert "REPARTITION_BY_NUM" in _plan(joined) and "ENSURE_REQUIREMENTS" not in _plan(joined)
    assert_same_rows(to_pandas(joined), to_pandas(rows.join(names, ["m", "k"], "left").select("m", "k", "v", "name")))
    key = next(iter(JOIN_IN_PLACE))
    assert spark.conf.get(key) == "true"
    assert together([rows, names], "m", rows_per_task=5, sample_fraction=1.0) == [rows, names]


def test_features_shuffle_pairs_by_molecule_only(spark, data_dir, scratch):
    from couplet.models.registry import FeatureSet
    plan = _plan(FeatureSet(spark, f"{data_dir}/sf0.001", store_root=f"{scratch}/dealt").train_features)
    assert "hashpartitioning(molecule_name" in plan
    assert "ENSURE_REQUIREMENTS" not in plan


def test_torsions_shuffle_pairs_by_molecule_only(spark, data_dir):
    plan = _plan(jobs.pair_torsions(spark, f"{data_dir}/sf0.001"))
    assert "REPARTITION_BY_NUM" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1, "only the one that makes pairs distinct"
