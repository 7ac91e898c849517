"""Checks of the keys and references the jobs rely on.

Each check is a pre-aggregated count or a key join, so the whole report
is a handful of shuffles of key columns only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.operators.joins import missing_endpoints, pairs_of_both_splits
from couplet.sources.schemas import PAIR_KEYS


def _extra_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows beyond the first of each group (whole rows, or per key)."""
    keys = keys or df.columns
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("v"))


def orphan_pairs(train: DataFrame, test: DataFrame, structures: DataFrame) -> DataFrame:
    """Distinct (split, id) whose first or second atom has no structures row."""
    pairs = pairs_of_both_splits(train, test).select(
        "split", "id", "molecule_name", "atom_index_0", "atom_index_1")
    flagged = missing_endpoints(pairs, structures)
    return flagged.where(F.col("missing_0") | F.col("missing_1")).dropDuplicates(["split", "id"])


def contribution_residuals(train: DataFrame, contributions: DataFrame) -> DataFrame:
    """Target minus the sum of its four parts, per distinct train id with a
    matching contributions row."""
    parts = contributions.dropDuplicates(list(PAIR_KEYS))
    joined = train.dropDuplicates(["id"]).join(parts, list(PAIR_KEYS), "inner")
    return joined.select(
        "id", "type",
        (F.col("scalar_coupling_constant")
         - (F.col("fc") + F.col("sd") + F.col("pso") + F.col("dso"))).alias("residual"))


CHECKS = ["train_repeated_rows", "test_repeated_rows", "structures_repeated_keys",
          "contributions_repeated_keys", "train_null_target", "train_missing_contributions",
          "pairs_missing_atom", "molecules_in_both_splits", "template_ids_not_in_test",
          "test_ids_not_in_template"]


def validate_inputs(train: DataFrame, test: DataFrame, structures: DataFrame,
                    contributions: DataFrame, template: DataFrame) -> DataFrame:
    """Violation counts of the ten checks, zero counts included."""
    spark = train.sparkSession
    test_ids = test.select("id").distinct()
    template_ids = template.select("id").distinct()
    results = {
        "train_repeated_rows": _extra_rows(train),
        "test_repeated_rows": _extra_rows(test),
        "structures_repeated_keys": _extra_rows(structures, ["molecule_name", "atom_index"]),
        "contributions_repeated_keys": _extra_rows(contributions, list(PAIR_KEYS)),
        "train_null_target": train.dropDuplicates(["id"]).agg(
            F.count(F.when(F.col("scalar_coupling_constant").isNull(), 1)).cast("long").alias("v")),
        "train_missing_contributions": train.select("id", *PAIR_KEYS).dropDuplicates(["id"]).join(
            contributions.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_anti")
        .agg(F.count(F.lit(1)).cast("long").alias("v")),
        "pairs_missing_atom": orphan_pairs(train, test, structures).select("id").distinct()
        .agg(F.count(F.lit(1)).cast("long").alias("v")),
        "molecules_in_both_splits": train.select("molecule_name").distinct().join(
            test.select("molecule_name").distinct(), "molecule_name", "inner")
        .agg(F.count(F.lit(1)).cast("long").alias("v")),
        "template_ids_not_in_test": template_ids.join(test_ids, "id", "left_anti")
        .agg(F.count(F.lit(1)).cast("long").alias("v")),
        "test_ids_not_in_template": test_ids.join(template_ids, "id", "left_anti")
        .agg(F.count(F.lit(1)).cast("long").alias("v")),
    }
    out = None
    for name in CHECKS:
        part = results[name].select(F.lit(name).alias("check_name"),
                                    F.col("v").cast("long").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out
