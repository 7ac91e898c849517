"""Joins that build the pair tables: target components and both endpoints.

All joins are left joins on the declared keys, so every pair survives; a
missing match gives nulls and a repeated key on the right multiplies rows,
which is what a caller inspecting dirty input needs to see.  No side is
forced to broadcast: ``structures`` grows with the data, and the planner
(with AQE) broadcasts it only when its measured size is under the session's
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.operators.skew import estimate_hot_keys, salted_left_join
from couplet.sources.schemas import PAIR_KEYS

COMPONENTS = ("fc", "sd", "pso", "dso")
ATOM_FIELDS = ("atom", "x", "y", "z")


def skew_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str],
                        key_source: DataFrame | None = None, rows_per_task: int = 1_000_000,
                        sample_fraction: float = 0.01) -> DataFrame:
    """Left join whose hot keys (estimated from a sample of ``key_source``,
    default ``left``) are spread over several tasks; equals a plain left
    join, with the columns of ``left`` then the non-key columns of ``right``."""
    source = key_source if key_source is not None else left
    hot = estimate_hot_keys(source, keys, rows_per_task=rows_per_task,
                            sample_fraction=sample_fraction)
    return salted_left_join(left, right, keys, hot=hot)


def attach_contributions(pairs: DataFrame, contributions: DataFrame,
                         keys: tuple[str, ...] = PAIR_KEYS,
                         components: tuple[str, ...] = COMPONENTS) -> DataFrame:
    """Left-join the target components onto each pair by all four pair keys."""
    right = contributions.select(*keys, *components)
    joined = skew_safe_left_join(pairs, right, list(keys))
    return joined.select(*pairs.columns, *components)


def attach_endpoint(pairs: DataFrame, structures: DataFrame, endpoint: int,
                    group: str = "molecule_name", index_prefix: str = "atom_index_",
                    fields: tuple[str, ...] = ATOM_FIELDS,
                    key_source: DataFrame | None = None) -> DataFrame:
    """Attach one endpoint's attributes, suffixed ``_<endpoint>``.

    The lookup key ``atom_index`` is dropped and ``atom, x, y, z`` become
    ``atom_i, x_i, y_i, z_i``.  An atom shared by very many pairs is a hot
    key of this join and is salted."""
    key = f"{index_prefix}{endpoint}"
    right = structures.select(
        F.col(group), F.col("atom_index").alias(key),
        *[F.col(f).alias(f"{f}_{endpoint}") for f in fields])
    joined = skew_safe_left_join(pairs, right, [group, key], key_source=key_source)
    return joined.select(*pairs.columns, *[f"{f}_{endpoint}" for f in fields])


def attach_endpoints(pairs: DataFrame, structures: DataFrame,
                     group: str = "molecule_name",
                     key_source: DataFrame | None = None) -> DataFrame:
    """Attach element and coordinates of both atoms of each pair.  Hot atom
    keys of both joins are estimated from ``key_source``, a table with the same
    keys that is cheap to read (default: the pairs as given)."""
    source = pairs if key_source is None else key_source
    first = attach_endpoint(pairs, structures, 0, group, key_source=source)
    return attach_endpoint(first, structures, 1, group, key_source=source)


def load_train_pairs(train: DataFrame, contributions: DataFrame,
                     structures: DataFrame) -> DataFrame:
    """Train pairs with their four components and both atoms attached
    (18 columns: six train columns, fc, sd, pso, dso, atom_0..z_0, atom_1..z_1)."""
    return attach_endpoints(attach_contributions(train, contributions), structures,
                            key_source=train)


def load_test_pairs(test: DataFrame, structures: DataFrame) -> DataFrame:
    """Test pairs with both atoms attached (13 columns)."""
    return attach_endpoints(test, structures)


def pairs_of_both_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test pairs in one table with a ``split`` column."""
    cols = ["id", "molecule_name", "atom_index_0", "atom_index_1", "type"]
    return (train.select(F.lit("train").alias("split"), *cols)
            .unionByName(test.select(F.lit("test").alias("split"), *cols)))


def missing_endpoints(pairs: DataFrame, structures: DataFrame,
                      group: str = "molecule_name") -> DataFrame:
    """Flags ``missing_0`` / ``missing_1``: the endpoint has no row in
    ``structures``.  Atom keys are made distinct first (a pre-aggregated
    shuffle), so repeated atom rows never multiply pairs here."""
    atoms = structures.select(group, "atom_index").distinct()
    out = pairs
    for i in (0, 1):
        key = f"atom_index_{i}"
        present = atoms.select(F.col(group), F.col("atom_index").alias(key),
                               F.lit(True).alias(f"_present_{i}"))
        out = skew_safe_left_join(out, present, [group, key], key_source=pairs)
        out = out.withColumn(f"missing_{i}", F.col(f"_present_{i}").isNull()).drop(f"_present_{i}")
    return out.select(*pairs.columns, "missing_0", "missing_1")
