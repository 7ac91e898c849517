"""Pair features: distance, per-axis squared differences, bond-count prefix
and the 53 group-relative statistics, in a fixed, documented order.

The statistics compare each pair with the other pairs of its molecule that
share its first atom, its second atom, the partner's element, the bond
count or the coupling type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.functions.geometry import axis_squared_distance, euclidean_distance, type_prefix
from couplet.operators.group_stats import GroupStat, attach_group_stats
from couplet.operators.skew import ROWS_TOGETHER

M = "molecule_name"
K_MOL = (M,)
K_A0 = (M, "atom_index_0")
K_A1 = (M, "atom_index_1")
K_ELEMENT = (M, "atom_1")
K_BONDS = (M, "type_0")
K_TYPE = (M, "type")


def _g(name, keys, value, stat, diff=False, div=False):
    return GroupStat(name, keys, value, stat, diff, div)


# The 53 group statistics, in output order.
PAIR_STATS: list[GroupStat] = [
    _g("molecule_couples", K_MOL, None, "count"),
    _g("molecule_dist_mean", K_MOL, "dist", "mean"),
    _g("molecule_dist_min", K_MOL, "dist", "min"),
    _g("molecule_dist_max", K_MOL, "dist", "max"),
    _g("atom_0_couples_count", K_A0, None, "count"),
    _g("atom_1_couples_count", K_A1, None, "count"),
    _g("molecule_atom_index_0_x_1_std", K_A0, "x_1", "std"),
    _g("molecule_atom_index_0_y_1_mean", K_A0, "y_1", "mean", diff=True, div=True),
    _g("molecule_atom_index_0_y_1_max", K_A0, "y_1", "max", diff=True),
    _g("molecule_atom_index_0_y_1_std", K_A0, "y_1", "std"),
    _g("molecule_atom_index_0_z_1_std", K_A0, "z_1", "std"),
    _g("molecule_atom_index_0_dist_mean", K_A0, "dist", "mean", diff=True, div=True),
    _g("molecule_atom_index_0_dist_max", K_A0, "dist", "max", diff=True, div=True),
    _g("molecule_atom_index_0_dist_min", K_A0, "dist", "min", diff=True, div=True),
    _g("molecule_atom_index_0_dist_std", K_A0, "dist", "std", diff=True, div=True),
    _g("molecule_atom_index_1_dist_mean", K_A1, "dist", "mean", diff=True, div=True),
    _g("molecule_atom_index_1_dist_max", K_A1, "dist", "max", diff=True, div=True),
    _g("molecule_atom_index_1_dist_min", K_A1, "dist", "min", diff=True, div=True),
    _g("molecule_atom_index_1_dist_std", K_A1, "dist", "std", diff=True, div=True),
    _g("molecule_atom_1_dist_mean", K_ELEMENT, "dist", "mean"),
    _g("molecule_atom_1_dist_min", K_ELEMENT, "dist", "min", diff=True, div=True),
    _g("molecule_atom_1_dist_std", K_ELEMENT, "dist", "std", diff=True),
    _g("molecule_type_0_dist_std", K_BONDS, "dist", "std", diff=True),
    _g("molecule_type_dist_mean", K_TYPE, "dist", "mean", diff=True, div=True),
    _g("molecule_type_dist_max", K_TYPE, "dist", "max"),
    _g("molecule_type_dist_min", K_TYPE, "dist", "min"),
    _g("molecule_type_dist_std", K_TYPE, "dist", "std", diff=True),
]

# Fine key sets get a join each; the coarse ones (whole molecule, element,
# bond count, type) share one join through a cell table.  The second atom
# comes first: the rows leave the last endpoint join hash-partitioned by
# (molecule, atom_index_1), so that aggregate and its join need no new
# exchange of the rows.
PAIR_STAT_BATCHES = [[K_A1], [K_A0], [K_MOL, K_ELEMENT, K_BONDS, K_TYPE]]

# The 51 model inputs, in model order.
MODEL_INPUTS: list[str] = [
    "molecule_atom_index_0_dist_min", "molecule_atom_index_0_dist_max",
    "molecule_atom_index_1_dist_min", "molecule_atom_index_0_dist_mean",
    "molecule_atom_index_0_dist_std", "dist", "molecule_atom_index_1_dist_std",
    "molecule_atom_index_1_dist_max", "molecule_atom_index_1_dist_mean",
    "molecule_atom_index_0_dist_max_diff", "molecule_atom_index_0_dist_max_div",
    "molecule_atom_index_0_dist_std_diff", "molecule_atom_index_0_dist_std_div",
    "atom_0_couples_count", "molecule_atom_index_0_dist_min_div",
    "molecule_atom_index_1_dist_std_diff", "molecule_atom_index_0_dist_mean_div",
    "atom_1_couples_count", "molecule_atom_index_0_dist_mean_diff", "molecule_couples",
    "atom_index_1", "molecule_dist_mean", "molecule_atom_index_1_dist_max_diff",
    "molecule_atom_index_0_y_1_std", "molecule_atom_index_1_dist_mean_diff",
    "molecule_atom_index_1_dist_std_div", "molecule_atom_index_1_dist_mean_div",
    "molecule_atom_index_1_dist_min_diff", "molecule_atom_index_1_dist_min_div",
    "molecule_atom_index_1_dist_max_div", "molecule_atom_index_0_z_1_std", "y_0",
    "molecule_type_dist_std_diff", "molecule_atom_1_dist_min_diff",
    "molecule_atom_index_0_x_1_std", "molecule_dist_min",
    "molecule_atom_index_0_dist_min_diff", "molecule_atom_index_0_y_1_mean_diff",
    "molecule_type_dist_min", "molecule_atom_1_dist_min_div", "atom_index_0",
    "molecule_dist_max", "molecule_atom_1_dist_std_diff", "molecule_type_dist_max",
    "molecule_atom_index_0_y_1_max_diff", "molecule_type_0_dist_std_diff",
    "molecule_type_dist_mean_diff", "molecule_atom_1_dist_mean",
    "molecule_atom_index_0_y_1_mean_div", "molecule_type_dist_mean_div", "type",
]

TARGET = "scalar_coupling_constant"


def stats_named(*names: str) -> list[GroupStat]:
    """The preset statistics whose name or diff / div column is among ``names``."""
    wanted = set(names)
    return [s for s in PAIR_STATS if wanted & set(s.output_columns())]


def stat_columns(specs: list[GroupStat]) -> list[str]:
    return [c for s in specs for c in s.output_columns()]


def with_distance(pairs: DataFrame) -> DataFrame:
    """Add ``dist``, the L2 distance between the two attached atoms."""
    return pairs.withColumn("dist", euclidean_distance(("x_0", "y_0", "z_0"),
                                                       ("x_1", "y_1", "z_1")))


def with_geometry(pairs: DataFrame) -> DataFrame:
    """Add ``dist``, the squared axis differences ``dist_x/y/z`` and ``type_0``."""
    return pairs.select(
        "*",
        euclidean_distance(("x_0", "y_0", "z_0"), ("x_1", "y_1", "z_1")).alias("dist"),
        axis_squared_distance("x_0", "x_1").alias("dist_x"),
        axis_squared_distance("y_0", "y_1").alias("dist_y"),
        axis_squared_distance("z_0", "z_1").alias("dist_z"),
        type_prefix("type").alias("type_0"),
    )


def pair_features(loaded: DataFrame, specs: list[GroupStat] | None = None, *,
                  key_source: DataFrame | None = None, rows_per_task: int = 1_000_000,
                  sample_fraction: float = 0.01) -> DataFrame:
    """Loaded pairs -> geometry plus group statistics (all 53 by default).

    Train (18 loaded columns) gives 76 columns, test (13) gives 71.
    ``key_source`` is the pair table before atoms were attached; hot keys
    are estimated from it so that estimating them does not repeat the
    joins.  Every family of statistics reads ``loaded`` again: for many
    families, pass stored or persisted rows, which the caller releases.
    The other keywords tune salting (see
    :func:`couplet.operators.group_stats.attach_group_stats`)."""
    specs = PAIR_STATS if specs is None else specs
    rows = with_geometry(loaded)
    used = {tuple(s.keys) for s in specs}
    batches = [[k for k in b if k in used] for b in PAIR_STAT_BATCHES]
    batches = [b for b in batches if b]
    covered = {k for b in batches for k in b}
    batches += [[k] for k in dict.fromkeys(tuple(s.keys) for s in specs) if k not in covered]
    return attach_group_stats(rows, specs, batches, key_source=key_source,
                              rows_per_task=rows_per_task,
                              sample_fraction=sample_fraction)


def features_of_parts(parts: list[tuple[DataFrame, DataFrame]], specs: list[GroupStat] | None = None) -> DataFrame:
    """:func:`pair_features` of loaded pairs that come in parts of whole molecules, each
    with its ``key_source``.  All but the first part hold molecules too large for one task."""
    (usual, keys), *large = parts
    found = [pair_features(usual, specs, key_source=keys)] + [
        pair_features(rows, specs, key_source=keys, rows_per_task=ROWS_TOGETHER) for rows, keys in large]
    return reduce(DataFrame.unionByName, found)
