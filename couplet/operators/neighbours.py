"""Pairs of points of a group that are close to each other in space.

Comparing all points of a group would take a number of steps that grows with the
square of the largest group.  Space is cut into cells instead, twice as wide as the
radius.  A point stands in one cell and visits the up to eight cells that its
surroundings reach, so only points that share a cell are compared.  A group is dealt
over many tasks by its cells, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couplet.functions.geometry import euclidean_distance
from couplet.functions.numeric import finite_or_null

AXES = ("x", "y", "z")
_CELLS = 1 << 20


def distinct_points(points: DataFrame, group: str, index: str) -> DataFrame:
    """One row for each point: repeated rows count once."""
    return points.dropDuplicates([group, index])


def points_within(points: DataFrame, radius: float, *, group: str = "molecule_name",
                  index: str = "atom_index", labels: tuple[str, ...] = ("atom",),
                  steps: bool = False) -> DataFrame:
    """Every two points of a ``group`` that are at most ``radius`` apart, once.

    Columns: ``group``; ``index`` (the smaller number) and ``neighbour_index``; each of
    ``labels`` of both, the second as ``neighbour_<label>``; ``dist``; and with ``steps``,
    ``step_x`` to ``step_z``, which lead from the first to the second.

    ``points`` has one row for each point (see :func:`distinct_points`).  Points with a
    null group or number, or a null or non-finite coordinate, are close to nothing."""
    placed = points.select(group, index, *labels, *AXES).where(F.col(index).isNotNull())
    for axis in AXES:
        placed = placed.where(finite_or_null(axis).isNotNull())
    width = 2 * radius * (1 + 1e-9)

    def cell(value: Column) -> Column:
        return F.floor(F.greatest(F.least(value / width, F.lit(1e15)), F.lit(-1e15)))

    def key(*cells: Column) -> Column:
        """Far cells may share a key; their points are told apart by distance."""
        packed = F.lit(0).cast("long")
        for c in cells:
            packed = packed * _CELLS + F.pmod(c, F.lit(_CELLS))
        return packed.alias("__cell")

    home = placed.select(
        F.col(group), F.col(index).alias("neighbour_index"),
        *[F.col(c).alias(f"neighbour_{c}") for c in (*labels, *AXES)], key(*(cell(F.col(a)) for a in AXES)))
    visits = placed
    for axis in AXES:
        reached = F.sequence(cell(F.col(axis) - radius), cell(F.col(axis) + radius))
        visits = visits.select("*", F.explode(reached).alias(f"__{axis}"))
    visits = visits.select(group, index, *labels, *AXES, key(*(F.col(f"__{a}") for a in AXES)))
    dist = euclidean_distance(AXES, tuple(f"neighbour_{a}" for a in AXES))
    ways = [(F.col(f"neighbour_{a}") - F.col(a)).alias(f"step_{a}") for a in AXES] if steps else []
    return (visits.join(home, [group, "__cell"]).where(F.col(index) < F.col("neighbour_index"))
            .withColumn("dist", dist).where(F.col("dist") <= radius)
            .select(group, index, "neighbour_index", *labels, *[f"neighbour_{c}" for c in labels], "dist", *ways))


def both_ways(pairs: DataFrame, group: str = "molecule_name", index: str = "atom_index",
              labels: tuple[str, ...] = ("atom",)) -> DataFrame:
    """Pairs of :func:`points_within`, each as seen from either point."""
    ends = [(index, "neighbour_index"), *((c, f"neighbour_{c}") for c in labels)]
    turned = pairs.select(group, "dist", *[F.col(b).alias(a) for a, b in ends], *[F.col(a).alias(b) for a, b in ends])
    return pairs.unionByName(turned)
