"""Bonds of a molecule, inferred from the distances of its atoms, and what they say
about a pair: how many lie between its atoms, and how they are twisted."""

from __future__ import annotations

from math import radians, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couplet.operators.joins import skew_safe_left_join
from couplet.operators.neighbours import AXES, both_ways, distinct_points, points_within
from couplet.operators.paths import shortest_paths
from couplet.operators.skew import together
from couplet.session import checkpoint_dir

M, A = "molecule_name", "atom_index"
#: Greatest length of a bond with one hydrogen, and of one between other atoms.
TO_HYDROGEN, BETWEEN_HEAVY = 1.3, 1.7
#: Three atoms this close to a line (in degrees) have no plane to measure a twist from.
STRAIGHT = 0.01


def bonds(structures: DataFrame, steps: bool = False) -> DataFrame:
    """Every two bonded atoms: ``atom_index``, ``neighbour_index``, elements and ``dist``;
    with ``steps``, also the way from one to the other (see :func:`points_within`).
    Two hydrogens are never bonded, and an atom without element has no bonds."""
    near = points_within(distinct_points(structures, M, A), max(TO_HYDROGEN, BETWEEN_HEAVY), steps=steps)
    hydrogens = (F.col("atom") == "H").cast("int") + (F.col("neighbour_atom") == "H").cast("int")
    longest = F.when(hydrogens == 1, TO_HYDROGEN).when(hydrogens == 0, BETWEEN_HEAVY)
    return near.where(F.col("dist") <= longest)


def bond_path_length(pairs: DataFrame, structures: DataFrame) -> DataFrame:
    """``split``, ``id``, ``type_bonds`` and ``bonds`` of each distinct pair.

    ``type_bonds`` is what the coupling type claims.  ``bonds`` is the fewest bonds on any
    path between the pair's atoms: 0 for one atom paired with itself, null without a path
    or where ``structures`` lacks an atom."""
    pairs = pairs.dropDuplicates(["split", "id"])
    links = both_ways(bonds(structures)).select(M, F.col(A).alias("a"), F.col("neighbour_index").alias("b"))
    ends = {"start": F.least("atom_index_0", "atom_index_1"), "stop": F.greatest("atom_index_0", "atom_index_1")}
    asked = pairs.select("split", "id", M, "type", *[c.alias(name) for name, c in ends.items()])
    atoms = structures.select(M, F.col(A).alias("start")).distinct()
    paths = shortest_paths(links, asked.join(atoms, [M, "start"], "left_semi"), M)
    first = F.substring("type", 1, 1)
    claimed = F.when(first.rlike("^[0-9]$"), first).cast("int")
    return skew_safe_left_join(asked, paths, [M, "start", "stop"]).select(
        "split", "id", claimed.alias("type_bonds"), F.col("links").cast("int").alias("bonds"))


def _cross(a: Column, b: Column) -> list[Column]:
    (ax, ay, az), (bx, by, bz) = ([v[c] for c in AXES] for v in (a, b))
    return [ay * bz - az * by, az * bx - ax * bz, ax * by - ay * bx]


def _dot(a: list[Column], b: list[Column]) -> Column:
    return sum((x * y for x, y in zip(a[1:], b[1:])), a[0] * b[0])


def cos_torsion(first: Column, middle: Column, last: Column) -> Column:
    """Cosine of the twist of three bonds in a row, given as structs of ``x``, ``y`` and
    ``z`` that lead from atom to atom: 1 if both ends point to the same side of the middle
    bond, -1 if to opposite sides, null if two successive bonds lie on one line."""
    length = lambda v: F.sqrt(_dot(v, v))
    sides = [_cross(first, middle), _cross(middle, last)]
    ways = [[v[c] for c in AXES] for v in (first, middle, last)]
    bent = [length(s) > sin(radians(STRAIGHT)) * length(a) * length(b) for s, a, b in zip(sides, ways, ways[1:])]
    cosine = _dot(*sides) / (length(sides[0]) * length(sides[1]))
    return F.when(bent[0] & bent[1], F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))


def pair_torsions(pairs: DataFrame, structures: DataFrame) -> DataFrame:
    """``split``, ``id``, ``near_atom``, ``far_atom`` and ``cos_torsion`` of every path of
    three bonds over four different atoms between the atoms of a distinct pair whose type
    claims three bonds.  A pair without such a path is absent.

    Each pair takes the few bonds of either end, then keeps the ends that are bonded to
    each other, so its work doesn't depend on the size of its molecule."""
    checkpoint_dir(structures.sparkSession)
    found = bonds(structures, steps=True)
    way = lambda sign: F.struct(*[(sign * F.col(f"step_{c}")).alias(c) for c in AXES])
    links = found.select(M, F.col(A).alias("a"), F.col("neighbour_index").alias("b"), way(1).alias("way")).unionByName(
        found.select(M, F.col("neighbour_index").alias("a"), F.col(A).alias("b"), way(-1).alias("way"))).checkpoint()
    asked = pairs.where(F.col("type").startswith("3")).dropDuplicates(["split", "id"]).select(
        "split", "id", M, "atom_index_0", "atom_index_1")
    asked, links = together([asked, links], M)
    link = lambda a, b, name: links.select(M, F.col("a").alias(a), F.col("b").alias(b), F.col("way").alias(name))
    begun = skew_safe_left_join(asked, link("atom_index_0", "near_atom", "first"), [M, "atom_index_0"]).where(
        "near_atom <> atom_index_1")
    ended = skew_safe_left_join(begun, link("far_atom", "atom_index_1", "last"), [M, "atom_index_1"], key_source=asked)
    ended = ended.where("far_atom <> atom_index_0 and atom_index_0 <> atom_index_1")
    paths = skew_safe_left_join(ended, link("near_atom", "far_atom", "middle"), [M, "near_atom", "far_atom"])
    return paths.where("middle is not null").select(
        "split", "id", "near_atom", "far_atom",
        cos_torsion(F.col("first"), F.col("middle"), F.col("last")).alias("cos_torsion"))
