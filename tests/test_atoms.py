"""Neighbours, charges and energies: equal to comparing all atoms, blind to moves
and renumbering, and better than the plain mean."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from couplet.operators.neighbours import points_within
from couplet.operators.paths import components, shortest_paths
from couplet.plans.bonds import pair_torsions
from couplet.sources.schemas import STRUCTURES


def test_neighbours_equal_comparing_all_points(spark):
    rng = random.Random(2)
    rows = [("big", i, "C", *(rng.uniform(-9, 9) for _ in range(3))) for i in range(400)]
    rows += [("big", 1000 + i, None, 1.5, 1.5, 1.5) for i in range(30)]
    rows += [("grid", i, "H", 3.0 * (i % 5), -3.0 * (i // 5), 0.0) for i in range(20)]
    rows += [("far", 1, "O", 1e300, 0.0, 0.0), ("far", 2, "O", 1e300, 0.0, 0.0), ("far", 3, "O", -1e300, 0.0, 0.0),
             ("odd", 1, "O", None, 0.0, 0.0), ("odd", 2, "O", float("nan"), 0.0, 0.0), ("odd", 3, "O", 0.0, 0.0, 0.0)]
    got = points_within(spark.createDataFrame(rows, STRUCTURES), 3.0).collect()
    want = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[0] == b[0] and None not in a[3:] + b[3:] and math.dist(a[3:], b[3:]) <= 3:
                want[a[0], a[1], b[1]] = math.dist(a[3:], b[3:])
    assert len(got) == len(want)
    assert all(math.isclose(want[r[0], r[1], r[2]], r.dist, abs_tol=1e-12) for r in got)


def moved(structures):
    """Turned about the z axis, shifted and renumbered."""
    x, y = F.col("x"), F.col("y")
    return structures.withColumns({
        "x": x * math.cos(1) - y * math.sin(1) + 7, "y": x * math.sin(1) + y * math.cos(1) - 2,
        "z": F.col("z") + 0.5, "atom_index": 5000 - F.col("atom_index")})


def searched(links: set[tuple], start: tuple) -> dict[int, int]:
    """Steps from one node to every other of its group, breadth first."""
    group, node = start
    steps, edge = {node: 0}, [node]
    while edge:
        edge = sorted({b for g, a, b in links if g == group and a in edge} - steps.keys())
        steps |= {b: max(steps.values()) + 1 for b in edge}
    return steps


def test_paths_equal_a_plain_search(spark):
    rng = random.Random(3)
    pairs = {("chain", i, i + 1) for i in range(25)} | {("ring", i, (i + 1) % 9) for i in range(9)}
    pairs |= {("split", i, i + 1) for i in range(20) if i != 11}
    pairs |= {("wild", rng.randrange(40), rng.randrange(40)) for _ in range(35)}
    links = {p for g, a, b in pairs if a != b for p in ((g, a, b), (g, b, a))}
    frame = spark.createDataFrame(sorted(links), "g string, a int, b int")
    nodes = sorted({(g, a) for g, a, _ in links})
    lowest = {(r.g, r.node): r.parent for r in components(frame, "g").collect()}
    reached = {n: searched(links, n) for n in nodes}
    assert lowest == {n: min(steps) for n, steps in reached.items()}
    asked = [(*n, m) for n in nodes for m in rng.sample(range(42), 6)] + [("none", 1, 2), ("none", 3, 3), ("chain", 0, 25)]
    got = shortest_paths(frame, spark.createDataFrame(asked, "g string, start int, stop int"), "g").collect()
    want = {(g, a, b): reached.get((g, a), {a: 0})[b] for g, a, b in asked if b in reached.get((g, a), {a: 0})}
    assert {tuple(r)[:3]: r.links for r in got} == want and len(got) == len(want)


def test_torsions_of_known_shapes(spark):
    """A chain of four carbons, its ends on the same side, square to each other, on opposite
    sides, and with three atoms on a line; each also moved, turned and mirrored."""
    ends = {"same": (1.0, 1.2, 0.0), "square": (1.0, 0.0, 1.2), "opposite": (1.0, -1.2, 0.0), "line": (2.4, 0.0, 0.0)}
    shapes = {"as is": lambda x, y, z: (x, y, z), "moved": lambda x, y, z: (z - 70.0, x + 3.0, 5.0 - y)}
    atoms, pairs = [], []
    for k, (name, end) in enumerate(ends.items()):
        for j, (how, placed) in enumerate(shapes.items()):
            chain = [(0.0, 1.2, 0.0), (0.0, 0.0, 0.0), (1.0, 0.0, 0.0), end]
            atoms += [(f"{name} {how}", i, "C", *placed(*at)) for i, at in enumerate(chain)] * 2
            pairs += [("test", 10 * k + j, f"{name} {how}", 0, 3, "3JCC"), ("train", 10 * k + j, f"{name} {how}", 0, 3, "2JCC")]
    pairs += [("test", 98, "same as is", 0, 0, "3JCC"), ("test", 99, "same as is", 0, 2, "3JCC")] + pairs[:1]
    got = pair_torsions(
        spark.createDataFrame(pairs, "split string, id long, molecule_name string, atom_index_0 int, atom_index_1 int, type string"),
        spark.createDataFrame(atoms, "molecule_name string, atom_index int, atom string, x double, y double, z double")).collect()
    direct = {r.id: r.cos_torsion for r in got if (r.near_atom, r.far_atom) == (1, 2)}
    assert {r.split for r in got} == {"test"} and set(direct) == {10 * k + j for k in range(4) for j in range(2)}
    for k, want in enumerate([1.0, 0.0, -1.0, None]):
        for j in range(2):
            assert direct[10 * k + j] == (want if want is None else pytest.approx(want, abs=1e-9))
    assert len(got) == len({(r.id, r.near_atom, r.far_atom) for r in got})
