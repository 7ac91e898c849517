"""Shortest paths in many graphs at once, each graph a group of rows.

Searches start from both ends of every question and grow by one link in turn, so a
path of n links takes n rounds on balls of half its length.  Questions that are open
after a few rounds are checked for a way at all: no search has to exhaust a huge
component to find out that there is none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.operators.joins import skew_safe_left_join
from couplet.operators.quantiles import settled
from couplet.session import checkpoint_dir


def components(links: DataFrame, group: str) -> DataFrame:
    """``group``, ``node`` and ``parent``, the smallest node of its component, for every
    linked node.

    ``links`` (``group``, ``a``, ``b``) holds every link in both directions.  Each round,
    a node and its parent are offered the grandparents of its neighbours and its own,
    and take the smallest.  That joins neighbouring trees and halves their height, so
    the number of rounds grows with the logarithm of the longest path."""
    parents = links.groupBy(group, F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        group, "node", F.least("node", "b").alias("parent")).checkpoint()
    while True:
        above = parents.select(group, F.col("node").alias("parent"), F.col("parent").alias("grand"))
        up = skew_safe_left_join(parents, above, [group, "parent"]).checkpoint()
        near = links.join(up.select(group, F.col("node").alias("b"), "grand"), [group, "b"]).groupBy(
            group, F.col("a").alias("node")).agg(F.min("grand").alias("near"))
        around = up.join(near, [group, "node"])
        offers = reduce(DataFrame.unionByName, [
            around.select(group, "node", F.least("parent", "grand", "near").alias("new"), F.col("parent").alias("old")),
            around.select(group, F.col("parent").alias("node"), F.col("near").alias("new"), F.lit(None).alias("old"))])
        taken = offers.groupBy(group, "node").agg(F.min("new").alias("parent"), F.max("old").alias("old")).checkpoint()
        parents = taken.drop("old")
        if taken.where("parent <> old").isEmpty():
            return parents


def _connected(questions: DataFrame, links: DataFrame, group: str) -> DataFrame:
    """The questions whose two ends are in one component."""
    groups = settled(questions.select(group).distinct())
    parents = components(links.join(groups, group, "left_semi"), group)
    for end in ("start", "stop"):
        of_end = parents.select(group, F.col("node").alias(end), F.col("parent").alias(f"{end}_parent"))
        questions = questions.join(of_end, [group, end])
    return questions.where("start_parent = stop_parent").select(group, "start", "stop")


def _grown(balls: DataFrame, links: DataFrame, group: str, steps: int) -> DataFrame:
    """``balls`` with the nodes that are ``steps`` links from their roots."""
    edge = balls.where(F.col("steps") == steps - 1).join(links.withColumnRenamed("a", "node"), [group, "node"])
    new = edge.select(group, "root", F.col("b").alias("node"), F.lit(steps).alias("steps"))
    return balls.unionByName(new).groupBy(group, "root", "node").agg(F.min("steps").alias("steps"))


def shortest_paths(links: DataFrame, questions: DataFrame, group: str, patience: int = 4) -> DataFrame:
    """``group``, ``start``, ``stop`` and ``links``, the fewest links on any path between
    the two, for the distinct ``questions`` (``group``, ``start``, ``stop``) that have one.

    ``links`` (``group``, ``a``, ``b``) holds every link once in each direction.  After
    ``patience`` rounds, questions without any path are dropped.  Each round is written to
    the shared folder; a lost executor costs one round at most."""
    checkpoint_dir(links.sparkSession)
    links = links.select(group, "a", "b").checkpoint()
    questions = questions.select(group, "start", "stop").where("start is not null and stop is not null").distinct()
    found = [questions.where("start = stop").withColumn("links", F.lit(0))]
    open_ = questions.where("start <> stop").checkpoint()
    balls = {end: open_.select(group, F.col(end).alias("root"), F.col(end).alias("node")).distinct()
             .withColumn("steps", F.lit(0)) for end in ("start", "stop")}
    rounds = 0
    while not open_.isEmpty():
        if rounds == patience:
            open_ = _connected(open_, links, group).checkpoint()
        end = ("start", "stop")[rounds % 2]
        rounds += 1
        needed = open_.select(group, F.col(end).alias("root")).distinct()
        balls[end] = _grown(balls[end].join(needed, [group, "root"], "left_semi"), links, group,
                            (rounds + 1) // 2).checkpoint()
        a, b = (balls[e].select(group, F.col("root").alias(e), "node", F.col("steps").alias(f"from_{e}"))
                for e in ("start", "stop"))
        # Balls whose radii add up to n have a node in common if the path has n links.
        met = (open_.join(a, [group, "start"]).join(b, [group, "stop", "node"]).groupBy(group, "start", "stop")
               .agg(F.min(F.col("from_start") + F.col("from_stop")).alias("links")).checkpoint())
        found.append(met)
        open_ = open_.join(met, [group, "start", "stop"], "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, found)
