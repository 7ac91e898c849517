"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in
    ``links`` (``a``, ``b``: long, not null).

    Alternates large-star and small-star steps, which turn every component into
    a star around its smallest node in a few rounds.  Each round is written to
    the checkpoint folder, so a lost executor costs one round at most."""
    checkpoint_dir(links.sparkSession)
    now = links.select("a", "b").where("a <> b").distinct().checkpoint()

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link each node's neighbours to the smallest of them and itself."""
        if larger:
            around = pairs.union(pairs.select("b", "a")).toDF("a", "b")
        else:
            around = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        joined = around.join(least, "a")
        if larger:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = joined.select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        return out.where("a <> b").distinct()

    def summary(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = None
    while (after := summary(now)) != before:
        before = after
        now = star(star(now, larger=True), larger=False).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
