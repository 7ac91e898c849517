"""Mix the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couplet.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Up to so many sources, their decisions go to the texts; beyond, both are shuffled.
MOST_BROADCAST = 100_000
_ADDED = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """A plain quality weight: words of an average length usual in prose make
    a document four times as likely to be drawn early."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(mean.between(3, 12), 1.0).otherwise(0.25)


def source_targets(sizes: DataFrame, shares: tuple[float, ...], total: float,
                   epochs: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, get the weights ``shares`` in turn.  Together they share
    ``total`` times all words by weight.  No source gives more than ``epochs``
    times its size; what it can't give is shared by the others."""
    weighed = sizes.withColumn("n", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn(
        "w", F.element_at(F.lit(list(shares)), (F.col("n") % len(shares) + 1).cast("int")))
    # The sources that fill up first are those with the least room for their weight.
    room = Window.orderBy(F.col("source_size") / F.col("w"), "n")
    before = room.rowsBetween(Window.unboundedPreceding, -1)
    rest = room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * total
             - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * epochs) / F.sum("w").over(rest)
    # Filling too few or too many sources both gives a lower level.
    levels = weighed.withColumn("each", level).withColumn("level", F.max("each").over(everything))
    return levels.select("source", "source_size", F.least(
        F.col("source_size") * float(epochs), F.col("level") * F.col("w")).alias("target"))


def mix_sources(docs: DataFrame, *, shares: tuple[float, ...] = (5.0, 2.0, 1.0),
                total: float = 1.5, epochs: int = 2, weight: Column | None = None,
                seed: int = 11, ranges: int = 4096) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (words to take
    from the source) and ``taken`` (words taken from the document).

    Efraimidis-Spirakis sampling: each document gets an exponential key divided
    by its quality ``weight`` (by default :func:`prose_weight`).  A source gives
    complete epochs first; the rest of its target is filled with whole documents
    in key order, up to the document that brings the sum nearest.  Running sums
    are taken over ``ranges`` ranges of the key, then inside one range for each
    source, so a source of any size stays spread out.

    Needs ``doc_id``, ``source`` and ``text``; replaces columns with the names it
    adds.  A null source is a source of its own and null text has size 0.
    Rows equal in id and text share one key and one decision.  An empty table
    stays empty.  Equal input gives equal output."""
    checkpoint_dir(docs.sparkSession)
    size = word_count(F.col("text"))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / 2.0 ** 53
    keyed = docs.drop(*_ADDED).withColumn("size", size)
    keyed = keyed.withColumn("__key", -F.log(chance) / (
        prose_weight(F.col("text"), F.col("size")) if weight is None else weight))
    keyed = keyed.withColumn("__range", F.floor((1 - F.exp(-F.col("__key"))) * ranges))
    rows = keyed.select("source", "size", "__key", "__range").checkpoint()

    by_range = rows.groupBy("source", "__range").agg(F.sum("size").alias("sum")).checkpoint()
    targets = source_targets(
        by_range.groupBy("source").agg(F.sum("sum").alias("source_size")), shares, total, epochs)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    plan = targets.withColumn("full", F.coalesce(full, F.lit(0))).withColumn(
        "rest", F.col("target") - F.col("full") * F.col("source_size")).checkpoint()
    other = plan.select(F.col("source").alias("__s"), "rest")
    same = F.col("source").eqNullSafe(F.col("__s"))
    running = F.sum("sum").over(Window.partitionBy("source").orderBy("__range"))
    last = (by_range.withColumn("upto", running).join(other, same)
            .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("sum") <= F.col("rest")))
            .select("__s", F.col("__range").alias("__last"),
                    (F.col("rest") - F.col("upto") + F.col("sum")).alias("left")))
    inside = F.sum("size").over(Window.partitionBy("source").orderBy("__key"))
    cut = (rows.join(last, same & (F.col("__range") == F.col("__last")))
           .withColumn("upto", inside).where(F.col("upto") - F.col("size") / 2 <= F.col("left"))
           .groupBy("__s").agg(F.max("__key").alias("__upto")))
    decisions = (plan.withColumnRenamed("source", "__s")
                 .join(last.withColumnRenamed("__s", "__t"), F.expr("__s <=> __t"), "left")
                 .join(cut.withColumnRenamed("__s", "__u"), F.expr("__s <=> __u"), "left")
                 .select("__s", "source_size", "target", "full", "__last", "__upto"))
    more = (F.col("__range") < F.col("__last")) | (
        (F.col("__range") == F.col("__last")) & (F.col("__key") <= F.col("__upto")))
    decisions = decisions.checkpoint()
    if decisions.count() <= MOST_BROADCAST:
        decisions = F.broadcast(decisions)
    return (keyed.join(decisions, same, "left")
            .withColumn("taken", F.col("size") * (F.col("full") + F.coalesce(
                more.cast("int"), F.lit(0))))
            .select(*[c for c in docs.columns if c not in _ADDED], *_ADDED))
