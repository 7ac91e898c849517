"""Compare the distribution of each model input between train and test."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couplet.operators.quantiles import unpivot


def _edges(rows: DataFrame, columns: list[str], parts: int) -> list[set[float]]:
    """For each column, values that cut it into ``parts`` of about equal weight."""
    shares = [i / parts for i in range(parts + 1)]
    found = rows.agg(*[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None)), shares, 20 * parts).alias(c)
                       for c in columns]).first()
    return [set(found[c] or ()) for c in columns]


def feature_drift(train: DataFrame, test: DataFrame, columns: list[str], parts: int = 250) -> DataFrame:
    """``feature``, ``train_mean``, ``test_mean``, ``shift`` and ``ks`` of each column.

    ``shift`` is the difference of means in population deviations of train, null where
    that is 0.  ``ks`` is the largest gap between the two running shares.  All columns are
    counted in bins at once.  Between two edges lie at most ``1 / parts`` of either side,
    which bounds the error of ``ks``; frequent values are edges themselves.  Nulls and NaN
    are skipped; a side without values makes a measure null."""
    spark = train.sparkSession
    sides = {"train": train.select(*columns), "test": test.select(*columns)}
    edges = [sorted(a | b) for a, b in zip(*(_edges(s, columns, parts) for s in sides.values()))]
    bins = [f"__{i}" for i in range(len(columns))]
    splits = [[-float("inf"), *(e for e in own if abs(e) < float("inf")), float("inf")] for own in edges]
    splits = [s if len(s) > 2 else [-float("inf"), 0.0, float("inf")] for s in splits]
    cut = Bucketizer(splitsArray=splits, inputCols=bins, outputCols=[f"{b}_bin" for b in bins], handleInvalid="keep")
    counts = None
    for side, rows in sides.items():
        values = rows.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(b) for c, b in zip(columns, bins)])
        long = unpivot(cut.transform(values), [f"{b}_bin" for b in bins], "feature", "bin")
        here = long.where("bin is not null").groupBy("feature", "bin").agg(
            F.count("*").alias(side), F.lit(0).cast("long").alias("test" if side == "train" else "train"))
        counts = here if counts is None else counts.unionByName(here)
    both = counts.groupBy("feature", "bin").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    up_to, whole = Window.partitionBy("feature").orderBy("bin"), Window.partitionBy("feature")
    share = lambda side: F.try_divide(F.sum(side).over(up_to), F.sum(side).over(whole))
    ks = both.select("feature", F.abs(share("train") - share("test")).alias("gap")).groupBy("feature").agg(
        F.max("gap").alias("ks"))
    value = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None))
    # Rounding may leave a constant column with a tiny deviation.
    deviation = lambda v: F.when(F.max(v) > F.min(v), F.stddev_pop(v))
    moments = {side: rows.agg(*[f(value(c)).alias(f"{name}{i}") for i, c in enumerate(columns)
                                for name, f in (("m", F.avg), ("s", deviation))]).first()
               for side, rows in sides.items()}
    measured = []
    for i, (c, b) in enumerate(zip(columns, bins)):
        a, z, s = moments["train"][f"m{i}"], moments["test"][f"m{i}"], moments["train"][f"s{i}"]
        measured.append((f"{b}_bin", c, a, z, (z - a) / s if s and z is not None else None))
    table = spark.createDataFrame(measured, "bin_name string, feature string, train_mean double, "
                                            "test_mean double, shift double")
    found = ks.withColumnRenamed("feature", "bin_name")
    return table.join(found, "bin_name", "left").select("feature", "train_mean", "test_mean", "shift", "ks")
