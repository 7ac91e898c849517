"""Equal-width histograms with every bin present.

The names of the groups are few and given (columns of a table).  One wide
aggregate finds their bounds, which then stand in the expression that
numbers the bins, so values are neither joined nor shuffled; only counts
are.  Bin ``b`` holds the values from its ``lower`` bound up to, but without,
its ``upper`` bound.  The maximum falls in the last bin, and a column whose
minimum equals its maximum puts every value in bin 0.  Empty bins are filled in from a generated range of bin
numbers joined to the (small) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histograms(df: DataFrame, columns: list[str], bins: int,
               name_col: str = "component") -> DataFrame:
    """One row per column and bin: ``bin``, ``lower``, ``upper``, ``count``.
    Columns without a value have no rows."""
    value = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    found = df.agg(*[F.struct(F.min(v), F.max(v)).alias(f"b{i}")
                     for i, v in enumerate(value.values())]).first()
    bounds = {c: tuple(b) for c, b in zip(columns, found) if b[0] is not None}
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, *b) for c, b in bounds.items()],
                                 f"{name_col} string, lo double, hi double").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))

    def edge(number: Column, lo: Column, hi: Column) -> Column:
        return lo + number * ((hi - lo) / F.lit(float(bins)))

    def place(c: str) -> Column:
        lo, hi = map(F.lit, bounds[c])
        if bounds[c][0] == bounds[c][1]:
            return F.when(value[c].isNotNull(), 0)
        guess = F.floor((value[c] - lo) / ((hi - lo) / F.lit(float(bins))))
        # Rounding can put a value on the wrong side of the bounds reported.
        exact = (F.when(value[c] < edge(guess, lo, hi), guess - 1)
                 .when(value[c] >= edge(guess + 1, lo, hi), guess + 1).otherwise(guess))
        return F.when(value[c].isNotNull(), F.greatest(
            F.lit(0), F.least(exact, F.lit(bins - 1)))).cast("int")
    places = F.array(*[F.struct(F.lit(c).alias(name_col), place(c).alias("bin")) for c in bounds]
                     ).cast(f"array<struct<{name_col}:string,bin:int>>")
    counts = df.select(F.inline(places)).where("bin is not null").groupBy(name_col, "bin").count()
    lo, hi, number = F.col("lo"), F.col("hi"), F.col("bin")
    return grid.join(counts, [name_col, "bin"], "left").select(
        name_col, number.cast("int").alias("bin"), edge(number, lo, hi).alias("lower"),
        edge(number + 1, lo, hi).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
