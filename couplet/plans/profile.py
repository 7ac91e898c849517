"""Profiles of the loaded splits: sizes, distinct molecules, extrema,
integer narrowing, histograms, per-type spreads and a per-molecule summary
that exposes skewed molecules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from couplet.operators.histogram import histograms
from couplet.operators.quantiles import approx_quantiles, exact_quantiles, unpivot


def _spark(df: DataFrame):
    return df.sparkSession


def profile_splits(loaded_train: DataFrame, loaded_test: DataFrame) -> DataFrame:
    """Rows, width and distinct molecules of each loaded split."""
    def one(name, df):
        return df.agg(F.lit(name).alias("split"), F.count(F.lit(1)).alias("rows"),
                      F.lit(len(df.columns)).cast("int").alias("columns"),
                      F.count_distinct("molecule_name").alias("molecules"))
    return one("train", loaded_train).unionByName(one("test", loaded_test))


def distinct_molecules(train: DataFrame, test: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Distinct non-null molecules per split; with ``approx_rsd`` a
    HyperLogLog++ estimate of that relative standard deviation instead."""
    def one(name, df):
        agg = (F.count_distinct("molecule_name") if approx_rsd is None
               else F.approx_count_distinct("molecule_name", rsd=approx_rsd))
        return df.agg(F.lit(name).alias("split"), agg.cast("long").alias("molecules"))
    return one("train", train).unionByName(one("test", test))


def column_extrema(df: DataFrame) -> DataFrame:
    """Min and max of every numeric column over non-null, non-NaN values,
    in table order; one aggregate for all columns."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', lo{i}, hi{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {parts}) AS (column_name, min_value, max_value)")


INT_TYPES = [("byte", -128, 127), ("short", -32768, 32767),
             ("int", -2147483648, 2147483647),
             ("long", -9223372036854775808, 9223372036854775807)]


def narrowing_report(splits: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Per split and integer column: range, current type and the smallest
    integer type whose limits strictly enclose the range."""
    rows = []
    for split, df in splits.items():
        types = dict(df.dtypes)
        aggs = []
        for i, c in enumerate(columns):
            aggs += [F.min(c).cast("long").alias(f"lo{i}"), F.max(c).cast("long").alias(f"hi{i}")]
        r = df.agg(*aggs).collect()[0]
        for i, c in enumerate(columns):
            lo, hi = r[f"lo{i}"], r[f"hi{i}"]
            old = {"bigint": "long", "tinyint": "byte", "smallint": "short"}.get(types[c], types[c])
            new = old
            if lo is not None:
                for name, tmin, tmax in INT_TYPES:
                    if lo > tmin and hi < tmax:
                        new = name
                        break
            rows.append((split, c, lo, hi, old, new))
    spark = next(iter(splits.values())).sparkSession
    return spark.createDataFrame(rows, "split string, column_name string, min_value long, "
                                       "max_value long, old_type string, new_type string")


def narrow(df: DataFrame, report: DataFrame, split: str) -> DataFrame:
    """Cast the reported integer columns of one split to their new types."""
    casts = {r["column_name"]: r["new_type"] for r in
             report.where(F.col("split") == split).collect()}
    return df.withColumns({c: F.col(c).cast(t) for c, t in casts.items() if c in df.columns})


def target_histogram(train: DataFrame, bins: int = 1000,
                     target: str = "scalar_coupling_constant") -> DataFrame:
    return histograms(train, [target], bins).drop("component")


def component_histograms(loaded_train: DataFrame, bins: int = 500,
                         components=("fc", "sd", "pso", "dso")) -> DataFrame:
    return histograms(loaded_train, list(components), bins)


def distribution_by_type(loaded_train: DataFrame,
                         measures=("scalar_coupling_constant", "fc")) -> DataFrame:
    """Per type and measure: non-null count, min, quartiles (linear rule), max."""
    long = unpivot(loaded_train, list(measures), name_col="measure", keep=["type"])
    groups = ["type", "measure"]
    present = long.select(*groups).distinct()
    moments = long.where(F.col("value").isNotNull()).groupBy(*groups).agg(
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, groups, "value", [0.25, 0.5, 0.75])
    out = present.join(moments, groups, "left").join(q, groups, "left")
    return out.select("type", "measure", F.coalesce("n", F.lit(0)).cast("long").alias("count"),
                      "min", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"),
                      F.col("q_2").alias("p75"), "max")


def approx_dist_quantiles_by_type(pairs_with_dist: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles of ``dist`` per type (rank
    error at most ``n / accuracy``)."""
    q = approx_quantiles(pairs_with_dist.select("type", F.col("dist").alias("value")),
                         ["type"], "value", [0.25, 0.5, 0.75], accuracy=accuracy)
    types = pairs_with_dist.select("type").distinct()
    out = types.join(q, "type", "left")
    return out.select("type", F.coalesce("n", F.lit(0)).cast("long").alias("pairs"),
                      F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))


def molecule_summary(structures: DataFrame, train_dist: DataFrame, test_dist: DataFrame) -> DataFrame:
    """Per molecule: distinct atoms and hydrogens, distinct train and test
    pairs and the mean distance over the molecule's distinct pairs.

    Every count is a pre-aggregated ``groupBy``; the per-molecule results
    are small and joined with a full outer join on the molecule."""
    atoms = structures.groupBy("molecule_name").agg(
        F.count_distinct("atom_index").alias("atoms"),
        F.count_distinct(F.when(F.col("atom") == "H", F.col("atom_index"))).alias("hydrogens"))
    pairs = (train_dist.select("molecule_name", "id", "dist", F.lit(1).alias("is_train"))
             .unionByName(test_dist.select("molecule_name", "id", "dist",
                                           F.lit(0).alias("is_train"))))
    per_id = pairs.groupBy("molecule_name", "is_train", "id").agg(F.avg("dist").alias("dist"))
    per_mol = per_id.groupBy("molecule_name").agg(
        F.sum("is_train").alias("train_pairs"), F.sum(1 - F.col("is_train")).alias("test_pairs"),
        F.avg("dist").alias("mean_dist"))
    out = atoms.join(per_mol, "molecule_name", "full")
    return out.select("molecule_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("atoms", "hydrogens", "train_pairs", "test_pairs")],
                      "mean_dist")


def preview(df: DataFrame, n: int = 5, order: tuple[str, ...] = ("id",)) -> DataFrame:
    """The first ``n`` rows in key order (a distributed top-n, never a full sort)."""
    return df.orderBy(*order).limit(n)
