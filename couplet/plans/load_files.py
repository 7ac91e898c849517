"""From source text files to stored pair tables that every other job can use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couplet.operators.joins import load_test_pairs, load_train_pairs
from couplet.plans.profile import narrow, narrowing_report
from couplet.sources.ingest import ingest
from couplet.sources.schemas import SCHEMAS
from couplet.sources.tables import Tables, table_path

INTEGER_COLUMNS = ["id", "atom_index_0", "atom_index_1"]


def load_text_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load ``<table>.csv`` of all eight source tables from ``folder``.

    Writes below ``out``: ``tables``, a folder of source tables for any job;
    ``quarantine``, the rows that did not fit; and ``pairs``, loaded train and
    loaded test with each integer column in the smallest type that strictly
    encloses its range.  Returns the stored pairs of both splits in their
    declared types; columns that test lacks are null there."""
    ingest(spark, {name: table_path(folder, name, "csv") for name in SCHEMAS},
           f"{out}/tables", f"{out}/quarantine", fmt="csv")
    t = Tables(spark, f"{out}/tables")
    # Joins keep every pair as it is, so the source tables give the ranges.
    ranges = narrowing_report({"train": t.train, "test": t.test}, INTEGER_COLUMNS)
    loaded = {"train": load_train_pairs(t.train, t.contributions, t.structures),
              "test": load_test_pairs(t.test, t.structures)}
    stored = []
    for split, pairs in loaded.items():
        path = table_path(f"{out}/pairs", split)
        narrow(pairs, ranges, split).write.parquet(path)
        back = spark.read.parquet(path)
        stored.append(back.select(F.lit(split).alias("split"), *[
            F.col(f.name).cast(f.dataType) for f in pairs.schema]))
    train, test = stored
    return train.unionByName(test, allowMissingColumns=True)
