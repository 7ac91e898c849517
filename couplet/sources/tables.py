"""Readers for the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couplet.sources.schemas import SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema.

    Columns bind by name; a column whose stored type differs from the
    declared one fails the read instead of being silently re-typed.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the source tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        alias = {"contributions": "scalar_coupling_contributions"}.get(name, name)
        if alias not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, alias)
