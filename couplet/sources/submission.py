"""Submission files and the stored submission table.

The export is a headered, comma-separated text file with columns ``id`` and
``scalar_coupling_constant`` and no index, written by the executors in
parallel (one file per partition).  The stored table is versioned: a merge
writes a complete new version and then moves a small pointer to it, so a
reader sees either the old or the new table, never a half-written one, and
merging the same batch twice gives the same table.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couplet.sources.store import read_text, write_text

SUBMISSION_SCHEMA = "id long, scalar_coupling_constant double"


def write_submission(scored: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``id, scalar_coupling_constant`` with a header line."""
    out = scored.select(F.col("id").cast("long"), F.col("scalar_coupling_constant").cast("double"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("enforceSchema", False)
            .schema(SUBMISSION_SCHEMA).csv(path))


class SubmissionTable:
    """A table of ``id, scalar_coupling_constant`` updated by id."""

    POINTER = "current.json"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> str | None:
        text = read_text(self.spark, f"{self.root}/{self.POINTER}")
        return json.loads(text)["version"] if text else None

    def read(self) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no submission table at {self.root}")
        return self.spark.read.schema(SUBMISSION_SCHEMA).parquet(version)

    def _publish(self, df: DataFrame) -> DataFrame:
        version = f"{self.root}/v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(version)
        write_text(self.spark, f"{self.root}/{self.POINTER}", json.dumps({"version": version}))
        return self.read()

    def initialise(self, template: DataFrame) -> DataFrame:
        """Start the table from the template unless it already exists."""
        if self.current() is not None:
            return self.read()
        return self._publish(template.select("id", "scalar_coupling_constant")
                             .dropDuplicates(["id"]))

    def merge(self, batch: DataFrame) -> DataFrame:
        """Ids in the batch take the batch value; other ids keep theirs.

        One full outer join on id; repeated ids in the batch count once."""
        current = self.read().alias("s")
        b = (batch.select("id", F.col("scalar_coupling_constant").alias("__new"))
             .dropDuplicates(["id"]).alias("b"))
        in_batch = F.col("b.id").isNotNull()
        merged = current.join(b, F.col("s.id") == F.col("b.id"), "full").select(
            F.coalesce(F.col("b.id"), F.col("s.id")).alias("id"),
            F.when(in_batch, F.col("b.__new")).otherwise(F.col("s.scalar_coupling_constant"))
            .alias("scalar_coupling_constant"))
        return self._publish(merged)
