"""Turn raw documents into packed training batches.

Each stage reads the documents that the stage before it wrote:

1. reject documents that a classifier learnt from labels finds poor;
2. keep one document of each group of near-duplicates;
3. cut byte strings that an earlier document already has;
4. draw documents from the sources by target weights, whole epochs first;
5. pack the result into batches of similar length.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couplet.llm.mixing import mix_sources
from couplet.llm.near_dedup import near_duplicates
from couplet.llm.packing import pack_documents
from couplet.llm.quality_classifier import fit_quality, score_quality
from couplet.llm.suffix_dedup import remove_earlier_strings
from couplet.session import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labels in ``folder`` finds good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.where("score >= 0.5").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group, also where rows are repeated or have no id."""
    kept = near_duplicates(docs).where("kept")
    return kept.groupBy("component_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")


def documents_without_earlier_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the remaining text.  Characters cut in two are dropped,
    and so are documents of which nothing is left."""
    text = F.col("kept").cast("string")
    cut = remove_earlier_strings(docs, whole_characters=True).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") > 0, text).otherwise(F.col("text"))
    return cut.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A row for each time that a document is drawn; documents without words,
    which no budget counts, stay as they are."""
    mixed = mix_sources(docs)
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(1).cast("int")
    return mixed.withColumn("__time", F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences with their text and batch.  A document that was drawn twice is in
    two batches."""
    return pack_documents(docs, texts=True)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated strings", documents_without_earlier_strings),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
