"""Corpus jobs: each applies one operator to the tables in a folder and
returns a compact result for every document or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couplet.llm.disclosure import KINDS, find_disclosures, spans_text
from couplet.llm.lexical_search import search_documents
from couplet.llm.license_scan import scan_licenses
from couplet.llm.mixing import mix_sources
from couplet.llm.near_dedup import near_duplicates
from couplet.llm.packing import pack_documents
from couplet.llm.quality_classifier import fit_quality, score_quality
from couplet.llm.quality_rules import apply_quality_rules
from couplet.llm.suffix_dedup import remove_earlier_strings
from couplet.llm.vector_dedup import near_vectors
from couplet.llm.window_dedup import remove_repeated_passages


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated passages of 35 words."""
    cut = remove_repeated_passages(_documents(spark, folder, "doc_id", "text"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without earlier strings of 100 bytes."""
    cut = remove_earlier_strings(_documents(spark, folder, "doc_id", "text"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mix_sources(_documents(spark, folder, "doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass fixed rules and rules learnt from the labels."""
    return apply_quality_rules(_documents(spark, folder, "doc_id", "text"), _labels(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The batch of every sequence of every document."""
    return pack_documents(_documents(spark, folder, "doc_id", "text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never sees a third of the labels."""
    third = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _documents(spark, folder, "doc_id", "text")
    model = fit_quality(docs, _labels(spark, folder).where(~third))
    return score_quality(docs, model).select(
        "doc_id", third.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(_documents(spark, folder, "doc_id", "text"), shingle=3, similarity=0.85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each vector belongs to."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", "embedding")).select("vec_id", "n_links", "component_id", "kept")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    at = F.transform("places", lambda p: p["at"])
    labels = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return scan_licenses(_documents(spark, folder, "doc_id", "text")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        labels(F.transform("places", lambda p: p["label"])).alias("base_labels"),
        labels(F.col("labels")).alias("labels"), "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, or terms that disclose it."""
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_disclosures(_documents(spark, folder, "doc_id", "text")).select(
        "doc_id", *counts, F.sha2(spans_text(of_kind(*KINDS)), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return search_documents(_documents(spark, folder, "doc_id", "text"), items, best=50)
