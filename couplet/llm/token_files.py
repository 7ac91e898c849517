"""Count the tokens of documents in flat token files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def document_tokens(spark: SparkSession, path: str, *, separator: int, token_bytes: int = 2,
                    block_tokens: int = 1 << 22) -> DataFrame:
    """``file``, ``start`` (its first token's place in the file) and ``n_tokens``
    of every document in the files under ``path``.

    Files hold little-endian token ids of 2 or 4 bytes and no index; the id
    ``separator`` ends a document.  Tasks read blocks of ``block_tokens`` and
    search them for separators at once.  A document may start blocks before it
    ends: a running maximum over the blocks' last separators gives each block
    the start of its first document.  Tokens after a file's last separator form
    a document; two separators in a row enclose an empty one.  Empty files have
    no documents, and a file cut inside a token is an error.  ``path`` must be
    in a store that PyArrow can open on the executors."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select(
        F.col("path").alias("file"), F.col("length"))
    whole = F.when(F.col("length") % token_bytes == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit("cut inside a token: "), "file")).cast("long"))
    blocks = files.where("length > 0").select(
        "file", (whole / token_bytes).cast("long").alias("tokens")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1,
                                  F.lit(block_tokens).cast("long"))).alias("first"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, tokens, first in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = pafs.FileSystem.from_uri(file)
                with store.open_input_file(place) as source:
                    source.seek(first * token_bytes)
                    data = source.read(min(block_tokens, tokens - first) * token_bytes)
                ends = np.flatnonzero(np.frombuffer(data, dtype=f"<u{token_bytes}") == separator) + first
                if first + block_tokens >= tokens and (not len(ends) or ends[-1] != tokens - 1):
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([first]), pa.array([ends.astype(np.int64)],
                                                                   pa.list_(pa.int64()))],
                    names=["file", "first", "ends"])

    found = blocks.repartition("file", "first").mapInArrow(
        scan, "file string, first long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last = found.select("file", "first", F.array_max("ends").alias("last")).withColumn(
        "before", F.coalesce(F.max("last").over(earlier), F.lit(-1)))
    joined = found.join(last.select("file", "first", "before"), ["file", "first"])
    before = F.slice(F.concat(F.array("before"), "ends"), 1, F.size("ends"))
    spans = F.arrays_zip(before.alias("before"), F.col("ends").alias("end"))
    return joined.select("file", F.explode(spans).alias("d")).select(
        "file", (F.col("d.before") + 1).alias("start"), (F.col("d.end") - F.col("d.before") - 1).alias("n_tokens"))
