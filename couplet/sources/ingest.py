"""Ingest source files with declared schemas, quarantining rows that do
not fit.

Columns bind by header name (text files) or by column name (Parquet); a
missing required file or column fails the job before anything is written.
In text files an empty field is null, and a quoted empty field is empty text.
Values are converted with ``try_cast``; a row is rejected when a value is
present but does not convert, or when a column the table promises to fill
is null.  Accepted rows are written as one Parquet table per source, named
so that :class:`~couplet.sources.tables.Tables` reads the folder, and rejected rows keep their original text with the table name and reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from couplet.sources.schemas import REQUIRED, SCHEMAS
from couplet.sources.store import path_exists
from couplet.sources.tables import table_path

# Stands for a quoted empty field while a text file is read; a code point that
# Unicode keeps out of texts.
EMPTY_TEXT = "\ufdd0"


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """A headered, comma-separated file (or folder of such files) as text columns.

    Quotes inside a field are doubled and fields may hold line breaks, so a
    file is read by one task: give large tables as folders of files."""
    raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"',
                         escape='"', emptyValue=EMPTY_TEXT)
    return raw.select(*[F.when(F.col(f"`{c}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{c}`"))
                        .alias(c) for c in raw.columns])


def _read_raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return read_text_table(spark, path) if fmt == "csv" else spark.read.parquet(path)


def check_rows(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns plus ``__reason`` (null for an accepted row) and the
    original values as text in ``__raw``."""
    schema = SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{table}: required columns missing: {missing}")
    typed, reasons = [], []
    for f in schema.fields:
        src = F.col(f.name)
        val = src.try_cast(f.dataType)
        reasons.append(F.when(src.isNotNull() & val.isNull(), F.lit(f"unparsable {f.name}")))
        if f.name in REQUIRED[table]:
            reasons.append(F.when(src.isNull(), F.lit(f"null {f.name}")))
        typed.append(val.alias(f.name))
    reason = F.coalesce(*reasons)
    raw_text = F.to_json(F.struct(*[F.col(f.name).cast(StringType()) for f in schema.fields]))
    return raw.select(*typed, reason.alias("__reason"),
                      F.when(reason.isNotNull(), raw_text).alias("__raw"))


def ingest(spark: SparkSession, sources: dict[str, str], out_root: str, quarantine_root: str,
           fmt: str = "parquet") -> DataFrame:
    """Read, check and write each source; one report row per table:
    rows_read, rows_rejected, rows_written."""
    for table, path in sources.items():
        if table not in SCHEMAS:
            raise ValueError(f"unknown table {table}")
        if not path_exists(spark, path):
            raise FileNotFoundError(f"{table}: source file missing: {path}")
    rows = {table: check_rows(_read_raw(spark, path, fmt), table)
            for table, path in sources.items()}
    report = []
    for table, checked in rows.items():
        checked = checked.persist(StorageLevel.DISK_ONLY)
        accepted = checked.where(F.col("__reason").isNull()).drop("__reason", "__raw")
        rejected = checked.where(F.col("__reason").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col("__reason").alias("reason"),
            F.col("__raw").alias("row"))
        accepted.write.mode("overwrite").parquet(table_path(out_root, table))
        rejected.write.mode("overwrite").parquet(table_path(quarantine_root, table))
        counts = checked.agg(F.count(F.lit(1)).alias("read"),
                             F.count("__reason").alias("rejected")).collect()[0]
        checked.unpersist()
        report.append((table, counts["read"], counts["rejected"],
                       counts["read"] - counts["rejected"]))
    return spark.createDataFrame(report, "table_name string, rows_read long, "
                                         "rows_rejected long, rows_written long")
