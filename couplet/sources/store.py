"""Stored artefacts under one folder: prepared feature tables and fitted
models, written so that a stopped job never leaves a store that reads as
complete.

A store is complete only when its marker file exists; the marker is written
last, after every table, and records a fingerprint of the inputs.  A rerun
reuses a complete store whose fingerprint matches and rebuilds anything
else into a fresh attempt folder, so a partly written attempt is never
read.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "complete.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster's file system.

    The text goes to a new name first, which then replaces ``path`` in one
    step, so a stop at any time leaves the old text or the new one."""
    new = f"{path}.{uuid.uuid4().hex}.new"
    fs, p = _fs(spark, new)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(p, jvm.org.apache.hadoop.fs.Path(path), options)


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """Hash of the names, sizes and modification times of all input files, in
    folders of any depth (and
    ``salt``, a version of what is built from them)."""
    parts = [salt]
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(p, True)
        found = []
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        parts += sorted(found)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


class TableStore:
    """Named tables written once per fingerprint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def marker(self) -> dict | None:
        text = read_text(self.spark, f"{self.root}/{MARKER}")
        return json.loads(text) if text else None

    def complete_for(self, fingerprint: str) -> dict | None:
        m = self.marker()
        if m and m.get("fingerprint") == fingerprint and all(
                path_exists(self.spark, p) for p in m["tables"].values()):
            return m
        return None

    def read(self, name: str) -> DataFrame:
        m = self.marker()
        if not m or name not in m["tables"]:
            raise KeyError(f"table {name} is not in a complete store at {self.root}")
        return self.spark.read.parquet(m["tables"][name])

    def path(self, name: str) -> str:
        m = self.marker()
        return m["paths"][name]

    def build(self, fingerprint: str, tables: dict[str, DataFrame],
              paths: dict[str, str] | None = None, before_marker=None,
              written: dict[str, str] | None = None) -> dict:
        """Write every table into a fresh attempt folder, then the marker, which also
        names the tables that are ``written`` already (by name, their paths)."""
        attempt = f"{self.root}/attempt-{int(time.time())}-{uuid.uuid4().hex[:8]}"
        written = dict(written or {})
        for name, df in tables.items():
            target = f"{attempt}/{name}"
            df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
            written[name] = target
        extra = dict(paths or {})
        if before_marker is not None:
            extra.update(before_marker(attempt))
        marker = {"fingerprint": fingerprint, "tables": written, "paths": extra,
                  "attempt": attempt, "written_at": time.time()}
        write_text(self.spark, f"{self.root}/{MARKER}", json.dumps(marker))
        return marker
