"""Ingest with quarantine, submission files, the stored submission table
and the feature store's restart behaviour."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from couplet.models.registry import FeatureSet
from couplet.operators.histogram import histograms
from couplet.sources.ingest import ingest
from couplet.sources.store import TableStore, input_fingerprint, read_text, write_text
from couplet.sources.submission import (SubmissionTable, read_submission, write_submission)


def _write(path: str, text: str) -> str:
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_ingest_binds_by_header_and_quarantines(spark, scratch):
    # Made-up rows for the test: one unparsable id, one missing required type.
    src = _write(os.path.join(scratch, "test.csv"),
                 "type,id,molecule_name,atom_index_1,atom_index_0\n"
                 "1JHC,1,m1,0,1\n"
                 "2JHH,x7,m1,2,1\n"
                 ",3,m2,0,1\n"
                 "3JHC,4,m2,3,1\n")
    report = ingest(spark, {"test": src}, f"{scratch}/out", f"{scratch}/bad", fmt="csv").collect()
    assert [(r.table_name, r.rows_read, r.rows_rejected, r.rows_written) for r in report] == [
        ("test", 4, 2, 2)]
    good = spark.read.parquet(f"{scratch}/out/test.parquet").orderBy("id").collect()
    assert [(r.id, r.atom_index_0, r.atom_index_1, r.type) for r in good] == [
        (1, 1, 0, "1JHC"), (4, 1, 3, "3JHC")]
    bad = {r.reason for r in spark.read.parquet(f"{scratch}/bad/test.parquet").collect()}
    assert bad == {"unparsable id", "null type"}


def test_ingest_fails_on_missing_column_or_file(spark, scratch):
    src = _write(os.path.join(scratch, "potential_energy.csv"), "molecule_name\nm1\n")
    with pytest.raises(ValueError):
        ingest(spark, {"potential_energy": src}, f"{scratch}/o", f"{scratch}/q", fmt="csv")
    with pytest.raises(FileNotFoundError):
        ingest(spark, {"test": f"{scratch}/absent.csv"}, f"{scratch}/o", f"{scratch}/q", fmt="csv")


def test_ingest_of_given_tables_rejects_nothing(spark, data_dir, scratch):
    from couplet.sources.schemas import SCHEMAS
    from couplet.sources.tables import table_path
    root = f"{data_dir}/sf0.001"
    report = ingest(spark, {t: table_path(root, t) for t in SCHEMAS}, f"{scratch}/t",
                    f"{scratch}/q").collect()
    assert len(report) == 8 and all(r.rows_rejected == 0 for r in report)
    train = [r for r in report if r.table_name == "train"][0]
    assert train.rows_read == spark.read.parquet(table_path(root, "train")).count()


def test_submission_round_trip(spark, scratch):
    rows = spark.createDataFrame([(7, 2.0), (5, 1.0), (9, None)], "id long, scalar_coupling_constant double")
    path = write_submission(rows, f"{scratch}/sub.csv")
    back = read_submission(spark, path).orderBy("id").collect()
    assert [(r.id, r.scalar_coupling_constant) for r in back] == [(5, 1.0), (7, 2.0), (9, None)]
    header = [line for f in os.listdir(path) if f.endswith(".csv")
              for line in open(os.path.join(path, f)).read().splitlines()[:1]]
    assert set(header) == {"id,scalar_coupling_constant"}


def test_upsert_is_idempotent(spark, scratch):
    table = SubmissionTable(spark, f"{scratch}/table")
    template = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 0.0)], "id long, scalar_coupling_constant double")
    table.initialise(template)
    batch = spark.createDataFrame([(2, 5.0), (4, 6.0), (2, 5.0)], "id long, scalar_coupling_constant double")
    once = sorted(tuple(r) for r in table.merge(batch).collect())
    twice = sorted(tuple(r) for r in table.merge(batch).collect())
    assert once == twice == [(1, 0.0), (2, 5.0), (3, 0.0), (4, 6.0)]


def test_feature_store_reuses_a_complete_store_and_ignores_partial_ones(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = FeatureSet(spark, root, store_root=f"{scratch}/store")
    assert first.ensure_prepared() is True
    rows = sorted(first.prepared_train.select("id", "dist").collect())
    again = FeatureSet(spark, root, store_root=f"{scratch}/store")
    assert again.ensure_prepared() is False
    assert sorted(again.prepared_train.select("id", "dist").collect()) == rows
    # A stopped run leaves an attempt folder without a marker; it is never read.
    other = TableStore(spark, f"{scratch}/other")
    spark.range(3).write.parquet(f"{scratch}/other/attempt-0-stopped/prepared_train")
    assert other.complete_for(first.fingerprint) is None


def test_narrowing_report_strict_limits(spark):
    from couplet.plans.profile import narrowing_report
    df = spark.createDataFrame([(-127, 0, -128, 0, 0), (126, 127, 0, 32767, 2147483647)],
                               "a long, b long, c long, d long, e long")
    rep = {r.column_name: r.new_type for r in narrowing_report({"s": df}, list("abcde")).collect()}
    assert rep == {"a": "byte", "b": "short", "c": "short", "d": "int", "e": "long"}


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(0.0, 3.0), (1.0, None), (5.0, None), (10.0, None)], "v double, c double")
    got = {(r.component, r.bin): r["count"] for r in histograms(df, ["v", "c"], 2).collect()}
    assert got == {("v", 0): 2, ("v", 1): 2, ("c", 0): 1, ("c", 1): 0}


def test_histogram_counts_agree_with_bounds(spark):
    values = [(0.1 * k, 5.0 if k % 2 else None) for k in range(31)] + [(float("nan"), None), (None, None)]
    df = spark.createDataFrame(values, "x double, same double")
    got = histograms(df.withColumn("none", df.x * float("nan")), ["x", "same", "none"], 10).collect()
    assert {r.component for r in got} == {"x", "same"} and len(got) == 20
    for r in got:
        if r.component == "x":
            last = r.bin == 9
            assert r["count"] == sum(r.lower <= v and (v < r.upper or last) for v, _ in values[:31])
        else:
            assert r["count"] == (15 if r.bin == 0 else 0)


def test_stopped_write_keeps_the_old_text(spark, scratch):
    path = f"{scratch}/state.json"
    write_text(spark, path, "old")
    with open(f"{path}.half.new", "w") as half:
        half.write("ne")
    assert read_text(spark, path) == "old"
    write_text(spark, path, "new")
    assert read_text(spark, path) == "new"


def test_fingerprint_sees_nested_files(spark, scratch):
    spark.range(3).selectExpr("id", "id % 2 AS p").write.partitionBy("p").parquet(f"{scratch}/t")
    before = input_fingerprint(spark, [f"{scratch}/t"])
    spark.range(1).write.mode("append").parquet(f"{scratch}/t/p=0")
    assert input_fingerprint(spark, [f"{scratch}/t"]) != before
