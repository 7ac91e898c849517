"""Features of pairs that arrive piece by piece equal those of all pairs at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from couplet.operators.joins import load_test_pairs
from couplet.plans.features import pair_features
from couplet.sources.tables import Tables
from couplet.streaming.features import current_features, start_features
from tests.frames import assert_same_rows, to_pandas


def test_any_split_of_the_pairs_gives_the_batch_result(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/odd")
    test = t.test.where(F.crc32("molecule_name") % 9 == 1)
    part = F.pmod(F.xxhash64("id"), F.lit(5))
    assert test.where(part < 3).join(test.where(part >= 3), "molecule_name", "left_semi").count() > 100
    test.where(part < 3).repartition(2).write.parquet(f"{scratch}/arriving/part=1")
    run = lambda: start_features(spark, f"{scratch}/arriving", t.structures, f"{scratch}/state").awaitTermination()
    run()
    early = current_features(spark, f"{scratch}/state")
    assert early.count() == load_test_pairs(test.where(part < 3), t.structures).count()
    test.where(part >= 3).repartition(1).write.parquet(f"{scratch}/arriving/part=2")
    run()
    whole = pair_features(load_test_pairs(test, t.structures))
    assert_same_rows(to_pandas(current_features(spark, f"{scratch}/state")), to_pandas(whole), rtol=1e-7, atol=1e-7)
