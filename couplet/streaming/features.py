"""Pair features of a stream in which a molecule may arrive piece by piece.

A pair's features compare it with the other pairs of its molecule, so each arrival may
change those of earlier ones.  Every micro-batch therefore adds its pairs, and counts,
sums, deviations and extremes of its groups, to a folder.  These merge in any order.
:func:`current_features` joins all pairs so far with the merged groups, which gives what
one run over all of them would give, without reading the pairs again for statistics.

A replayed batch replaces its own part, so a restart neither loses nor repeats pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from couplet.operators.group_stats import cell_aggregate, statistics_of_cells, values_of, with_relative
from couplet.operators.joins import load_test_pairs
from couplet.operators.skew import estimate_hot_keys, salted_left_join
from couplet.plans.features import PAIR_STAT_BATCHES, PAIR_STATS, with_geometry
from couplet.sources.schemas import TEST

#: Groups that share one stored state: its name, keys and statistics.
STATES = [(f"state_{k}", tuple(dict.fromkeys(c for keys in sets for c in keys)),
           [s for s in PAIR_STATS if s.keys in sets]) for k, sets in enumerate(PAIR_STAT_BATCHES)]


def start_features(spark: SparkSession, source_dir: str, structures: DataFrame, folder: str, *,
                   schema: StructType = TEST, files_per_batch: int = 1):
    """Start the stream over Parquet files of pairs; it processes what has arrived, then
    stops.  ``folder`` holds its state and checkpoint, and serves later runs too."""
    def store(batch: DataFrame, batch_id: int) -> None:
        part = f"{folder}/pairs/batch={batch_id}"
        with_geometry(load_test_pairs(batch.select(schema.names), structures)).write.mode("overwrite").parquet(part)
        pairs = spark.read.parquet(part)
        for name, keys, specs in STATES:
            cell_aggregate(pairs, keys, values_of(specs)).write.mode("overwrite").parquet(
                f"{folder}/{name}/batch={batch_id}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start())


def current_features(spark: SparkSession, folder: str) -> DataFrame:
    """All features of every pair that has arrived, as of now."""
    pairs = spark.read.parquet(f"{folder}/pairs").drop("batch")
    out = pairs
    for name, keys, specs in STATES:
        cells = spark.read.parquet(f"{folder}/{name}").drop("batch")
        groups = statistics_of_cells(cells, keys, specs).dropDuplicates(list(keys))
        hot = estimate_hot_keys(pairs, list(keys), rows_per_task=1_000_000)
        out = salted_left_join(out, groups, list(keys), hot=hot, null_safe=keys)
    return with_relative(out, pairs.columns, PAIR_STATS)
