"""Build features and the stacked model once per session and input folder.

Many jobs start from the same prepared features or the same fitted model.
:func:`shared` returns one :class:`FeatureSet` per session and folder whose
members are built on first use.  Prepared train and test tables are kept in
a :class:`~couplet.sources.store.TableStore` under the session's checkpoint
folder, keyed by a fingerprint of the input files, which also cuts the
lineage of everything downstream; a rerun with unchanged inputs reads the
store instead of recomputing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from couplet.operators.joins import load_test_pairs, load_train_pairs
from couplet.operators.skew import JOIN_IN_PLACE, apart, together
from couplet.plans import features as feat
from couplet.plans import prepare as prep
from couplet.session import checkpoint_dir, session_with
from couplet.sources.schemas import SCHEMAS
from couplet.sources.store import TableStore, input_fingerprint
from couplet.sources.tables import Tables, table_path

FEATURE_INPUTS = ["train", "test", "structures", "scalar_coupling_contributions"]
# Part of the store fingerprint: change it whenever the prepared tables'
# definition changes, so stores written by older code are rebuilt.
STORE_FORMAT = "prepared-tables-3"

_SHARED: dict[tuple[str, str], tuple[str, "FeatureSet"]] = {}


def shared(spark: SparkSession, root: str) -> "FeatureSet":
    """The features of ``root``, built anew when an input file has changed."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    inputs = input_fingerprint(spark, [table_path(root, name) for name in SCHEMAS])
    if key not in _SHARED or _SHARED[key][0] != inputs:
        _SHARED[key] = (inputs, FeatureSet(spark, root))
    return _SHARED[key][1]


def _in_order(pairs: DataFrame) -> DataFrame:
    """``pairs`` in one order within each task, so that sums over them are the same in every run."""
    return pairs.sortWithinPartitions(feat.M, "atom_index_0", "atom_index_1", "id")


class FeatureSet:
    """Pair features, prepared inputs, fitted scaling and the stacked model
    for the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, store_root: str | None = None,
                 oob: bool = True, per_split_stats: bool = False):
        """``oob=False`` skips the out-of-bag scores.

        ``per_split_stats=True`` scores test the way a script that refits on
        each split does: test inputs keep their own gaps (non-finite values
        become null, no max fill), and the median imputer, the scaler and the
        re-scaler of the stacked inputs are fitted on test itself.  The
        default fits everything on train and applies it to both splits."""
        self.oob = oob
        self.per_split_stats = per_split_stats
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = Tables(spark, self.root)
        base = store_root or f"{checkpoint_dir(spark).rstrip('/')}/couplet"
        self.fingerprint = input_fingerprint(
            spark, [table_path(self.root, t) for t in FEATURE_INPUTS], salt=STORE_FORMAT)
        self.store = TableStore(spark, f"{base}/features-{self.fingerprint[:16]}")
        # Jobs that need train only don't wait for test.
        self.train_store = TableStore(spark, f"{self.store.root}/train")
        self.model_root = f"{base}/models-{self.fingerprint[:16]}"

    # -------------------------------------------------------------- features
    def _loaded(self, split: str) -> list[tuple[DataFrame, DataFrame]]:
        """Loaded pairs and the bare pairs they come from: usual molecules first, dealt out so
        that statistics join in place, then those too large for one task."""
        t = Tables(session_with(self.spark, JOIN_IN_PLACE), self.root)
        tables, load = {"train": ([t.train, t.contributions, t.structures], load_train_pairs),
                        "test": ([t.test, t.structures], load_test_pairs)}[split]
        usual, *large = apart(tables, feat.M)
        return [(_in_order(load(*part)), own[0]) for part, own in
                [(together(usual, feat.M), usual), *((part, part) for part in large)]]

    @cached_property
    def loaded_train(self) -> list[tuple[DataFrame, DataFrame]]:
        return self._loaded("train")

    @cached_property
    def loaded_test(self) -> list[tuple[DataFrame, DataFrame]]:
        return self._loaded("test")

    @cached_property
    def train_features(self) -> DataFrame:
        return feat.features_of_parts(self.loaded_train)

    @cached_property
    def test_features(self) -> DataFrame:
        return feat.features_of_parts(self.loaded_test)

    def _ensure_train(self) -> None:
        """Build the train side of the store unless it is complete.

        Fill values need all features before the first row can be written.  The features are
        computed again then: their joins shuffle nothing, while kept ones would fill memory
        and then disks."""
        if self.train_store.complete_for(self.fingerprint):
            return
        loaded = [rows.persist(StorageLevel.MEMORY_AND_DISK) for rows, _ in self.loaded_train]
        features = self.train_features.select("id", *feat.MODEL_INPUTS, *prep.TARGETS)
        preparation = prep.fit_preparation(features, self.tables.test,
                                           self.tables.train, self.tables.test)

        def save_stages(attempt: str) -> dict:
            path = f"{attempt}/preparation"
            PipelineModel(stages=preparation.as_stages()).write().save(path)
            return {"preparation": path}

        self.train_store.build(self.fingerprint, {"prepared_train": preparation.inputs(features)},
                               before_marker=save_stages)
        for rows in loaded:
            rows.unpersist()

    def ensure_prepared(self) -> bool:
        """Build the store unless a complete one exists; True if it was built."""
        if self.store.complete_for(self.fingerprint):
            return False
        self._ensure_train()
        loaded = [rows.persist(StorageLevel.MEMORY_AND_DISK) for rows, _ in self.loaded_test]
        self.store.build(self.fingerprint, {"prepared_test": self.preparation.inputs(self.test_features)},
                         written=self.train_store.marker()["tables"])
        for rows in loaded:
            rows.unpersist()
        return True

    @cached_property
    def preparation(self) -> prep.Preparation:
        self._ensure_train()
        stages = PipelineModel.load(self.train_store.path("preparation")).stages
        return prep.Preparation(stages[0], stages[1])

    @cached_property
    def prepared_train(self) -> DataFrame:
        self._ensure_train()
        return self.train_store.read("prepared_train")

    @cached_property
    def prepared_test(self) -> DataFrame:
        self.ensure_prepared()
        return self.store.read("prepared_test")

    # -------------------------------------------------------------- scaling
    @cached_property
    def imputer(self):
        return prep.fit_imputer(self.prepared_train)

    @cached_property
    def scaler(self):
        return prep.fit_scaler(self.imputer.transform(self.prepared_train))

    @cached_property
    def scaled_train(self) -> DataFrame:
        return prep.scaled(self.prepared_train, self.imputer, self.scaler)

    @cached_property
    def scaled_test(self) -> DataFrame:
        if not self.per_split_stats:
            return prep.scaled(self.prepared_test, self.imputer, self.scaler)
        own = prep.test_inputs_without_fill(self.preparation, self.test_features)
        imputer = prep.fit_imputer(own)
        scaler = prep.fit_scaler(imputer.transform(own))
        return prep.scaled(own, imputer, scaler)

    # -------------------------------------------------------------- models
    @cached_property
    def stacked(self):
        from couplet.models.stacking import fit_stacked
        front = [*self.preparation.as_stages(), self.imputer, self.scaler]
        return fit_stacked(self.scaled_train, front, oob=self.oob)

    @cached_property
    def stacked_test(self) -> DataFrame:
        """Test rows through the fitted pipeline after the preparation
        stages (scaled inputs, component predictions, final prediction)."""
        from couplet.models.stacking import score_scaled
        return score_scaled(self.stacked.pipeline, self.scaled_test, refit_rescaler=self.per_split_stats)

    @cached_property
    def saved_model_path(self) -> str:
        """The stacked model saved with every stage under one folder."""
        path = f"{self.model_root}/stacked"
        self.stacked.pipeline.write().overwrite().save(path)
        return path

    # -------------------------------------------------------------- reports
    @cached_property
    def cross_validation(self) -> dict[str, DataFrame]:
        """Three-fold RMSE of the fc preset (51 inputs) and of the final
        preset (55 stacked inputs)."""
        from couplet.models.evaluate import kfold_rmse
        from couplet.models.stacking import PRESETS, STACKED_INPUTS, distinct_rows
        from concurrent.futures import ThreadPoolExecutor
        final_inputs = self.stacked.final_inputs
        runs = {
            "fc": lambda: kfold_rmse(distinct_rows(self.scaled_train), feat.MODEL_INPUTS,
                                     "fc", PRESETS["fc"]),
            "final": lambda: kfold_rmse(final_inputs, STACKED_INPUTS, feat.TARGET,
                                        PRESETS["final"]),
        }
        with ThreadPoolExecutor(max_workers=len(runs)) as pool:
            futures = {name: pool.submit(run) for name, run in runs.items()}
            return {name: f.result() for name, f in futures.items()}

    def metric_tables(self) -> dict[str, DataFrame]:
        from couplet.models.stacking import fit_report, oob_report, training_errors
        fit = self.stacked
        return {"fit": fit_report(fit), "oob_r2": oob_report(fit),
                "training_errors": training_errors(fit),
                "kfold_fc": self.cross_validation["fc"],
                "kfold_final": self.cross_validation["final"]}

    def save_metrics(self, folder: str) -> str:
        """Write every metric table (small) under ``folder``."""
        for name, table in self.metric_tables().items():
            table.coalesce(1).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")
        return folder
