"""Turn pair features into finite, ordered model inputs.

Order of work, all fitted on train only (test reuses every fitted value):

1. encode ``type`` as its rank among the distinct types of train and test
   together (ascending byte order);
2. drop ``molecule_name`` and keep the 51 model inputs in model order;
3. fill null, NaN and infinite inputs with the column's largest finite
   train value;
4. for modelling, fill any remaining nulls with the train median and
   standardise with the train mean and population deviation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.models.stages import (MaxFill, MaxFillModel, MedianImputer, MedianImputerModel,
                                   Standardizer, StandardizerModel, TypeEncoder,
                                   TypeEncoderModel)
from couplet.plans.features import MODEL_INPUTS, TARGET

TARGETS = [TARGET, "fc", "sd", "pso", "dso"]
ENCODED = ["type"]


def fit_type_encoder(train: DataFrame, test: DataFrame, cols=ENCODED) -> TypeEncoderModel:
    """Vocabulary of each encoded column over train and test together."""
    both = train.select(*cols).unionByName(test.select(*cols))
    return TypeEncoder(inputCols=cols).fit(both)


def vocabulary_table(encoder: TypeEncoderModel, col: str = "type") -> DataFrame:
    spark = _spark()
    words = encoder.vocabulary()[col]
    return spark.createDataFrame([(w, i) for i, w in enumerate(words)],
                                 f"{col} string, code int")


def _spark():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


@dataclass
class Preparation:
    """The fitted preparation: type codes and fill values."""

    encoder: TypeEncoderModel
    fill: MaxFillModel

    def inputs(self, features: DataFrame) -> DataFrame:
        """Encoded, filled inputs with ``id`` and whatever targets exist."""
        encoded = self.encoder.transform(features)
        targets = [c for c in TARGETS if c in features.columns]
        return self.fill.transform(encoded.select("id", *MODEL_INPUTS, *targets))

    def as_stages(self) -> list:
        return [self.encoder, self.fill]


def fit_preparation(train_features: DataFrame, test_features: DataFrame,
                    train_pairs: DataFrame | None = None,
                    test_pairs: DataFrame | None = None) -> Preparation:
    """Fit codes (on the raw pair tables when given: joins add rows, never
    types) and fill values (on train features)."""
    encoder = fit_type_encoder(train_pairs if train_pairs is not None else train_features,
                               test_pairs if test_pairs is not None else test_features)
    encoded = encoder.transform(train_features).select(*MODEL_INPUTS)
    fill = MaxFill(inputCols=MODEL_INPUTS).fit(encoded)
    return Preparation(encoder, fill)


def test_inputs_without_fill(prep: Preparation, features: DataFrame) -> DataFrame:
    """Encoded inputs with non-finite values as null and no max fill."""
    from couplet.functions.numeric import finite_or_null
    encoded = prep.encoder.transform(features).select("id", *MODEL_INPUTS)
    types = dict(encoded.dtypes)
    return encoded.withColumns({c: finite_or_null(c).cast(types[c]) for c in MODEL_INPUTS
                                if types[c] in ("double", "float")})


def fill_table(prep: Preparation) -> DataFrame:
    st = prep.fill.getState()
    return _spark().createDataFrame(
        [(c, None if st["fill"][c] is None else float(st["fill"][c]), st["has_missing"][c])
         for c in MODEL_INPUTS], "column_name string, fill_value double, has_missing boolean")


def fit_imputer(prepared_train: DataFrame, exact: bool = True,
                accuracy: int = 10_000) -> MedianImputerModel:
    return MedianImputer(inputCols=MODEL_INPUTS, exact=exact, accuracy=accuracy).fit(prepared_train)


def fit_scaler(imputed_train: DataFrame, cols=MODEL_INPUTS) -> StandardizerModel:
    return Standardizer(inputCols=list(cols)).fit(imputed_train)


def median_table(imputer: MedianImputerModel) -> DataFrame:
    med = imputer.medians()
    return _spark().createDataFrame([(c, float(med[c])) for c in imputer.getInputCols()],
                                    "column_name string, median double")


def scaler_table(scaler: StandardizerModel) -> DataFrame:
    st = scaler.getState()
    return _spark().createDataFrame(
        [(c, st["mean"][c], st["scale"][c]) for c in scaler.getInputCols()],
        "column_name string, mean double, scale double")


def scaled(prepared: DataFrame, imputer: MedianImputerModel,
           scaler: StandardizerModel) -> DataFrame:
    """Median-filled and standardised inputs (doubles), other columns kept."""
    return scaler.transform(imputer.transform(prepared))


def scaling_pipeline(prep: Preparation, imputer: MedianImputerModel,
                     scaler: StandardizerModel) -> PipelineModel:
    return PipelineModel(stages=[*prep.as_stages(), imputer, scaler])


def describe(prepared: DataFrame, cols=MODEL_INPUTS, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear rule) and max per column."""
    from couplet.operators.quantiles import exact_quantiles, unpivot
    long = unpivot(prepared, list(cols))
    moments = long.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], accuracy=accuracy)
    names = _spark().createDataFrame([(c, i) for i, c in enumerate(cols)],
                                     "column_name string, pos int")
    out = names.join(moments, "column_name", "left").join(q.drop("n"), "column_name", "left")
    return out.orderBy("pos").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std",
        "min", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"),
        "max")


def principal_components(scaled_train: DataFrame, cols=MODEL_INPUTS, variance: float = 0.90):
    """PCA of the scaled inputs: per component its explained-variance ratio
    and the running total, keeping the fewest components whose total
    exceeds ``variance``; returns (table, fitted PCA model on all kept)."""
    from pyspark.ml.feature import PCA, VectorAssembler
    vec = VectorAssembler(inputCols=list(cols), outputCol="__features",
                          handleInvalid="keep").transform(scaled_train).select("__features")
    full = PCA(k=len(cols), inputCol="__features", outputCol="__pcs").fit(vec)
    ratios = [float(x) for x in full.explainedVariance.toArray()]
    total, keep = 0.0, len(ratios)
    rows = []
    for i, r in enumerate(ratios):
        total += r
        rows.append((i + 1, r, total))
        if total > variance:
            keep = i + 1
            break
    kept = PCA(k=keep, inputCol="__features", outputCol="components").fit(vec)
    table = _spark().createDataFrame(
        rows[:keep], "component int, explained_variance_ratio double, cumulative_ratio double")
    return table, kept


def project_components(pca_model, scaled: DataFrame, cols=MODEL_INPUTS,
                       keep: list[str] | None = None) -> DataFrame:
    """Rows projected onto the kept principal components: ``keep`` columns
    plus ``pc_1`` .. ``pc_k`` (signs of components are arbitrary)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    keep = keep or ["id"]
    vec = VectorAssembler(inputCols=list(cols), outputCol="__features",
                          handleInvalid="keep").transform(scaled)
    out = pca_model.transform(vec).withColumn("__pc", vector_to_array("components"))
    k = pca_model.getK()
    return out.select(*keep, *[F.col("__pc")[i].alias(f"pc_{i + 1}") for i in range(k)])
