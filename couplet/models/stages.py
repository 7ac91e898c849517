"""Fitted preparation stages as ``pyspark.ml`` estimators and models.

Each ``fit`` is one distributed aggregate whose small result (a vocabulary,
one value per column) becomes the model's state; each ``transform`` is a
projection of built-in expressions.  Models keep their state in a JSON
param, so they save and load with ``DefaultParamsWritable`` and compose in
a ``PipelineModel``.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.functions.numeric import finite_or_null
from couplet.operators.quantiles import approx_quantiles, exact_medians, unpivot


class _Stateful(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns the stage reads",
                      typeConverter=TypeConverters.toListString)
    state = Param(Params._dummy(), "state", "fitted state as JSON",
                  typeConverter=TypeConverters.toString)

    def _init_state(self, inputCols=None, state=None):
        self._setDefault(inputCols=[], state="{}")
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if state is not None:
            self._set(state=json.dumps(state))

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def getState(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


def _cols_param(self, inputCols):
    self._setDefault(inputCols=[])
    if inputCols is not None:
        self._set(inputCols=list(inputCols))


class TypeEncoderModel(Model, _Stateful, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each input column's text by its 0-based code in the fitted
    vocabulary (ascending byte order); unknown or null text gives null."""

    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._init_state(inputCols, state)

    def vocabulary(self) -> dict[str, list[str]]:
        return self.getState()["vocabulary"]

    def _transform(self, df: DataFrame) -> DataFrame:
        vocab = self.vocabulary()
        out = df
        for c in self.getInputCols():
            words = vocab[c]
            if words:
                mapping = F.create_map(*[x for i, w in enumerate(words)
                                         for x in (F.lit(w), F.lit(i))])
                out = out.withColumn(c, F.element_at(mapping, F.col(c)).cast("int"))
            else:
                out = out.withColumn(c, F.lit(None).cast("int"))
        return out


class TypeEncoder(Estimator, _Stateful, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a vocabulary per input column: its distinct non-null values,
    sorted in ascending byte order (case and spaces matter).

    The distinct step is a pre-aggregated shuffle; the vocabulary reaches
    the driver only after ``maxValues`` bounds its size."""

    maxValues = Param(Params._dummy(), "maxValues", "largest vocabulary accepted",
                      typeConverter=TypeConverters.toInt)

    def __init__(self, inputCols=None, maxValues=100_000):
        super().__init__()
        self._init_state(inputCols)
        self._setDefault(maxValues=100_000)
        self._set(maxValues=maxValues)

    def _fit(self, df: DataFrame) -> TypeEncoderModel:
        limit = self.getOrDefault(self.maxValues)
        vocab = {}
        for c in self.getInputCols():
            values = (df.select(F.col(c)).where(F.col(c).isNotNull()).distinct()
                      .orderBy(F.col(c).cast("binary")).limit(limit + 1).collect())
            if len(values) > limit:
                raise ValueError(f"column {c} has more than {limit} distinct values")
            vocab[c] = [r[0] for r in values]
        return TypeEncoderModel(self.getInputCols(), {"vocabulary": vocab})


class MaxFillModel(Model, _Stateful, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces null, NaN and infinite values by each column's fitted fill
    value (its largest finite value), keeping the column's type."""

    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._init_state(inputCols, state)

    def fill_values(self) -> dict[str, float | None]:
        return self.getState()["fill"]

    def _transform(self, df: DataFrame) -> DataFrame:
        fill = self.fill_values()
        types = dict(df.dtypes)
        exprs = {}
        for c in self.getInputCols():
            t = types[c]
            fv = F.lit(fill[c]).cast(t)
            if t in ("double", "float"):
                exprs[c] = F.coalesce(finite_or_null(c).cast(t), fv)
            else:
                exprs[c] = F.coalesce(F.col(c), fv)
        return df.withColumns(exprs)


class MaxFill(Estimator, _Stateful, DefaultParamsReadable, DefaultParamsWritable):
    """Fits, per column, the largest finite value and whether the column has
    any null, NaN or infinite value; one aggregate over all columns."""

    def __init__(self, inputCols=None):
        super().__init__()
        self._init_state(inputCols)

    def _fit(self, df: DataFrame) -> MaxFillModel:
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            v = finite_or_null(c)
            aggs += [F.max(v).alias(f"m{i}"),
                     F.max(F.when(v.isNull(), 1).otherwise(0)).alias(f"h{i}")]
        row = df.agg(*aggs).collect()[0]
        return MaxFillModel(cols, {
            "fill": {c: row[f"m{i}"] for i, c in enumerate(cols)},
            "has_missing": {c: bool(row[f"h{i}"]) for i, c in enumerate(cols)}})


class MedianImputerModel(Model, _Stateful, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls (and NaN) by each column's fitted median; output doubles."""

    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._init_state(inputCols, state)

    def medians(self) -> dict[str, float]:
        return self.getState()["median"]

    def _transform(self, df: DataFrame) -> DataFrame:
        med = self.medians()
        return df.withColumns({
            c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                          F.lit(float(med[c])))
            for c in self.getInputCols()})


class MedianImputer(Estimator, _Stateful, DefaultParamsReadable, DefaultParamsWritable):
    """Fits each column's median of non-null values (mean of the two middle
    values for an even count; 0 for a column with no value).

    ``exact=True`` uses :func:`exact_medians`;
    otherwise a sketch whose rank error is at most ``n / accuracy``."""

    exact = Param(Params._dummy(), "exact", "exact medians", typeConverter=TypeConverters.toBoolean)
    accuracy = Param(Params._dummy(), "accuracy", "sketch accuracy",
                     typeConverter=TypeConverters.toInt)

    def __init__(self, inputCols=None, exact=True, accuracy=10_000):
        super().__init__()
        self._init_state(inputCols)
        self._setDefault(exact=True, accuracy=10_000)
        self._set(exact=exact, accuracy=accuracy)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        if self.getOrDefault(self.exact):
            got = exact_medians(df, cols)
        else:
            q = approx_quantiles(unpivot(df, cols), ["column_name"], "value", [0.5],
                                 accuracy=self.getOrDefault(self.accuracy))
            got = {r["column_name"]: r["q_0"] for r in q.collect()}
        return MedianImputerModel(cols, {"median": {c: float(got.get(c) or 0.0)
                                                    if got.get(c) is not None else 0.0
                                                    for c in cols}})


class StandardizerModel(Model, _Stateful, DefaultParamsReadable, DefaultParamsWritable):
    """Maps each column to ``(v - mean) / scale`` as a double."""

    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._init_state(inputCols, state)

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.getState()
        return df.withColumns({
            c: (F.col(c).cast("double") - F.lit(st["mean"][c])) / F.lit(st["scale"][c])
            for c in self.getInputCols()})


class Standardizer(Estimator, _Stateful, DefaultParamsReadable, DefaultParamsWritable):
    """Fits each column's mean and population standard deviation (scale 1
    where the deviation is 0, so a constant column becomes 0)."""

    def __init__(self, inputCols=None):
        super().__init__()
        self._init_state(inputCols)

    def _fit(self, df: DataFrame) -> StandardizerModel:
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                     F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
        row = df.agg(*aggs).collect()[0]
        means = {c: float(row[f"m{i}"] or 0.0) for i, c in enumerate(cols)}
        scales = {c: float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i, c in enumerate(cols)}
        return StandardizerModel(cols, {"mean": means, "scale": scales})
