"""A learnt quality score from document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.llm import text as T
from couplet.session import checkpoint_dir

_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58),
            "line": [10], "wide": range(128, 256), "stop": b".,;:?", "mark": b"!#*$%&|<>@^~_=+",
            "bracket": b"()[]{}\"'/\\-"}
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.uint8)
for _k, _bytes in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_bytes)] = _k
FEATURES = len(_CLASSES) + 10


def text_features(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text: shares of character classes, word
    lengths, and how much words, word pairs and openings of words repeat."""
    data, offsets = T.flat_text(column)
    out = np.zeros((len(column), FEATURES), dtype=np.float64)
    for lo, hi in T.sections(offsets):
        part, rows = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        n = hi - lo
        size = np.maximum(np.diff(rows), 1)
        kind = np.repeat(np.arange(n) * 16, np.diff(rows)) + _CLASS_OF[part]
        shares = np.bincount(kind, minlength=16 * n).reshape(n, 16)[:, :len(_CLASSES)]
        out[lo:hi, :len(_CLASSES)] = np.sqrt(shares / size[:, None])
        start, end, word_rows = T.words(part, rows)
        count = np.diff(word_rows)
        some = np.maximum(count, 1)
        row = np.repeat(np.arange(n), count)
        length = (end - start).astype(np.float64)
        mean = np.bincount(row, length, n) / some
        spread = np.sqrt(np.maximum(np.bincount(row, length ** 2, n) / some - mean ** 2, 0))
        words = T.word_hashes(part, start, end)
        values = [np.log1p(size), np.log1p(count), np.log1p(mean), np.log1p(spread),
                  _distinct(words, row, n) / some, np.bincount(row, length <= 3, n) / some]
        pairs = T.mix(words[:-1]) + words[1:] if len(words) else words
        inner = row[1:] == row[:-1]
        values.append(_distinct(pairs[inner], row[1:][inner], n) / some)
        values.append(np.bincount(row[1:][inner], (words[1:] == words[:-1])[inner], n) / some)
        opening = part[start] if len(start) else part[:0]
        values.append(np.bincount(row, (opening >= 65) & (opening <= 90), n) / some)
        values.append(np.bincount(row, _CLASS_OF[part[end - 1]] == 6, n) / some)
        out[lo:hi, len(_CLASSES):] = np.stack(values, axis=1)
    return out


def _distinct(values: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((values, row))
    v, r = values[order], row[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[new], minlength=n)


@dataclass
class QualityModel:
    """Ridge regression on random Fourier features, with isotonic calibration."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    edges: np.ndarray | None = None
    levels: np.ndarray | None = None

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Features whose products approximate a Gaussian kernel."""
        waves = np.cos(((x - self.mean) / self.scale).clip(-8, 8) @ self.waves + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.expand(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(x), 0.5)
        return np.interp(self.raw(x), self.edges, self.levels).clip(0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, n + m]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame, *, waves: int = 256, width: float = 3.0,
                ridge: float = 1e-3, max_rows: int = 1_000_000, seed: int = 5) -> QualityModel:
    """Fit on the rows of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Partitions sum their normal equations, so the driver adds a few small
    matrices.  A fifth of the rows is kept for calibration.  At most about
    ``max_rows`` labelled rows are used, chosen by hash; that bound is the only
    limit.  Without both labels every score is 0.5."""
    checkpoint_dir(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_features(batch.column("text"))
            flat = pa.array(x.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1, dtype=np.int32) * FEATURES), flat)],
                names=["doc_id", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
    rows = (docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, x array<double>")
            .join(known, "doc_id")
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(1000)))).checkpoint()
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20))
                          < int(max_rows / total * (1 << 20)))

    def summed(function, columns: int, source: DataFrame) -> np.ndarray:
        """The sum over all batches of a matrix that ``function`` makes."""
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = None
            for batch in batches:
                if batch.num_rows:
                    x = batch.column("x").flatten().to_numpy().reshape(-1, FEATURES)
                    y = batch.column("quality").to_numpy().astype(np.float64)
                    made = function(x, y)
                    out = made if out is None else out + made
            if out is not None:
                yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["m"])
        parts = source.select("x", "quality").coalesce(64).mapInArrow(partial, "m binary").collect()
        return sum((np.frombuffer(p.m).reshape(-1, columns) for p in parts),
                   np.zeros((1, columns)))

    moments = summed(lambda x, y: np.vstack([x, x ** 2, np.ones_like(x), np.repeat(y[:, None], FEATURES, 1)])
                     .reshape(4, len(x), FEATURES).sum(axis=1), FEATURES, rows)
    rng = np.random.default_rng(seed)
    model = QualityModel(np.zeros(FEATURES), np.ones(FEATURES),
                         rng.normal(size=(FEATURES, waves)) / width, rng.uniform(0, 2 * np.pi, waves))
    if len(moments) < 4 or not 0 < moments[3, 0] < moments[2, 0]:
        return model
    model.mean = moments[0] / moments[2]
    model.scale = np.sqrt(np.maximum(moments[1] / moments[2] - model.mean ** 2, 1e-6))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.expand(x)
        return np.vstack([z.T @ z, (z.T @ y)[None]])
    size = waves + 1
    sums = summed(equations, size, rows.where("part >= 200"))
    if len(sums) <= size:
        return model
    model.weights = np.linalg.solve(sums[:-1] + ridge * moments[2, 0] * np.eye(size) / size, sums[-1])

    bins = 512
    def curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = ((model.raw(x).clip(-0.5, 1.5) + 0.5) * (bins - 1) / 2).round().astype(int)
        return np.vstack([np.bincount(at, minlength=bins), np.bincount(at, y, bins)])
    seen = summed(curve, bins, rows.where("part < 200"))
    if len(seen) < 2:
        seen = summed(curve, bins, rows)
    filled = seen[0] > 0
    model.edges = np.flatnonzero(filled) * 2 / (bins - 1) - 0.5
    model.levels = isotonic(seen[1][filled] / seen[0][filled], seen[0][filled])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``: the calibrated chance, from 0 to 1, of label 1.

    Only ``text`` is read.  Null and empty texts are scored like any other, as
    texts without words; equal texts get equal scores.  A column ``score`` is
    replaced and an empty table stays empty."""
    docs = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)],
                                             names=[*batch.schema.names, "score"])
    return docs.mapInArrow(scored, T.extended(docs, "score double"))
