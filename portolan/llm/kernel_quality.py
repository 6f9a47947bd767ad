"""Quality classifier: a kernel machine over statistics of whole texts, with calibrated scores.

Random Fourier features turn the statistics of a text into coordinates whose products come
close to a Gaussian kernel, so a linear fit in them bends as a kernel machine does. The fit is
ridge regression: each partition sums its part of the normal equations, which are then solved
on the driver, at a size that the number of labelled rows doesn't change. Sums are kept for
each fold of the rows, which gives the penalty by cross-validation without another pass, and
scores by models that hadn't seen the row; isotonic regression on those turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from portolan.llm.workers import received, send

_FOLDS = 5
_PENALTIES = (1e-5, 1e-4, 1e-3, 1e-2)
# Partitions that sum normal equations, and steps of a score that calibration tells apart.
_PARTS = 64
_STEPS = 1000

# Bytes by class: capitals, small letters, digits, ends of sentences, marks in sentences, other marks, from other scripts.
_CLASSES = np.zeros((256, 7))
for _i, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b".", b",;:'\"()-", b"!?#*$%&|<>@+=/\\[]{}^_`~", range(128, 256))):
    _CLASSES[list(_bytes), _i] = 1


def text_statistics(text: str | None) -> list[float]:
    """Length, variety and make-up of a text, in numbers of about the same range for texts of any length."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    seen, filled = counts[counts > 0], max(1, sum(map(len, words)))
    entropy = float(np.log2(len(data)) - seen @ np.log2(seen) / len(data)) if data else 0.0
    variety = np.log1p(len(set(words))) / np.log1p(max(1, len(words)))
    shares = np.sqrt(counts @ _CLASSES / filled)
    return [np.log1p(len(words)), variety, len(set(lines)) / len(lines), min(filled / max(1, len(words)), 50.0), entropy, *shares.tolist()]


STATISTICS = len(text_statistics(None))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the array ``statistics`` of each whole text in place of the text.

    Null texts count as empty, long ones are measured whole, and repeated rows alike. Other
    columns pass through, but for an input column ``statistics``. An empty table gives no rows."""
    kept = docs.drop("statistics")
    at = kept.columns.index(text_col)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([text_statistics(text.as_py()) for text in batch.column(at)], pa.list_(pa.float64()))
            rest = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*rest, found], [*(n for i, n in enumerate(batch.schema.names) if i != at), "statistics"])

    schema = StructType([*(f for i, f in enumerate(kept.schema) if i != at), StructField("statistics", ArrayType(DoubleType()))])
    return kept.mapInArrow(measured, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(len(column), -1)


@dataclass
class KernelMap:
    """Standardises statistics and maps them to random Fourier features and a constant."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.scale, -5, 5)
        waves = np.cos(standard @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(len(statistics))])


@dataclass
class QualityModel:
    """``weights`` holds a column for each fold left out, then one for the fit on all rows."""

    kernel: KernelMap
    weights: np.ndarray
    steps: np.ndarray
    probabilities: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.kernel.features(statistics) @ self.weights[:, -1], self.steps, self.probabilities)


def isotonic(place: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to ``mean`` by ``weight``: the middle and height of each step."""
    blocks: list[list[float]] = []
    for x, y, w in zip(place, mean, weight):
        blocks.append([x, y, w])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            (x1, y1, w1), (x2, y2, w2) = blocks[-2:]
            blocks[-2:] = [[(x1 * w1 + x2 * w2) / (w1 + w2), (y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2]]
    found = np.array(blocks).reshape(-1, 3)
    return found[:, 0], found[:, 1]


def _normal_equations(labelled: DataFrame, kernel: KernelMap) -> np.ndarray:
    """Products of features and label with each other, summed over the rows of each fold."""
    sent, size = send(labelled.sparkSession, kernel), len(kernel.shifts) + 2

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_FOLDS, size, size))
        for batch in batches:
            rows = np.column_stack([received(sent).features(_matrix(batch.column("statistics"))), batch.column("label").to_numpy()])
            fold = batch.column("fold").to_numpy()
            for k in range(_FOLDS):
                total[k] += rows[fold == k].T @ rows[fold == k]
        yield pa.RecordBatch.from_pydict({"fold": pa.array(range(_FOLDS), pa.int32()), "sums": [t.tobytes() for t in total]})

    def added(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in parts["sums"])
        return pa.table({"fold": parts["fold"][:1], "sums": [total.tobytes()]})

    schema = "fold int, sums binary"
    found = labelled.repartition(_PARTS).mapInArrow(summed, schema).groupBy("fold").applyInArrow(added, schema).collect()
    return np.array([np.frombuffer(row.sums).reshape(size, size) for row in sorted(found)])


def _ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    size = len(sums) - 1
    held = np.diag([*([penalty * max(1.0, sums[size - 1, size - 1])] * (size - 1)), 1e-9])
    return np.linalg.solve(sums[:size, :size] + held, sums[:size, size])


def _error(weights: np.ndarray, sums: np.ndarray) -> float:
    """Summed squared error of ``weights`` on the rows behind ``sums``."""
    both = np.append(weights, -1)
    return float(both @ sums @ both)


def fit_quality(labelled: DataFrame, label: str | Column, features: int = 256, width: float = 3.0, seed: int = 11) -> QualityModel:
    """Fit on all rows of ``labelled`` that have a label of 0 or 1, given their ``statistics``.

    ``width`` is that of the kernel, in standard deviations. Texts with the same statistics, as
    copies have, share a fold. Without rows every score is 0.5."""
    rows = labelled.select("statistics", (F.col(label) if isinstance(label, str) else label).cast("double").alias("label")).dropna()
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("statistics"), F.lit(_FOLDS)).cast("int"))
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    row = rows.agg(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    mean, scale = np.array([x or 0.0 for x in row]).reshape(2, -1)
    draw = np.random.default_rng(seed)
    kernel = KernelMap(mean, np.maximum(scale, 1e-3), draw.normal(size=(STATISTICS, features)) / width, draw.uniform(0, 2 * np.pi, features))

    sums = _normal_equations(rows, kernel)
    total = sums.sum(axis=0)
    penalty = min(_PENALTIES, key=lambda p: sum(_error(_ridge(total - s, p), s) for s in sums))
    weights = np.column_stack([*(_ridge(total - s, penalty) for s in sums), _ridge(total, penalty)])
    sent = send(labelled.sparkSession, (kernel, weights))

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernel, weights = received(sent)
            by_fold = kernel.features(_matrix(batch.column("statistics"))) @ weights
            score = by_fold[np.arange(len(batch)), batch.column("fold").to_numpy()]
            step = np.rint(np.clip(score, -1, 2) * _STEPS).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"step": step, "label": batch.column("label")})

    steps = rows.mapInArrow(unseen, "step long, label double").groupBy("step").agg(F.avg("label"), F.count("label")).collect()
    place, share, count = np.array(sorted(map(tuple, steps)), float).reshape(-1, 3).T
    middle, height = isotonic(place / _STEPS, share, count)
    return QualityModel(kernel, weights, *((middle, height) if len(middle) else (np.zeros(1), np.full(1, 0.5))))


def quality_scores(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``score``, the probability of label 1, in place of ``statistics``.

    Other columns pass through, but for an input column ``score``. An empty table gives no rows."""
    sent, kept = send(measured.sparkSession, model), measured.drop("score")
    at = kept.columns.index("statistics")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(received(sent).scores(_matrix(batch.column(at))))
            rest = [(n, c) for i, (n, c) in enumerate(zip(batch.schema.names, batch.columns)) if i != at]
            yield pa.RecordBatch.from_arrays([*(c for _, c in rest), found], [*(n for n, _ in rest), "score"])

    schema = StructType([*(f for i, f in enumerate(kept.schema) if i != at), StructField("score", DoubleType())])
    return kept.mapInArrow(scored, schema)
