"""Toxicity categories predicted one after another by a chain of linear models.

The first model predicts the first category from a text's words; each later one also sees
the probabilities of the categories before it. For training, those probabilities come from
models that had not seen the document (out-of-fold), so a later model learns to trust them
as far as they hold on new texts. Models are L1-penalised logistic regressions over words,
word beginnings and marks attached to words, fitted on a bounded sample of labelled
documents; scoring covers every whole text and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from portolan.llm.workers import received, send
from portolan.session import shared_dir

_LETTERS = re.compile(r"[^\W\d_]+")
_FOLDS = 3


def word_features(word: str) -> tuple[str, ...]:
    """What a lower-case word says: its letters, how they begin, and the other marks in it."""
    letters = "".join(_LETTERS.findall(word))
    starts = tuple(f"{letters[:n]}~" for n in (4, 5, 6) if len(letters) > n)
    marks = _LETTERS.sub("", word).strip(".,")
    return (letters, *starts, *((f"_{marks[:4]}",) if marks else ()))


@dataclass
class Linear:
    """A logistic regression: weights by feature, by earlier category, and a constant."""

    weights: dict[str, float]
    chained: np.ndarray
    constant: float


@dataclass
class ToxicityChain:
    """Fitted models in chain order. ``probabilities`` gives one number per category."""

    categories: Sequence[str]
    models: list[Linear]

    def __post_init__(self):
        self._words: dict[str, tuple[str, ...]] = {}
        self._weights = {f: np.array([m.weights.get(f, 0.0) for m in self.models]) for m in self.models for f in m.weights}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_words": {}}

    def _weighed(self, word: str) -> tuple[str, ...]:
        if len(self._words) > 500_000:
            self._words.clear()
        self._words[word] = found = tuple(f for f in word_features(word) if f in self._weights)
        return found

    def probabilities(self, text: str | None) -> np.ndarray:
        known, features = self._words, set()
        for word in set((text or "").lower().split()):
            features.update(known[word] if word in known else self._weighed(word))
        total = sum((self._weights[f] for f in sorted(features)), np.zeros(len(self.models)))
        found = np.zeros(len(self.models))
        for i, model in enumerate(self.models):
            found[i] = _sigmoid(total[i] + model.constant + model.chained @ found[:i])
        return found


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(row: np.ndarray, column: np.ndarray, extra: np.ndarray, labels: np.ndarray, width: int, penalty: float) -> np.ndarray:
    """Weights of the sparse columns, the dense ones and a constant, by accelerated proximal gradient."""
    n = len(labels)
    dense = np.column_stack([extra, np.ones(n)])
    curve = np.ones(width + dense.shape[1])
    for _ in range(20):
        curve /= max(np.linalg.norm(curve), 1e-12)
        across = np.bincount(row, curve[column], minlength=n) + dense @ curve[width:]
        curve = np.concatenate([np.bincount(column, across[row], minlength=width), dense.T @ across])
    step = 3.8 * n / max(np.linalg.norm(curve), 1e-12)
    w = ahead = np.zeros(width + dense.shape[1])
    momentum = 1.0
    for _ in range(200):
        margin = np.bincount(row, ahead[column], minlength=n) + dense @ ahead[width:]
        error = (_sigmoid(margin) - labels) / n
        gradient = np.concatenate([np.bincount(column, error[row], minlength=width), dense.T @ error])
        moved = ahead - step * gradient
        moved[:width] = np.sign(moved[:width]) * np.maximum(np.abs(moved[:width]) - step * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = moved + (momentum - 1) / following * (moved - w), moved, following
    return w


def _labelled_features(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str, text_col: str, rows: int) -> DataFrame:
    """``id``, ``labels`` and ``features`` of at most about ``rows`` documents, alike many for each combination of labels.

    Ids are chosen first, by hash, so the documents are read once and not shuffled. Near copies,
    told by their words of smallest hash, count once."""
    usable = labels.select(F.col(id_col).alias("__id"), *(F.col(c).cast("int") for c in categories)).dropna()
    each = max(1, rows // 2 ** len(categories))
    # Cutting by hash before ranking leaves no more than a few thousand rows to rank, however common a combination is.
    share = usable.groupBy(*categories).agg(F.least(F.lit(1.0), 1.3 * each / F.count("*")).alias("__share"))
    place = F.pmod(F.xxhash64("__id"), F.lit(1 << 30)) / (1 << 30)
    near = usable.join(F.broadcast(share), list(categories)).where(place <= F.col("__share"))
    turn = F.row_number().over(Window.partitionBy(*categories).orderBy(F.xxhash64("__id"), "__id"))
    chosen = near.withColumn("__turn", turn).where(F.col("__turn") <= each).select("__id", F.array(*categories).alias("labels"))
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "__id")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [set((t.as_py() or "").lower().split()) for t in batch.column("text")]
            alike = [str(sorted(crc32(w.encode()) for w in found)[:3]) for found in words]
            features = [sorted({f for w in found for f in word_features(w)}) for found in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("__id"), batch.column("labels"), pa.array(alike, pa.string()), pa.array(features, pa.list_(pa.string()))],
                ["id", "labels", "alike", "features"],
            )

    kind = usable.schema["__id"].dataType.simpleString()
    found = texts.select("__id", "labels", "text").mapInArrow(described, f"id {kind}, labels array<int>, alike string, features array<string>")
    return found.groupBy("alike").agg(F.max(F.struct("id", "labels", "features")).alias("last")).select("last.*")


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    rows: int = 6000,
    penalty: float = 5e-4,
    min_strength: float = 6.0,
    max_features: int = 3000,
) -> ToxicityChain:
    """Fit the chain on documents whose 0/1 labels are known, a column per category in chain order.

    At most ``rows`` labelled documents are used; rows of ``labels`` with a null label or id are
    left out. Features are counted in Spark, and only the ``max_features`` that go most clearly
    with or against a category come to the driver, with the documents that have them."""
    shared_dir(docs.sparkSession)
    known = _labelled_features(docs, labels, categories, id_col, text_col, rows).checkpoint()
    sums = [F.sum(F.col("labels")[i]) for i in range(len(categories))]
    total, *positive = known.agg(F.count("*"), *sums).first()
    shares = [p / total for p in positive] if total else []
    each = known.select("id", "labels", F.explode("features").alias("feature"))
    counts = each.groupBy("feature").agg(F.count("*").alias("n"), *(s.alias(f"p{i}") for i, s in enumerate(sums))).where("n >= 3")
    # Standard errors by which a feature goes with some category more or less than chance has it.
    apart = [F.abs(F.col(f"p{i}") - F.col("n") * s) / F.sqrt(F.col("n") * (s * (1 - s)) + 0.01) for i, s in enumerate(shares)]
    strength = F.array_max(F.array(*apart)) if apart else F.lit(0.0)
    strong = counts.select("feature", strength.alias("strength")).where(F.col("strength") > min_strength)
    names = [row.feature for row in strong.orderBy(F.desc("strength"), "feature").limit(max_features).collect()]
    number = docs.sparkSession.createDataFrame(list(enumerate(names)), "number int, feature string")
    held = known.select("id", "labels").orderBy("id").collect()
    place_of = {row.id: i for i, row in enumerate(held)}
    targets = np.array([row.labels for row in held], float).reshape(-1, len(categories))
    pairs = sorted((place_of[row.id], row.number) for row in each.join(F.broadcast(number), "feature").select("id", "number").collect())
    row, column = np.array(pairs, np.int64).reshape(-1, 2).T
    fold = np.arange(len(held)) % _FOLDS
    seen, models = np.zeros((len(held), 0)), []
    for target in targets.T:
        ahead = np.zeros(len(held))
        for k in range(_FOLDS):
            inside, outside = np.flatnonzero(fold != k), fold == k
            place = np.full(len(held), -1)
            place[inside] = np.arange(len(inside))
            use = place[row] >= 0
            w = _fit(place[row[use]], column[use], seen[inside], target[inside], len(names), penalty)
            margin = np.bincount(row, w[column], minlength=len(held)) + seen @ w[len(names) : -1] + w[-1]
            ahead[outside] = _sigmoid(margin[outside])
        w = _fit(row, column, seen, target, len(names), penalty)
        weights = {f: float(x) for f, x in zip(names, w) if x}
        models.append(Linear(weights, w[len(names) : -1], float(w[-1])))
        seen = np.column_stack([seen, ahead])
    return ToxicityChain(tuple(categories), models)


def toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a probability column ``p_<category>`` for each category of the chain.

    Null and empty texts are scored as texts without words. Columns of ``docs`` pass through;
    those named like a result are replaced. Repeated rows score alike. An empty table gives no rows."""
    model = send(docs.sparkSession, chain)
    results = [f"p_{c}" for c in chain.categories]
    kept = docs.drop(*results)
    at = kept.columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([received(model).probabilities(t.as_py()) for t in batch.column(at)]).reshape(-1, len(results))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T.copy())], [*batch.schema.names, *results])

    schema = StructType([*kept.schema, *(StructField(name, DoubleType()) for name in results)])
    return kept.mapInArrow(scored, schema)
