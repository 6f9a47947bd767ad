from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.llm import kernel_quality as kq
from portolan.llm.queries import document_quality
from portolan.sources.tables import read_table
from tests.llm.rows import documents, odd_texts, sentence


@pytest.fixture(scope="module")
def labelled(spark):
    """Statistics of ordinary sentences (label 1), and of shouted and repetitive ones (label 0)."""
    good = [sentence(i, 20 + i % 50) for i in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in sentence(i, 30).split()) if i % 2 else sentence(i, 2) * 20 for i in range(100)]
    docs = documents(spark, good + bad).withColumn("label", (F.col("doc_id") < 300).cast("int"))
    return kq.with_statistics(docs).select("doc_id", "statistics", "label").cache()


def test_held_out_rows_are_told_apart(labelled):
    held = F.col("doc_id") % 4 == 0
    model = kq.fit_quality(labelled.where(~held), "label")
    rows = kq.quality_scores(labelled.where(held), model).collect()
    assert len(rows) == 100 and all(0 <= r.score <= 1 and (r.score > 0.5) == (r.label == 1) for r in rows)


def test_normal_equations_equal_numpy(labelled):
    rows = labelled.withColumn("fold", (F.col("doc_id") % 5).cast("int")).withColumn("label", F.col("label").cast("double"))
    x = np.array([r.statistics for r in rows.orderBy("doc_id").collect()])
    y = np.array([r.label for r in rows.orderBy("doc_id").collect()])
    draw = np.random.default_rng(0)
    kernel = kq.KernelMap(x.mean(axis=0), x.std(axis=0) + 1, draw.normal(size=(x.shape[1], 9)), draw.uniform(0, 6, 9))
    sums = kq._normal_equations(rows, kernel)
    z = np.column_stack([kernel.features(x), y])
    for k in range(5):
        assert np.allclose(sums[k], z[k::5].T @ z[k::5])
    w = kq._ridge(sums.sum(axis=0), 1e-3)
    assert np.isclose(kq._error(w, sums[2]), ((z[2::5, :-1] @ w - y[2::5]) ** 2).sum())


def test_features_come_close_to_the_gaussian_kernel():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(30, 4)) / 2
    kernel = kq.KernelMap(np.zeros(4), np.ones(4), draw.normal(size=(4, 20_000)), draw.uniform(0, 2 * np.pi, 20_000))
    z = kernel.features(x)[:, :-1]
    assert np.abs(z @ z.T - np.exp(-((x[:, None] - x) ** 2).sum(axis=2) / 2)).max() < 0.05


def test_isotonic_is_the_nearest_rising_function():
    rng = random.Random(2)
    for _ in range(50):
        mean, weight = np.array([rng.random() for _ in range(7)]), np.array([rng.randrange(1, 5) for _ in range(7)])
        _, height = kq.isotonic(np.arange(7), mean, weight)
        # Minimax form: the greatest mean from some earlier start, of the least up to some later end.
        best = [max(min(np.average(mean[a:b], weights=weight[a:b]) for b in range(i + 1, 8)) for a in range(i + 1)) for i in range(7)]
        assert np.allclose(sorted(set(np.round(best, 9))), height)


def test_odd_rows(spark, labelled):
    model = kq.fit_quality(labelled, "label")
    docs = documents(spark, odd_texts()).selectExpr("*", "'x' as score", "'y' as statistics")
    rows = kq.quality_scores(kq.with_statistics(docs), model).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r.score <= 1 and r.id == 7 for r in rows)
    assert rows[0].score == rows[1].score
    assert kq.quality_scores(kq.with_statistics(docs.limit(0)), model).count() == 0
    unknown = kq.fit_quality(labelled.withColumn("label", F.lit(None)), "label")
    assert {r.score for r in kq.quality_scores(labelled, unknown).collect()} == {0.5}


def test_query_columns_and_held_out_accuracy(spark, sf001):
    found = document_quality(spark, sf001)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    judged = found.where("held_out").join(read_table(spark, sf001, "labels"), "doc_id").collect()
    assert found.count() == read_table(spark, sf001, "documents").count()
    assert sum(r.predicted == r.quality for r in judged) / len(judged) > 0.9
