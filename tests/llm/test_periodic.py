from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from portolan.llm.periodic import collapse_runs, find_runs
from portolan.llm.queries import periodic_stretches
from tests.llm.rows import documents, odd_texts


def plain_runs(words, min_words=24):
    """Every stretch, by comparing each word with the one q further on, for every q."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                if i > start and i + q - start >= max(min_words, 3 * q):
                    stretch = words[start : i + q]
                    if not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                        found.append((start, i + q - start, q))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def invented(draw):
    """Words of a small alphabet with repeated blocks, some of which hold repeats themselves."""
    words = []
    while len(words) < draw.choice((20, 90, 300)):
        block = [draw.randrange(draw.choice((1, 2, 3, 50))) for _ in range(draw.randrange(1, 30))]
        inner = block * draw.choice((1, 1, 5, 9)) + [draw.randrange(50) for _ in range(draw.randrange(3))]
        words += inner * draw.choice((1, 1, 2, 3, 4))
    return words


@pytest.mark.parametrize("seed", range(150))
def test_runs_equal_brute_force(seed):
    words = invented(random.Random(seed))
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    assert find_runs(np.array([numbers[w] for w in words], np.int64)) == plain_runs(words)


def test_other_lengths_equal_brute_force():
    for seed in range(40):
        words = invented(random.Random(seed))
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        assert find_runs(np.array([numbers[w] for w in words], np.int64), 9 + seed) == plain_runs(words, 9 + seed)


def test_one_word_over_and_over_is_quick():
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_documents_of_every_kind(spark):
    rng = random.Random(5)
    texts = [*odd_texts(), "a\x1cb c " * 30, *(" ".join(map(str, invented(rng))) for _ in range(20))]
    docs = documents(spark, texts).selectExpr("*", "'x' as runs")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in periodic_stretches(docs).collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 3000 else [tuple(r) for r in rows[i].runs]
        gone = {w for start, length, q in runs for w in range(start + q, start + length)}
        left = " ".join(w.decode() for j, w in enumerate(words) if j not in gone)
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].collapsed == left
        assert rows[i].value is None and rows[i].id == 7
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        exponent = 1000 * best[1] // best[2] if runs else None
        listed = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        assert tuple(digests[i]) == (i, len(runs), *best, exponent, *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, left)))


def test_empty_table(spark):
    assert collapse_runs(documents(spark, [])).count() == 0
