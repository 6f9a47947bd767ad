from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from portolan.llm.mixing import _drawn, mixed, mixture_plan
from tests.llm.rows import documents, odd_texts, sentence


def _targets(sizes, weights, share, passes):
    """Water-filling by hand: reshare what capped sources leave until none exceeds its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        got = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if got[s] >= passes * sizes[s]]
        if not over:
            return fixed | got
        fixed |= {s: passes * sizes[s] for s in over}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [sentence(i, 5 + i * 7 % 60) for i in range(120)] + odd_texts()
    return documents(spark, texts, [["b", "a", None, "c", "é", "B", ""][i * i % 7] for i in range(len(texts))])


def test_plan_meets_targets(docs):
    plan = mixture_plan(docs, shard_levels=3).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in plan:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken <= 2 * row["size"] and row.taken == sum(b.words for b in row.blocks)
    expected = _targets(sizes, (5, 2, 1), 1.5, 2)
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 1 for s in expected)
    shards = [b.shard for row in plan for b in row.blocks]
    counts = [shards.count(i) for i in range(8)]
    assert max(counts) - min(counts) <= 3 and len(shards) == sum(counts)


def test_reruns_agree_and_seeds_differ(docs):
    def plan(seed):
        return sorted(map(str, mixture_plan(docs.repartition(5), seed=seed).select("id", "taken", "blocks").collect()))

    assert plan(0) == plan(0) != plan(1)


def test_mixed_documents_hold_what_the_plan_takes(docs):
    plan = mixture_plan(docs, shard_levels=2)
    found = mixed(docs, plan)
    assert found.columns == docs.columns
    words = defaultdict(int)
    for row in found.collect():
        words[row.doc_id] += len((row.text or "").encode().split())
    assert {r.id: r.taken for r in plan.collect() if r.taken} == {k: n for k, n in words.items() if n}


def test_empty_table(spark):
    assert mixture_plan(documents(spark, [])).count() == 0


def test_whole_documents_stay_whole(docs):
    plan = mixture_plan(docs, whole_documents=True)
    rows, largest, texts = plan.collect(), defaultdict(int), {r.doc_id: r.text for r in docs.collect()}
    for row in rows:
        largest[row.source] = max(largest[row.source], row["size"])
        assert all(b.words == row["size"] for b in row.blocks)
    for source, most in largest.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - next(r.target for r in rows if r.source == source)) <= most / 2 + 1
    assert all(r.text == texts[r.doc_id] for r in mixed(docs, plan).collect())


def test_billions_of_blocks_are_dealt():
    counts = np.array([3_000_000_001, 7, 0, 2_000_000_000])
    half = int(counts.sum()) // 2
    left = _drawn(np.random.default_rng(0), counts, half)
    assert left.sum() == half and (left <= counts).all() and abs(left[0] / counts[0] - 0.5) < 0.001
