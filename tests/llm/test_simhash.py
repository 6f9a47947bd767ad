from __future__ import annotations

import random

import numpy as np
import xxhash

from portolan.llm import simhash
from portolan.llm.components import connected_components
from tests.llm.rows import documents, odd_texts, sentence


def _groups(values, max_bits):
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if bin(a ^ b).count("1") <= max_bits and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), seed=42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_documents_group_as_by_brute_force(spark):
    texts = odd_texts() + [" ".join(sentence(5, 300).split()[:k] + ["new"] + sentence(5, 300).split()[k:]) for k in range(0, 300, 20)]
    found = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    values = [_fingerprint(t) for t in texts]
    assert [r.simhash % 2**64 for r in found] == values
    assert [r.component_id for r in found] == _groups(values, 4)


def test_bit_sliced_groups_equal_brute_force():
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(90)}
    for value in sorted(values)[:30]:
        values.add(value ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 7))))
    values = sorted(values)
    for max_bits in range(8):
        assert simhash.linked_groups(np.array(values, np.uint64), max_bits).tolist() == _groups(values, max_bits)


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 4)
    draw = random.Random(9)
    values = sorted({(7 << 40) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(60)} | {draw.getrandbits(63) for _ in range(60)})
    frame = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "simhash long")
    root = {r.node % 2**64: r.component % 2**64 for r in connected_components(simhash.links(frame, 4)).collect()}
    expected = _groups(values, 4)
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            assert (root.get(a, a) == root.get(b, b)) == (expected[i] == expected[j])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
