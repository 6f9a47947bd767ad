"""Operators with models or tokenizers: brute force, exact round trips and held-out texts."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.llm import language_model, neighbours, personal_data, sentencepiece, token_files, toxicity
from portolan.llm.range_coder import decode_ids, encode_ids
from portolan.session import new_work_dir
from tests.llm.rows import documents, odd_texts, sentence


def _file(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def test_range_coder_round_trips_and_finds_damage():
    draw = np.random.default_rng(3)
    for ids in ([], [7], [65535] * 300, draw.integers(0, 65536, 3000), draw.zipf(1.4, 9000) % 5000):
        assert decode_ids(encode_ids(np.array(ids, np.int64))).tolist() == list(ids)
    data = encode_ids(draw.integers(0, 99, 5000))
    for bit in [*range(160), *draw.integers(0, 8 * len(data), 200).tolist()]:
        damaged = bytearray(data)
        damaged[bit // 8] ^= 1 << bit % 8
        with pytest.raises(ValueError, match="damaged"):
            decode_ids(bytes(damaged))


def test_most_frequent_words_are_cut_by_the_size_of_their_count(spark):
    vocabulary = spark.createDataFrame([(f"w{i:03}", 1 + 900 // (i + 1)) for i in range(300)], "token string, count long")
    names = [f"w{i:03}" for i in range(300)]
    for most, least in ((300, 1), (40, 10), (3, 3), (2, 0)):
        found = [row.token for row in language_model._most_frequent(vocabulary, most, least)]
        assert found == names[: len(found)] and least <= len(found) <= most
    assert language_model._most_frequent(vocabulary.limit(0), 5, 1) == []


def test_token_files_hold_every_document_in_order(spark):
    from tokenizers import Tokenizer

    texts, model = [*odd_texts(), "<|endoftext|>", "x <|startoftext|>y<|endoftext|><| z", "w" * 30_000], _file("word_bpe_49k.json").decode()
    path = new_work_dir(spark, "files")
    token_files.write_token_files(documents(spark, texts).repartition(4), path, model, end_id=1)
    encode, start = Tokenizer.from_str(model), 0
    sums = {r.id: r.crc32 for r in token_files.token_checksums(spark, path).collect()}
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("id").collect(), texts, strict=True):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids and (row.start, row.n_tokens) == (start, len(ids))
        assert sums[row.id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_sentencepiece_parity_and_round_trip(spark):
    model = _file("piece_bpe_32k.model")
    texts = [*odd_texts()[1:], " a", "a ", "a  b", "<s> x </s>", "<0x41>", "日本語 \x00"]
    assert sentencepiece.differing_texts(texts, model) == []
    assert all(r.round_trip for r in sentencepiece.encode_documents(documents(spark, odd_texts()), model).collect())


def test_forward_recursion_equals_sum_over_paths():
    draw = np.random.default_rng(1)
    model = language_model.Hmm(*(x / x.sum(-1, keepdims=True) for x in (draw.random(3), draw.random((3, 3)), draw.random((3, 4)))))
    texts = [np.array(t) for t in ([0], [3, 1, 2, 2, 0], [1, 1])]
    for text, score in zip(texts, language_model.log10_likelihoods(model, texts)):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            moves = np.prod([model.move[a, b] for a, b in itertools.pairwise(path)])
            total += model.start[path[0]] * moves * np.prod([model.emit[s, c] for s, c in zip(path, text)])
        assert score == pytest.approx(np.log10(total))


def test_cuts_lose_no_move_and_add_no_start():
    draw = np.random.default_rng(6)
    model = language_model.Hmm(*(x / x.sum(-1, keepdims=True) for x in (draw.random(3), draw.random((3, 3)), draw.random((3, 4)))))
    texts = [draw.integers(0, 4, n) for n in (1, 128, 129, 700)]
    start, move, emit, _ = np.split(language_model.expected_counts(model, texts), [3, 12, 24])
    assert (start.sum(), move.sum(), emit.sum()) == pytest.approx((4, 954, 958))


def test_training_covers_whole_texts_until_it_settles(spark):
    # Class numbers made up for the test: class 3 stands only far into the texts, and always after class 2.
    texts = [np.array([0, 1] * 600 + [2, 3] * 600) for _ in range(4)]
    frame = spark.createDataFrame([(t.astype("<u2").tobytes(),) for t in texts], "classes binary")
    model = language_model._train(frame, np.bincount(np.concatenate(texts)).astype(float), 4, 1e-4, 0)
    counts = language_model.expected_counts(model, texts)
    again = language_model.Hmm.from_counts(counts[:-1], 4, np.full(4, 2400.0))
    assert language_model.expected_counts(again, texts)[-1] - counts[-1] <= 1e-3 * abs(counts[-1])


@pytest.mark.parametrize("common", [3, 1000])
def test_unigram_scores_equal_brute_force(spark, common):
    texts = odd_texts() + [sentence(i, 40) for i in range(12)]
    found = language_model.score_documents(documents(spark, texts), F.col("doc_id") % 3 != 0, own_classes=2, common_words=common)
    tokens = [[w.decode() for w in (t or "").encode().lower().split()] + [" "] for t in texts]
    train = [w for i, words in enumerate(tokens) for w in words if i % 3]
    for row in found.collect():
        words = tokens[row.doc_id]
        expected = sum(np.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in words)
        assert row.unigram_score == pytest.approx(expected) and row.score < 0
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in train for w in words), len(train))


def test_well_formed_spans_equal_plain_patterns():
    # Addresses and numbers made up for the test.
    parts = ["a@b.c", "_d@e.f", "x@y", "@", "1.2.3.4", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", " ", "é", "5"]
    draw = np.random.default_rng(5)
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for _ in range(400):
        text = "".join(draw.choice(parts, draw.integers(1, 9)))
        expected = [(m.start(), 0, m.end()) for m in re.finditer(email, text)]
        expected += [(m.start(), 1, m.end()) for m in re.finditer(ip, text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.well_formed(text) if s.kind < 2] == sorted(expected), text


def test_personal_data_leaves_clean_texts_alone(spark):
    # Personal data made up for the test.
    texts = odd_texts() + ["mail jo@example.com or call +1 (555) 010-9999", "card 4111 1111 1111 1111 ip 10.0.0.77"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert found == {i: [] for i in range(len(texts) - 2)} | {len(texts) - 2: ["email", "phone"], len(texts) - 1: ["card", "ip"]}


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(400, 8)).round(3)
    vectors[100:200] = vectors[0]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0, list_rows=40).orderBy("query_id", "rank").collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(0, 400, 50):
        score = (unit @ unit[query]).round(12)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:5]
        got = [r.vec_id for r in found if r.query_id == query]
        assert len(got) == 5
        hits += len({*best} & {*got})
    assert hits >= 0.9 * 40
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_search_widens_until_neighbours_are_found(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 24))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 50 == 0, list_rows=12, probes=4).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = unit[::50] @ unit.T
    score[np.arange(60), np.arange(0, 3000, 50)] = -9
    true = {(50 * i, j) for i, row in enumerate(np.argsort(-score, axis=1)[:, :5].tolist()) for j in row}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)


def test_every_query_is_answered_beside_a_very_common_vector(spark):
    draw = np.random.default_rng(6)
    rare, common = draw.normal(size=(41, 8)), draw.normal(size=8)
    rows = [(i, (rare[i // 50] if i % 50 == 0 and i < 2050 else common).tolist()) for i in range(6000)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    assert len(found) == 5 * 120
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
    best = {q: np.sort(np.delete(unit @ unit[q], q))[-5:][::-1] for q in range(0, 6000, 50)}
    near = sum(r.score >= best[r.query_id][-1] - 1e-9 for r in found)
    assert near >= 0.9 * len(found)


def test_toxicity_chain_on_held_out_texts(spark):
    # Labels and texts made up for the test: "vileword" marks toxic texts, "###" poor ones.
    texts = [sentence(i, 40) + " vileword" * (i % 3 == 0) + " word###" * (i % 4 == 0) for i in range(400)]
    labels = np.array([[i % 4 == 0, i % 3 == 0] for i in range(400)], float)
    marked = spark.createDataFrame([(i, *row) for i, row in enumerate(labels[:300].astype(int).tolist())], "doc_id long, low_quality int, toxic int")
    chain = toxicity.fit_chain(documents(spark, texts), marked.union(spark.createDataFrame([(350, None, 1)], marked.schema)), ("low_quality", "toxic"))
    rows = toxicity.toxicity(documents(spark, texts[300:] + odd_texts()), chain).orderBy("doc_id").collect()
    assert [r.p_toxic > 0.5 for r in rows[:100]] == [bool(x) for x in labels[300:, 1]]
    assert not any(r.p_toxic > 0.5 for r in rows[100:])
    unlabelled = toxicity.fit_chain(documents(spark, texts), marked.limit(0), ("low_quality", "toxic"))
    assert toxicity.toxicity(documents(spark, texts[:9]), unlabelled).count() == 9
    assert toxicity.toxicity(documents(spark, []), chain).count() == 0
