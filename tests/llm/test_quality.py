from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from portolan.llm.quality import DEFAULT_RULES, Rule, ordered_rules, quality_verdicts, repeated_window_words, text_measures
from tests.llm.rows import documents, odd_texts, sentence

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = _WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(spark):
    texts = odd_texts() + [sentence(3, n) + " " + sentence(3, n) for n in (1, 2, 3, 4, 9)]
    found = text_measures(documents(spark, texts)).orderBy("doc_id").collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(row[c] for c in columns) for row in found] == [measures(t) for t in texts]


def test_verdict_does_not_depend_on_rule_order(spark):
    texts = odd_texts() + ["word### " * 60, "LOUD!! " * 60]
    docs = documents(spark, texts)
    first = {r.doc_id: r.rejected for r in quality_verdicts(docs).collect()}
    turned = {r.doc_id: r.rejected for r in quality_verdicts(docs, rules=DEFAULT_RULES[::-1], sample_rows=3).collect()}
    assert first == turned and first[len(texts) - 1] and first[len(texts) - 2] and not first[9]
    assert sorted(r.name for r in ordered_rules(docs)) == sorted(r.name for r in DEFAULT_RULES)


def test_cheap_and_selective_rules_go_first(spark):
    def every_third(text, found):
        return F.length(text) % 3 == 0

    rules = [
        Rule("never", lambda text, found: F.length(text) < 0),
        Rule("slow", lambda text, found: (repeated_window_words(found) < 0) | every_third(text, found)),
        Rule("fast", every_third),
    ]
    docs = documents(spark, [sentence(i, 50) for i in range(300)])
    assert [rule.name for rule in ordered_rules(docs, rules=rules)] == ["fast", "slow", "never"]


@pytest.mark.parametrize("operator", [text_measures, quality_verdicts])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0
