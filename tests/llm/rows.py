"""Small documents, invented for the tests, with the odd cases every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id long, size string, value double"

_WORDS = "the of and river stone green quick walks under bridge light paper seven house window carry table north".split()


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(_WORDS) + (draw.choice(_WORDS) if draw.random() < 0.5 else "") for _ in range(words))


def documents(spark, texts, sources=None):
    """One row per text, ids from 0; the last columns clash with names that operators may use."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, t, None, s, len(t) if t is not None else None, 7, "x", None) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    long = " ".join(sentence(i, 50) for i in range(400))
    lines = "\n".join(sentence(i % 7, 9) for i in range(30))
    return [None, "", "  \n\t ", "One", "a a a a a a a a a", long, lines, lines, "émigré x \U0001f389  y\x0bz", sentence(1, 80), sentence(1, 80) + " end", "#$% | & *", "AaÉé Ώ ß"]
