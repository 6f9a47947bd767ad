"""Rule-based quality filter that runs cheap, selective rules first, with DataFrame functions only.

Each rule states when a document is rejected. On a sample, every rule's own run time and share
of rejections are measured; the rules are then evaluated in order of rejections per second,
and a document that one rule rejects is not put to the rest. The order changes the time
taken, never the verdict.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.text import with_value, words
from portolan.session import shared_dir


@dataclass(frozen=True)
class Rule:
    """``rejects`` gives the condition for rejection from the text and its array of words."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _per_word(text: Column, pattern: str, found: Column) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.size(found), F.lit(1))


# Shares of a document beyond which it is taken for markup, tables, shouting or noise.
DEFAULT_RULES = (
    Rule("symbols", lambda text, found: _per_word(text, r"[#*$%&|<>]", found) > 0.1),
    Rule("emphasis", lambda text, found: _per_word(text, r"[!?]{2,}", found) > 0.1),
    Rule("capitals", lambda text, found: F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.5 * F.length(text)),
    Rule("digits", lambda text, found: F.regexp_count(text, F.lit(r"[0-9]")) > 0.3 * F.length(text)),
    Rule("word_length", lambda text, found: ~(F.length(F.array_join(found, "")) / F.greatest(F.size(found), F.lit(1))).between(2, 15)),
    Rule("repeated_lines", lambda text, found: repeated_lines(text) > 0.5 * F.size(F.split(text, "\n"))),
    Rule("few_words", lambda text, found: F.size(F.array_distinct(found)) < 0.1 * F.size(found)),
)


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return with_value(lines, lambda held: F.size(held) - F.size(F.array_distinct(held)))


def repeated_window_words(found: Column, length: int = 3) -> Column:
    """How many words lie in a window of ``length`` words that occurs twice or more.

    Windows are compared by a 64-bit hash. They are sorted by it, so equal ones stand side
    by side, and the words they cover are then summed in text order without counting overlaps."""

    def covered(windows: Column) -> Column:
        def twice(window: Column, i: Column) -> Column:
            before, after = F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
            return F.coalesce(window["hash"] == before, F.lit(False)) | F.coalesce(window["hash"] == after, F.lit(False))

        places = F.array_sort(F.transform(F.filter(windows, twice), lambda w: w["place"]))
        return with_value(
            places,
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(length), F.coalesce(F.get(at, i + 1) - p, F.lit(length)))),
                F.lit(0),
                lambda total, part: total + part,
            ),
        )

    def windows(held: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(held) - length)
        return F.transform(places, lambda i: F.struct(F.xxhash64(*(held[i + k] for k in range(length))).alias("hash"), i.alias("place")))

    repeats = with_value(found, lambda held: with_value(F.array_sort(windows(held)), covered))
    return F.when(F.size(found) > length, repeats).otherwise(F.lit(0))


def ordered_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by rejections per second, the most first, as measured on about ``sample_rows`` documents.

    The clock is read around every rule in every row, so no start of a job or task counts. A
    first pass over the sample, whose times are ignored, lets the machine code be compiled."""
    shared_dir(docs.sparkSession)
    total = docs.count()
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), words(F.col(text_col)).alias("words"))
    sample = texts.sample(fraction=min(1.0, sample_rows / max(1, total)), seed=7).checkpoint()

    def timed(rule: Rule) -> Column:
        # Under a condition, no part of the rule is computed ahead of the first reading.
        verdict = F.when(F.size("words") >= 0, rule.rejects(F.col("text"), F.col("words")))
        return F.struct(_nanoseconds().alias("began"), verdict.alias("rejected"), _nanoseconds().alias("ended"))

    runs = sample.select(*(timed(rule).alias(f"rule{i}") for i, rule in enumerate(rules)))
    sums = [(F.count_if(f"rule{i}.rejected"), F.sum(F.col(f"rule{i}.ended") - F.col(f"rule{i}.began"))) for i in range(len(rules))]
    measured = runs.agg(*(column for pair in sums for column in pair))
    for _ in range(2):
        found = measured.collect()[0]
    worth = [found[2 * i] / max(1, found[2 * i + 1] or 0) for i in range(len(rules))]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth[i])]


def _nanoseconds() -> Column:
    """The clock of the machine that evaluates a row, read when the expression's turn comes."""
    return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")


def quality_verdicts(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000) -> DataFrame:
    """``docs`` with ``rejected``: whether any rule rejects the text, evaluated as a cascade.

    A null text counts as empty; what an empty text means is up to the rules. Every other
    column passes through; an input column ``rejected`` is replaced. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    order = ordered_rules(docs, text_col, rules, sample_rows)
    held = docs.withColumn("__words", words(F.col(text_col)))
    verdict = reduce(lambda rest, rule: F.when(rule.rejects(text, F.col("__words")), True).otherwise(rest), reversed(order), F.lit(False))
    return held.withColumn("rejected", verdict).drop("__words")


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of its words, their characters, symbols, repeated lines and repeated words.

    All are longs, and 0 for null and empty texts; input columns of these names are replaced."""
    text, found = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.col("__words")
    held = docs.withColumn("__words", words(F.col(text_col)))
    return held.withColumns(
        {
            "n_words": F.size(found).cast("long"),
            "word_chars": F.length(F.array_join(found, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": repeated_lines(text).cast("long"),
            "n_repeat_words": repeated_window_words(found).cast("long"),
        }
    ).drop("__words")
