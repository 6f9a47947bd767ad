"""Audits how the wording of each source differs from the other sources of its language.

A crawl that went wrong, a template or a machine translation shows as a source whose words
are spread unlike those of the rest. Terms are split, coded and counted by Arrow's compute
functions inside the tasks that read the texts, so only counts are shuffled. The counts of
the terms that a language really uses are then dealt over shards of terms; each shard holds a
dense block, terms by sources, and adds up its part of every divergence in whole numbers. So
the result is exact, and the same however the tables are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.session import new_work_dir

# Whatever ends a term: ASCII characters other than letters.
_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Texts of about this many characters are split at a time, and shards have about this many cells.
_SPLIT_CHARACTERS = 16_000_000
_SHARD_CELLS = 2_000_000
_COUNTS = "lang string, source string, term string, n long, docs long"
_PARTS = "lang string, source string, part string, item string, value long"


def _term_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term, by language and source; each pair also has a row for the term ''."""
    lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
    split = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), pattern=_BETWEEN_TERMS)
    terms = pc.list_flatten(split)
    filled = pc.not_equal(terms, "")
    coded = terms.filter(filled).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(split).filter(filled), "term": coded.indices})
    by_row = found.group_by(["row", "term"]).aggregate([([], "count_all")])
    keyed = pa.table({"lang": lang.indices.take(by_row["row"]), "source": source.indices.take(by_row["row"]), "term": by_row["term"], "n": by_row["count_all"]})
    counts = keyed.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")])
    held = pa.table({"lang": lang.indices, "source": source.indices}).group_by(["lang", "source"]).aggregate([])
    none = pa.array(np.zeros(len(held), np.int64))
    return pa.concat_tables(
        pa.table([lang.dictionary.take(t["lang"]), source.dictionary.take(t["source"]), term, n, docs], names=["lang", "source", "term", "n", "docs"])
        for t, term, n, docs in (
            (counts, coded.dictionary.take(counts["term"]), counts["n_sum"], counts["n_count"]),
            (held, pa.array([""] * len(held), pa.string()), none, none),
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        piece = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // _SPLIT_CHARACTERS
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(batch)]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield from _term_counts(batch.slice(start, end - start)).combine_chunks().to_batches()


def _billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 count / total) for counts up to their total, by long division, so that nothing overflows."""
    found = np.zeros_like(count)
    for _ in range(3):
        count = count * 1000
        found, count = found * 1000 + count // total, count % total
    return found + 1


def _discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shard_divergences(top: int):
    def divergences(terms: pa.Table, groups: pa.Table) -> pa.Table:
        """One shard's share of every divergence in a language, and its strongest terms of each source."""
        source = pc.index_in(terms["source"], value_set=groups["source"].combine_chunks()).to_numpy()
        coded = terms["term"].combine_chunks().dictionary_encode()
        names, place = coded.dictionary, coded.indices.to_numpy()
        counts = np.zeros((len(names), len(groups)), np.int64)
        counts[place, source] = terms["n"].to_numpy()
        overall = np.zeros((len(names), 1), np.int64)
        overall[place, 0] = terms["lang_n"].to_numpy()
        p = _billionths(counts + 2, groups["smoothed"].to_numpy())
        q = _billionths(overall + 2, groups["lang_smoothed"].to_numpy()[:1])
        strength = np.where((counts > 0) & (p > q), _discrimination(p, q), -1)
        lang, sources, rows = groups["lang"][0].as_py(), groups["source"].to_pylist(), []
        for i, name in enumerate(sources):
            apart = _discrimination(p, p[:, i : i + 1]).sum(axis=0).tolist()
            rows += [(lang, name, "pair", other, value) for k, (other, value) in enumerate(zip(sources, apart)) if k != i]
            column = strength[:, i]
            least = max(0, np.partition(column, -top)[-top]) if len(column) > top else 0
            strong = np.flatnonzero(column >= least)
            ranked = sorted(zip((-column[strong]).tolist(), names.take(pa.array(strong)).cast(pa.binary()).to_pylist()))[:top]
            rows += [(lang, name, "term", term.decode(), -value) for value, term in ranked]
        kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64())
        columns = zip(*rows) if rows else [()] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "part", "item", "value"])

    return divergences


def source_divergences(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """How far each source is from every other one of its language, and by which terms it stands out.

    Terms are runs of ASCII letters and other than ASCII characters, A to Z lower-cased; a
    language counts those in at least ``min_docs`` of its documents. Shares of terms are taken
    in billionths, with two added to each count, and p and q are (p - q)^2 / (p + q) apart.
    Rows: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. In part ``pair`` the
    item is another source and the value is summed over all terms; in part ``term`` the item
    is one of the ``top`` terms that the source uses more than its language does.

    Null texts, languages and sources count as empty ones, and a source without terms still
    has its pairs. Repeated rows are documents of their own. Equal values rank by the bytes
    of their items. Other columns don't matter. An empty table gives no rows."""
    spark = docs.sparkSession
    columns = {"text": text_col, "lang": lang_col, "source": source_col}
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns.items()))
    counts = texts.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    held = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("lang_docs"),
        ((F.min("source").over(of_term) == F.col("source")) & (F.col("term") != "")).cast("long").alias("first"),
    )
    path = new_work_dir(spark, "term-counts")
    held.where((F.col("lang_docs") >= min_docs) | (F.col("term") == "")).write.parquet(path)
    kept = spark.read.parquet(path)

    of_lang = Window.partitionBy("lang")
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.sum("first").alias("terms"))
    vocabulary = F.sum("terms").over(of_lang)
    groups = groups.select(
        "lang", "source", (F.col("words") + 2 * vocabulary).alias("smoothed"),
        (F.sum("words").over(of_lang) + 2 * vocabulary).alias("lang_smoothed"), (vocabulary * F.count("source").over(of_lang)).alias("cells"),
    )
    shards = 1 + (groups.agg(F.max("cells")).first()[0] or 0) // _SHARD_CELLS
    dealt = kept.where("term != ''").select("*", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"))
    spread = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    parts = dealt.groupBy("lang", "shard").cogroup(spread.groupBy("lang", "shard")).applyInArrow(_shard_divergences(top), _PARTS)
    summed = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).cast("int")
    return summed.withColumn("rank", ranked).where((F.col("part") == "pair") | (F.col("rank") <= top))
