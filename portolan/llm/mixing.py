"""Mixing sources to target weights, with DataFrame functions only.

Each source gets a word target by its weight, never more than a set number of passes over
its text. Its documents are put in a random order by hash and taken in that order, pass
after pass, until the target is met exactly, for which the last document is cut, or nearly,
if documents are to stay whole. Every taken document is one block. The exact number of blocks per source is then split among the
output shards by a tree: each node deals its blocks to its two halves by a multivariate
hypergeometric draw, so shards are alike in size and differ in sources only by chance.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.text import words
from portolan.session import shared_dir

# Aimed-at number of documents that are ordered in one task.
_BUCKET_ROWS = 10_000
# Most documents of a table for each output shard, and blocks that one draw may deal.
_SHARD_ROWS = 1_000_000
_DRAW_BLOCKS = 900_000_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """Per ``source``: ``docs``, ``source_size`` and ``target`` in words.

    Sources in order of their code points, null last, take ``weights`` in turn. The targets
    sum to ``share`` of all words. None exceeds ``max_passes`` times its source; the excess
    goes to the others by weight. There is one row per source, so the sources of a mixture
    are ordered in one task."""
    totals = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(turn, F.lit(len(weights))) + 1))
    cap = F.col("source_size") * float(max_passes)
    # Sources reach their caps in this order; a source is capped if the level that holds before it exceeds its own.
    earlier = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = totals.withColumn("level", left / open_weight).withColumn("capped", cap <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    target = F.when(F.col("capped"), cap).otherwise(level * F.col("weight"))
    return levelled.select("source", "docs", "source_size", target.alias("target"))


def mixture_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_passes: int = 2,
    shard_levels: int | None = None,
    seed: int = 0,
    whole_documents: bool = False,
) -> DataFrame:
    """What the mix takes of each document, one row per row of ``docs``.

    ``id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words,
    repeats counted) and ``blocks``: for each time the document is taken its ``words``, the
    output ``shard`` out of ``2 ** shard_levels`` and a random ``place`` within it. By default
    there are 64 shards, and more for tables of over 64 million documents. With ``whole_documents``
    the last document is taken whole or not at all, whichever comes nearer to the target. Reruns
    with the same ``seed`` agree. Null and empty texts have size 0 and are taken as empty
    blocks; documents without a source form a source of their own; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(words(F.col(text_col))).cast("long").alias("size")
    )
    sizes = sizes.withColumn("key", F.xxhash64("id", F.lit(seed))).checkpoint()
    targets = source_targets(sizes, weights, share, max_passes).checkpoint()
    rows = sizes.count()
    shard_levels = max(6, (rows // _SHARD_ROWS).bit_length()) if shard_levels is None else shard_levels
    buckets = max(1, rows // _BUCKET_ROWS)
    placed = sizes.withColumn("bucket", F.floor((F.col("key") / 2.0**64 + 0.5) * buckets))
    held = placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_words"), F.count("*").alias("bucket_docs"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(
        F.col("source").alias("s"),
        F.col("bucket").alias("b"),
        F.coalesce(F.sum("bucket_words").over(before), F.lit(0)).alias("words_before"),
        F.coalesce(F.sum("bucket_docs").over(before), F.lit(0)).alias("docs_before"),
    )
    within = Window.partitionBy("source", "bucket").orderBy("key", "id", "size")
    ranked = placed.withColumns(
        {
            "rank": F.row_number().over(within) - 1,
            "so_far": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"),
        }
    )
    ranked = ranked.join(held, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    ranked = ranked.select("id", "source", "size", "key", (F.col("rank") + F.col("docs_before")).alias("rank"), (F.col("so_far") + F.col("words_before")).alias("before"))

    goal = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(F.lit(0))
    t = targets.select(F.col("source").alias("t"), "docs", "source_size", "target", passes.alias("passes"), (goal - passes * F.col("source_size")).alias("rest"))
    planned = ranked.join(t, F.col("source").eqNullSafe(F.col("t")))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    if whole_documents:
        last = F.when(2 * last >= F.col("size"), F.col("size")).otherwise(F.lit(0))
    planned = planned.select("id", "source", "size", "source_size", "target", "docs", "passes", "rank", "key", last.alias("last")).checkpoint()

    blocks = planned.groupBy("source").agg(F.sum(F.col("passes") + (F.col("last") > 0).cast("long")).alias("blocks"))
    tree = _splitting_tree(docs.sparkSession, {row.source: int(row.blocks) for row in blocks.collect()}, shard_levels, seed)
    taken = F.concat(F.array_repeat("size", F.col("passes").cast("int")), F.when(F.col("last") > 0, F.array("last")).otherwise(F.array().cast("array<bigint>")))

    def block(count: Column, turn: Column) -> Column:
        place = turn * F.col("docs") + F.col("rank")
        return F.struct(count.alias("words"), _shard(place, shard_levels).alias("shard"), F.xxhash64("key", turn).alias("place"))

    planned = planned.join(F.broadcast(tree), F.col("source").eqNullSafe(F.col("tree_source")))
    planned = planned.withColumn("blocks", F.transform(taken, block))
    total = F.col("passes") * F.col("size") + F.col("last")
    return planned.select("id", "source", "size", "source_size", "target", total.alias("taken"), "blocks")


def _splitting_tree(spark, blocks: dict, levels: int, seed: int) -> DataFrame:
    """Per source the cuts of its ordered blocks, as a binary tree in heap order.

    Holds sources times shards numbers, whatever the size of the documents."""
    sources = sorted(blocks, key=lambda s: (s is None, s))
    draw = np.random.default_rng(seed)
    first, counts = {1: np.zeros(len(sources), np.int64)}, {1: np.array([blocks[s] for s in sources], np.int64)}
    for node in range(1, 1 << levels):
        half = counts[node].sum() // 2
        left = _drawn(draw, counts[node], half)
        first[2 * node], counts[2 * node] = first[node], left
        first[2 * node + 1], counts[2 * node + 1] = first[node] + left, counts[node] - left
    rows = [{"tree_source": s, "cuts": [int(first[2 * n + 1][i]) for n in range(1, 1 << levels)]} for i, s in enumerate(sources)]
    parsed = F.from_json(F.lit(json.dumps(rows)), "array<struct<tree_source:string,cuts:array<bigint>>>")
    return spark.range(1).select(F.inline(parsed))


def _drawn(draw: np.random.Generator, counts: np.ndarray, half: int) -> np.ndarray:
    """How many blocks of each source are among ``half`` of all, drawn at random.

    More blocks than one draw may deal are first cut into even parts, each of which gives its share."""
    parts = int(counts.sum()) // _DRAW_BLOCKS + 1
    left = np.zeros_like(counts)
    for part in range(parts):
        some = counts // parts + (part < counts % parts)
        taken = half // parts + (part < half % parts)
        taken = min(int(some.sum()), taken)
        left += draw.multivariate_hypergeometric(some, taken, method="marginals") if taken else 0
    return left


def _shard(place: Column, levels: int) -> Column:
    """Follow the tree from its root: right at each cut that lies at or before the block."""
    node = F.lit(1)
    if levels == 0:
        return F.lit(0)
    steps = F.sequence(F.lit(1), F.lit(levels))
    leaf = F.aggregate(steps, node, lambda at, _: at * 2 + (place >= F.get(F.col("cuts"), at - 1)).cast("int"))
    return leaf - (1 << levels)


def mixed(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed documents: a row of ``docs`` for each block of ``plan``, gathered by shard and shuffled within it.

    A document that is cut keeps its first words, joined by spaces. Rows of ``docs`` that
    share an id are all taken as the first of them is; the columns are those of ``docs``."""
    blocks = plan.select(*(F.col(c).alias(f"__{c}") for c in ("id", "size", "blocks"))).dropDuplicates(["__id"])
    joined = docs.join(blocks, F.col(id_col).eqNullSafe(F.col("__id"))).select("*", F.explode("__blocks").alias("__block"))
    cut = F.array_join(F.slice(words(F.col(text_col)), 1, F.col("__block.words").cast("int")), " ")
    text = F.when(F.col("__block.words") < F.col("__size"), cut).otherwise(F.col(text_col))
    placed = joined.repartition(F.col("__block.shard")).sortWithinPartitions("__block.shard", "__block.place")
    return placed.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns))
