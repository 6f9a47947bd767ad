"""Joins used to build and query a star schema.

Dimension lookups keep every fact row (left joins). A lookup side is broadcast only after
its row count has been checked against a limit; beyond it the join stays a shuffle join,
where adaptive execution can still split a skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, sent whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Largest lookup, in estimated bytes, sent whole to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimized plan. Without row-multiplying joins
    it bounds the real size from above: filters, projections and aggregates never grow
    their input."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    dim: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    row_count: int | None = None,
) -> DataFrame:
    """Mark ``dim`` for broadcast when its size is proven small: by the plan's size
    estimate, or else by ``row_count`` (a count the caller obtained, exact or a close
    estimate). Otherwise the join is left to a shuffle, with adaptive skew handling."""
    if estimated_bytes(dim) <= max_bytes:
        return F.broadcast(dim)
    if row_count is not None and row_count <= max_rows:
        return F.broadcast(dim)
    return dim


def join_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], null_safe: bool) -> Column:
    conds = [
        left[lc].eqNullSafe(right[rc]) if null_safe else left[lc] == right[rc]
        for lc, rc in pairs
    ]
    return reduce(lambda a, b: a & b, conds)


def join_full_outer(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Full outer equi-join on one key expression from each side."""
    return left.join(right, left_key == right_key, "full")


def join_lookup(
    fact: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    take: Sequence[str | tuple[str, str]],
    null_safe: bool = False,
) -> DataFrame:
    """Attach ``take`` columns of ``dim`` to every row of ``fact`` where ``pairs`` match.

    ``take`` items are dimension column names or ``(dimension column, output name)``.
    With ``null_safe`` a NULL key matches a NULL key. A fact row matching several dimension
    rows is repeated; one matching none gets NULLs."""
    renamed = dim.select(
        *[F.col(rc).alias(f"__lk_{i}") for i, (_, rc) in enumerate(pairs)],
        *[F.col(t).alias(t) if isinstance(t, str) else F.col(t[0]).alias(t[1]) for t in take],
    )
    right_pairs = [(lc, f"__lk_{i}") for i, (lc, _) in enumerate(pairs)]
    cond = join_condition(fact, renamed, right_pairs, null_safe)
    out_names = [t if isinstance(t, str) else t[1] for t in take]
    joined = fact.join(renamed, cond, "left")
    return joined.select(*[fact[c] for c in fact.columns], *[renamed[c] for c in out_names])
