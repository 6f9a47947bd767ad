"""Carry state forward along an ordered table without moving the table into one task.

Rows are cut into buckets of consecutive order values. Inside a bucket a partitioned window
finds the last event before each row; a per-bucket summary (one row per bucket) supplies
the last event of all earlier buckets. The only unpartitioned step runs over that summary,
whose size is the row count divided by ``bucket_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def carried_before(
    df: DataFrame, order_col: str, last: Mapping[str, str] | None = None, total: Mapping[str, str] | None = None, bucket_rows: int = 100_000
) -> DataFrame:
    """Add what the rows before each one, by the unique integer ``order_col``, leave behind.

    ``last`` maps a new column to the one whose nearest earlier value it takes, skipping NULLs;
    ``total`` maps a new column to the one whose earlier values it adds up."""
    last, total = last or {}, total or {}
    bucketed = df.withColumn("__bucket", F.floor(F.col(order_col) / F.lit(bucket_rows)))

    def before(order: str, *keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def latest(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(column).alias("e"))))["e"]

    summary = bucketed.groupBy("__bucket").agg(
        *(latest(c).alias(f"__{out}") for out, c in last.items()), *(F.sum(c).alias(f"__{out}") for out, c in total.items())
    )
    over = before("__bucket")
    carried = summary.select(
        "__bucket",
        *(F.last(f"__{out}", ignorenulls=True).over(over).alias(f"__{out}") for out in last),
        *(F.sum(f"__{out}").over(over).alias(f"__{out}") for out in total),
    )
    within = before(order_col, "__bucket")
    local = bucketed.withColumns(
        {out: F.last(c, ignorenulls=True).over(within) for out, c in last.items()} | {out: F.sum(c).over(within) for out, c in total.items()}
    )
    joined = local.join(carried, "__bucket", "left").withColumns(
        {out: F.coalesce(out, f"__{out}") for out in last} | {out: F.coalesce(out, F.lit(0)) + F.coalesce(f"__{out}", F.lit(0)) for out in total}
    )
    return joined.drop("__bucket", *(f"__{out}" for out in (*last, *total)))


def last_event_before(df: DataFrame, order_col: str, event_col: str, out_col: str, bucket_rows: int = 100_000) -> DataFrame:
    """Add ``out_col``: the value of ``event_col`` on the nearest earlier row (by the unique
    integer ``order_col``) where it is not NULL; NULL when there is none."""
    return carried_before(df, order_col, last={out_col: event_col}, bucket_rows=bucket_rows)
