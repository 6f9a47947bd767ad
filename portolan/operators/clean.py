"""Cleaning operators: sparse columns, empty rows, exact repeats and date ranges.

Missing means NULL, or NaN in a floating-point column. The sparse-column decision needs the
share of missing values over the whole table, so it runs one aggregate (a full scan with
no shuffle) and brings back a single row of counts; everything else stays lazy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.missing import is_missing, is_present
from portolan.operators.dealing import deal_by

ROWS = "__rows"


def missing_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column missing counts, from one aggregate over the table."""
    aggs = [F.count(F.lit(1)).alias(ROWS)]
    aggs += [F.count_if(is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs).first()
    return row[ROWS], {c: row[f"__m{i}"] for i, c in enumerate(df.columns)}


def sparse_columns(df: DataFrame, threshold_pct: float = 90) -> list[str]:
    """Columns with m missing values where m > 0 and 100*m >= threshold_pct*rows.

    A table with no rows has no sparse column."""
    rows, counts = missing_counts(df)
    return [c for c, m in counts.items() if m > 0 and 100 * m >= threshold_pct * rows]


def sparse_columns_of(tables: dict[str, DataFrame], threshold_pct: float = 90) -> dict[str, list[str]]:
    """:func:`sparse_columns` for several tables from a single Spark job: each table's
    one-row aggregate is unpivoted and the results are stacked before the one collect."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias(ROWS)]
        aggs += [F.count_if(is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(df.columns)]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing")) for i, c in enumerate(df.columns)])
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col(ROWS).alias("rows"), F.inline(cells)))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    out: dict[str, list[str]] = {name: [] for name in tables}
    for row in stacked.collect():
        if row.missing > 0 and 100 * row.missing >= threshold_pct * row.rows:
            out[row.table_name].append(row.column_name)
    return out


def drop_sparse_columns(df: DataFrame, threshold_pct: float = 90, sparse: list[str] | None = None) -> DataFrame:
    """Drop every column that is at least ``threshold_pct`` percent missing. ``sparse``
    passes a decision already made over this table, skipping the counting pass."""
    if sparse is None:
        sparse = sparse_columns(df, threshold_pct)
    return df.drop(*sparse) if sparse else df


def any_present(df: DataFrame) -> Column:
    return reduce(lambda a, b: a | b, [is_present(df, c) for c in df.columns])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows missing in every column."""
    return df.where(any_present(df)) if df.columns else df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows: NULL equals NULL, NaN equals NaN, text compares exactly.

    Rows are dealt by all their columns first. Most rows of a source occur once, so collecting
    them before the shuffle would hold a whole input split in memory and save nothing."""
    return deal_by(df, df.columns).distinct() if df.columns else df.distinct()


def clean_table(df: DataFrame, threshold_pct: float = 90, sparse: list[str] | None = None) -> DataFrame:
    """Sparse columns dropped, then all-missing rows, then exact repeats."""
    return distinct_rows(drop_empty_rows(drop_sparse_columns(df, threshold_pct, sparse)))


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """How many exact repeats :func:`distinct_rows` removes: one row with table_name, rows,
    distinct_rows and duplicates_removed. One grouped aggregate, so repeats collapse in the
    map-side partial aggregation before anything is shuffled."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return per_row.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicates_removed"),
    )


def filter_date_range(df: DataFrame, column: str, lower: str, upper: str) -> DataFrame:
    """Keep rows whose date text lies in [lower, upper], both bounds included, compared as
    text. A bare column comparison, so the range reaches the Parquet scan as a pushed filter."""
    return df.where(F.col(column).between(lower, upper))
