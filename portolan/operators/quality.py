"""Data-quality checks. Every check returns rows ``(table_name, check_name, observed,
passed)``, failing ones included, so a run can store, show or assert on them.

Checks over one table are fused into as few passes as possible: all foreign keys of a fact
are tested in one scan against broadcast key sets of checked size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators.lookup import DEFAULT_BROADCAST_ROWS, broadcast_if_small

RESULT_COLUMNS = ("table_name", "check_name", "observed", "passed")


def _result(df: DataFrame, table: str, check: str, observed, passed) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        observed.cast("bigint").alias("observed"),
        passed.alias("passed"),
    )


def check_non_empty(df: DataFrame, table: str) -> DataFrame:
    """Passes when the table has rows; observed is the row count."""
    counted = df.agg(F.count(F.lit(1)).alias("n"))
    return _result(counted, table, "non_empty", F.col("n"), F.col("n") > 0)


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Passes when ``key`` is never NULL and never repeated: observed = rows minus distinct
    non-NULL key values."""
    per_key = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    totals = per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
        F.count("__k").alias("keys"),
    )
    observed = F.col("rows") - F.col("keys")
    return _result(totals, table, "primary_key", observed, observed == 0)


@dataclass(frozen=True)
class ForeignKey:
    """A fact column that must find its value in a parent table's key column."""

    column: str
    parent: str
    parent_key: str


def check_foreign_keys(
    fact: DataFrame,
    table: str,
    keys: Sequence[ForeignKey],
    parents: Mapping[str, DataFrame],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """For each foreign key: ``orphan:<column>`` counts rows whose non-NULL value is absent
    from the parent (passes at 0); ``unresolved:<column>`` counts NULLs (always passes).

    One scan of the fact: each parent's distinct keys are joined on as a flag."""
    probe = fact.select(*[F.col(k.column) for k in keys])
    for i, k in enumerate(keys):
        parent_keys = parents[k.parent].select(F.col(k.parent_key).alias(f"__pk{i}")).distinct()
        parent_keys = broadcast_if_small(parent_keys, max_broadcast_rows)
        parent_keys = parent_keys.withColumn(f"__hit{i}", F.lit(True))
        probe = probe.join(parent_keys, probe[k.column] == parent_keys[f"__pk{i}"], "left").drop(f"__pk{i}")
    aggs = []
    for i, k in enumerate(keys):
        aggs.append(F.count_if(F.col(k.column).isNotNull() & F.col(f"__hit{i}").isNull()).alias(f"__o{i}"))
        aggs.append(F.count_if(F.col(k.column).isNull()).alias(f"__u{i}"))
    stats = probe.agg(*aggs)
    rows = []
    for i, k in enumerate(keys):
        rows.append(F.struct(F.lit(f"orphan:{k.column}").alias("check_name"), F.col(f"__o{i}").alias("observed"), (F.col(f"__o{i}") == 0).alias("passed")))
        rows.append(F.struct(F.lit(f"unresolved:{k.column}").alias("check_name"), F.col(f"__u{i}").alias("observed"), F.lit(True).alias("passed")))
    return stats.select(F.inline(F.array(*rows))).select(
        F.lit(table).alias("table_name"), "check_name", F.col("observed").cast("bigint"), "passed"
    )


def check_source_count(fact: DataFrame, staged: DataFrame, table: str, key: str) -> DataFrame:
    """Fact rows minus staged rows that have ``key``; passes at 0."""
    sides = fact.select(F.lit(1).alias("f"), F.lit(0).alias("s")).unionByName(
        staged.select(F.lit(0).alias("f"), F.col(key).isNotNull().cast("int").alias("s"))
    )
    both = sides.agg(F.coalesce(F.sum("f"), F.lit(0)).alias("f"), F.coalesce(F.sum("s"), F.lit(0)).alias("s"))
    observed = F.col("f") - F.col("s")
    return _result(both, table, "source_count", observed, observed == 0)


def check_columns(
    stored: Mapping[str, DataFrame],
    declared: Mapping[str, Sequence[tuple[str, str]]],
) -> DataFrame:
    """One row per table and declared column: expected_type, found_type (NULL when absent)
    and passed; a stored column that is not declared gives NULL expected_type and fails.

    Schemas are metadata, so this reads no rows."""
    rows = []
    for table, columns in declared.items():
        found = {f.name: f.dataType.simpleString() for f in stored[table].schema.fields}
        expected = dict(columns)
        for name, dtype in columns:
            got = found.get(name)
            rows.append((table, name, dtype, got, got == dtype))
        for name, got in found.items():
            if name not in expected:
                rows.append((table, name, None, got, False))
    spark = next(iter(stored.values())).sparkSession
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("expected_type", T.StringType()),
            T.StructField("found_type", T.StringType()),
            T.StructField("passed", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def union_checks(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def assert_passed(results: DataFrame) -> None:
    """Raise when any check failed, naming the failures."""
    failed = results.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.check_name}={r.observed}" for r in failed)
        raise AssertionError(f"quality checks failed: {names}")
