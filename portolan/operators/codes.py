"""Decode coded columns with code lists and class codes by their labels.

Code lists come from :func:`portolan.sources.code_lists.load_code_lists` and are small
(one row per entry of a format file), so each lookup is a broadcast join once its size is
checked: the coded table is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators.lookup import DEFAULT_BROADCAST_ROWS, broadcast_if_small

# Label prefixes (compared case-insensitively) that mark a listed code as unusable.
INVALID_PREFIXES = ("invalid",)
UNASSIGNED_PREFIXES = ("no country code", "no port code")
COLLAPSED_PREFIXES = ("collapsed",)


def label_class(label: Column) -> Column:
    """valid, invalid, unassigned or collapsed, from the start of a code's label."""
    low = F.lower(label)

    def starts(prefixes):
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | low.startswith(p)
        return cond

    return (
        F.when(starts(INVALID_PREFIXES), "invalid")
        .when(starts(UNASSIGNED_PREFIXES), "unassigned")
        .when(starts(COLLAPSED_PREFIXES), "collapsed")
        .otherwise("valid")
    )


@dataclass(frozen=True)
class CodedColumn:
    """A coded column, the list that decodes it and an optional catch-all code for
    non-NULL codes the list lacks."""

    column: str
    list_name: str
    output: str
    catch_all: str | None = None


def code_text(df: DataFrame, column: str) -> Column:
    """Codes as list text: integers print plainly (582, not 582.0); text stays exact."""
    dtype = df.schema[column].dataType
    col = df[column]
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(col == F.floor(col), col.try_cast("bigint").cast("string")).otherwise(col.cast("string"))
    return col.cast("string")


def checked_lists(code_lists: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Code lists marked for broadcast when their plan's size estimate proves them small
    (they come from one format file); otherwise lookups shuffle."""
    return broadcast_if_small(code_lists, max_rows)


def decode_codes(df: DataFrame, code_lists: DataFrame, columns: Sequence[CodedColumn]) -> DataFrame:
    """Add one label column per :class:`CodedColumn`. A NULL code, or an unlisted code with
    no catch-all, gives NULL."""
    lists = checked_lists(code_lists)
    out = df
    for i, spec in enumerate(columns):
        entries = lists.where(F.col("list_name") == spec.list_name).select(
            F.col("code").alias(f"__code{i}"), F.col("label").alias(f"__label{i}")
        )
        out = out.withColumn(f"__key{i}", code_text(out, spec.column))
        out = out.join(entries, out[f"__key{i}"] == entries[f"__code{i}"], "left")
        label = F.col(f"__label{i}")
        if spec.catch_all is not None:
            fallback = entries.select(
                F.col(f"__code{i}").alias(f"__fbcode{i}"), F.col(f"__label{i}").alias(f"__fallback{i}")
            )
            out = out.withColumn(f"__fbkey{i}", F.when(F.col(f"__key{i}").isNotNull(), F.lit(spec.catch_all)))
            out = out.join(fallback, out[f"__fbkey{i}"] == fallback[f"__fbcode{i}"], "left")
            label = F.coalesce(label, F.col(f"__fallback{i}"))
            out = out.withColumn(spec.output, label).drop(f"__fbkey{i}", f"__fbcode{i}", f"__fallback{i}")
        else:
            out = out.withColumn(spec.output, label)
        out = out.drop(f"__key{i}", f"__code{i}", f"__label{i}")
    return out


def classify_codes(df: DataFrame, code_lists: DataFrame, columns: Sequence[CodedColumn]) -> DataFrame:
    """Add one class column per :class:`CodedColumn`: the class of a listed code's label,
    ``unlisted`` for a non-NULL code the list lacks, ``missing`` for NULL."""
    lists = checked_lists(code_lists.withColumn("code_class", label_class(F.col("label"))))
    out = df
    for i, spec in enumerate(columns):
        entries = lists.where(F.col("list_name") == spec.list_name).select(
            F.col("code").alias(f"__code{i}"), F.col("code_class").alias(f"__class{i}")
        )
        out = out.withColumn(f"__key{i}", code_text(out, spec.column))
        out = out.join(entries, out[f"__key{i}"] == entries[f"__code{i}"], "left")
        out = out.withColumn(
            spec.output,
            F.when(F.col(f"__key{i}").isNull(), "missing").otherwise(F.coalesce(F.col(f"__class{i}"), F.lit("unlisted"))),
        ).drop(f"__key{i}", f"__code{i}", f"__class{i}")
    return out


def usable_codes(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Entries of one list whose label marks them usable (class valid)."""
    return code_lists.where(
        (F.col("list_name") == list_name) & (label_class(F.col("label")) == "valid")
    )
