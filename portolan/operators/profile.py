"""Profiling operators. Each returns a DataFrame and accepts any flat table.

The number of Spark jobs does not grow with the number of columns: per-column statistics
are conditional aggregates in one pass, and per-value statistics share one unpivoted
``(column_name, value)`` table whose map-side partial aggregation collapses repeats before
the shuffle, so a value that fills a third of a column costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.missing import is_float_field, is_missing, is_present
from portolan.functions.text import is_unsigned_decimal

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def type_name(dtype: T.DataType) -> str:
    """Spark's short type name: bigint, int, double, string, date."""
    return dtype.simpleString()


def _literal_rows(rows: list[tuple], schema: str) -> Column:
    """An array of struct literals, for ``inline``."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows])


def profile_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: table_name, position (1-based), column_name,
    data_type, table_rows and table_columns. Names and types come from the schema; the row
    count is one aggregate per table."""
    parts = []
    for name, df in tables.items():
        columns = [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
        counted = df.agg(F.count(F.lit(1)).alias("table_rows"))
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"),
                F.inline(_literal_rows(columns, "position int, column_name string, data_type string")),
                F.col("table_rows").cast("bigint").alias("table_rows"),
                F.lit(len(columns)).alias("table_columns"),
            ).select("table_name", F.col("position").cast("int"), "column_name", "data_type", "table_rows", "table_columns")
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _unsigned_zero(df: DataFrame, name: str) -> Column:
    """The column with -0.0 written as 0.0, so equal numbers print alike."""
    col = df[name]
    if is_float_field(df.schema[name]):
        return F.when(col == 0, F.lit(0.0).cast(df.schema[name].dataType)).otherwise(col)
    return col


def _as_text(df: DataFrame, name: str) -> Column:
    """Present values as text (NULL when missing), for shared value counting."""
    return F.when(is_present(df, name), _unsigned_zero(df, name).cast("string"))


def value_digests(df: DataFrame) -> DataFrame:
    """``(column_name, first, second)`` for every cell: 128 bits that stand for its value, or for none.

    Counting distinct ones moves 16 bytes a value, however wide the text is. Two hashes with
    different seeds keep unlike values apart: among a billion, the chance that any two meet is below 10^-20."""
    cells = [F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in df.columns]
    digests = F.xxhash64("value").alias("first"), F.xxhash64(F.lit(1), "value").alias("second")
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").select("column_name", *digests)


def profile_columns(df: DataFrame, table_name: str, signed: bool = False) -> DataFrame:
    """One row per column: table_name, column_name, data_type, rows, missing_count,
    missing_pct, distinct_count (distinct present values, plus one when any is missing) and
    non_numeric (a text column holding a present value that is not an unsigned decimal)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(is_missing(df, f.name)).alias(f"__m{i}"))
        if isinstance(f.dataType, _NUMERIC):
            aggs.append(F.lit(False).alias(f"__x{i}"))
        else:
            present = is_present(df, f.name)
            aggs.append(F.coalesce(F.bool_or(present & ~is_unsigned_decimal(df[f.name], signed)), F.lit(False)).alias(f"__x{i}"))
    stats = df.agg(*aggs)
    per_column = stats.select(
        F.col("__rows").alias("rows"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(type_name(f.dataType)).alias("data_type"),
                        F.col(f"__m{i}").alias("missing_count"),
                        F.col(f"__x{i}").alias("non_numeric"),
                    )
                    for i, f in enumerate(df.schema.fields)
                ]
            )
        ),
    )
    distinct = value_digests(df).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return (
        per_column.join(distinct, "column_name", "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "data_type",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("missing_count").cast("bigint").alias("missing_count"),
            F.try_divide(F.col("missing_count") * F.lit(100.0), F.col("rows")).alias("missing_pct"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
            "non_numeric",
        )
    )


def profile_tables(tables: Mapping[str, DataFrame], signed: bool = False) -> DataFrame:
    """:func:`profile_columns` over several tables, stacked."""
    return _union([profile_columns(df, name, signed) for name, df in tables.items()])


def approx_distinct(df: DataFrame, table_name: str | None = None, rsd: float = 0.015) -> DataFrame:
    """One row per column: approx_distinct, a HyperLogLog++ estimate of the distinct present
    values plus one when any value is missing.

    Cells are unpivoted to ``(column_name, value)`` and each column gets one estimator, so
    the aggregation buffers stay narrow; map-side partial aggregation means only one small
    sketch per column and partition is shuffled. At the default ``rsd`` the estimates stay
    well inside 5% of the exact counts."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in df.columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    out = stacked.groupBy("column_name").agg(
        (F.approx_count_distinct("value", rsd) + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("approx_distinct")
    )
    return out if table_name is None else out.select(F.lit(table_name).alias("table_name"), "*")


def plain_decimal(col: Column) -> Column:
    """A double as the shortest decimal that reads back as the same number, written without
    an exponent and with at least one digit after the point (2016.0, 57125063282.0)."""
    text = col.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, sci, 1)
    digits = F.concat(F.regexp_extract(text, sci, 2), F.regexp_extract(text, sci, 3))
    exp = F.regexp_extract(text, sci, 4).try_cast("int")
    # Position of the decimal point within ``digits`` after shifting by the exponent.
    point = exp + F.lit(1)
    ndig = F.length(digits)
    padded = F.when(point >= ndig, F.concat(digits, F.repeat(F.lit("0"), point - ndig))).otherwise(digits)
    int_part = F.when(point <= 0, F.lit("0")).otherwise(F.substring(padded, F.lit(1), point))
    frac = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(
        F.when(point >= ndig, F.lit("")).otherwise(F.substring(padded, point + 1, F.lit(1 << 20)))
    )
    frac = F.regexp_replace(frac, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    expanded = F.concat(sign, int_part, F.lit("."), frac)
    return F.when(text.rlike(sci), expanded).otherwise(text)


_CELLS = "column_name string, num double, lng decimal(38,0), txt string"


def smallest_by_partition(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest distinct present values that each partition holds of each column.

    A row has the column's name and the value as ``num`` (floats), ``lng`` (integers) or ``txt``."""
    values, places = [], []
    for f in df.schema.fields:
        is_float = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        place = "num" if is_float else "lng" if isinstance(f.dataType, _NUMERIC) else "txt"
        kind = {"num": "double", "lng": "decimal(38,0)", "txt": "string"}[place]
        values.append(F.when(is_present(df, f.name), _unsigned_zero(df, f.name).cast(kind)).alias(f.name))
        places.append((f.name, place))

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, pa.Array] = {}
        for batch in batches:
            for (name, _), column in zip(places, batch.columns):
                found = pc.unique(pa.concat_arrays([*([held[name]] if name in held else []), column.drop_null()]))
                held[name] = found.take(pc.sort_indices(found)[:n])
        for name, place in places:
            if len(held.get(name, ())):
                rows = pa.table({"column_name": [name] * len(held[name]), place: held[name]})
                missing = {"num": pa.float64(), "lng": pa.decimal128(38, 0), "txt": pa.string()}
                columns = [rows[c] if c in rows.column_names else pa.nulls(len(rows), missing[c]) for c in ("column_name", *missing)]
                yield from pa.table(columns, names=["column_name", *missing]).to_batches()

    return df.select(*values).mapInArrow(smallest, _CELLS)


def profile_samples(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` smallest distinct present values of every column, ordered by the
    column's own type (numbers numerically, text by code point): column_name, rank, value.

    Each partition passes on its own ``n`` smallest alone. Values are formatted as text at the
    end: integers as plain digits, floats as the shortest plain decimal, text unchanged."""
    order = Window.partitionBy("column_name").orderBy(*(F.col(c).asc_nulls_last() for c in ("num", "lng", "txt")))
    top = smallest_by_partition(df, n).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    text = F.coalesce(plain_decimal(F.col("num")), F.col("lng").cast("string"), F.col("txt"))
    return top.select("column_name", F.col("rank").cast("int"), text.alias("value"))


def nullity_by_band(df: DataFrame, band: Column, band_name: str) -> DataFrame:
    """Where values are missing: per band and column, rows, present and present_share.
    One grouped aggregate with a partial map-side stage, then an unpivot of its small result."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_present(df, c)).alias(f"__p{i}") for i, c in enumerate(df.columns)]
    grouped = df.groupBy(band.alias(band_name)).agg(*aggs)
    return grouped.select(
        F.col(band_name),
        F.col("__rows").cast("bigint").alias("rows"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"__p{i}").cast("bigint").alias("present"))
                    for i, c in enumerate(df.columns)
                ]
            )
        ),
    ).select(
        band_name,
        "column_name",
        "rows",
        "present",
        (F.col("present") / F.col("rows")).alias("present_share"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """A one-row table with the row count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


__all__ = [
    "approx_distinct",
    "is_float_field",
    "nullity_by_band",
    "plain_decimal",
    "profile_columns",
    "profile_samples",
    "profile_schema",
    "profile_tables",
    "row_count",
    "value_digests",
]
