"""What counts as a missing value: NULL, or NaN in a floating-point column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.FloatType, T.DoubleType)


def is_float_field(field: T.StructField) -> bool:
    return isinstance(field.dataType, FLOAT_TYPES)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is NULL, or NaN when the column is floating point.

    ``isnan`` is applied only to float columns: on other types it would force a cast.
    """
    col = df[name]
    if is_float_field(df.schema[name]):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_present(df: DataFrame, name: str) -> Column:
    """The negation of :func:`is_missing`; never NULL."""
    col = df[name]
    if is_float_field(df.schema[name]):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def nan_to_null(col: Column) -> Column:
    """Replace NaN by NULL in a floating-point column."""
    return F.when(~F.isnan(col), col)
