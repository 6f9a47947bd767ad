"""Bind a table to declared names and types.

Columns are bound by name, never by position; declared columns absent from the input are
an error when required, otherwise left out (or filled with NULL on request); undeclared
input columns are dropped. Conversions never fail a job: a value that cannot be represented
becomes NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATS = (T.FloatType, T.DoubleType)


def _parse_type(type_name: str | T.DataType) -> T.DataType:
    if isinstance(type_name, T.DataType):
        return type_name
    return T._parse_datatype_string(type_name)


def convert(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert one column: floats to integers truncate toward zero, NaN, infinity and
    out-of-range values become NULL, numeric text is read as a number first, and NaN in a
    float target becomes NULL."""
    if isinstance(target, _INTEGRAL):
        if isinstance(source, T.StringType):
            col = col.try_cast("double")
        return col.try_cast(target)
    if isinstance(target, _FLOATS):
        value = col.try_cast(target)
        return F.when(~F.isnan(value), value)
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        return col.try_cast("date")
    if isinstance(target, T.StringType):
        return col if isinstance(source, T.StringType) else col.cast("string")
    return col.try_cast(target)


def conform_schema(
    df: DataFrame,
    declared: Mapping[str, str | T.DataType],
    required: Iterable[str] = (),
    fill_absent: bool = False,
) -> DataFrame:
    """Give ``df`` the declared types by column name, keeping the input's column order.

    ``required`` names must be present. With ``fill_absent`` the remaining declared columns
    that are missing are appended as typed NULLs."""
    present = set(df.columns)
    missing_required = [c for c in required if c not in present]
    if missing_required:
        raise ValueError(f"required columns absent: {missing_required}")
    out = []
    for field in df.schema.fields:
        if field.name in declared:
            target = _parse_type(declared[field.name])
            out.append(convert(df[field.name], field.dataType, target).alias(field.name))
    if fill_absent:
        for name, type_name in declared.items():
            if name not in present:
                out.append(F.lit(None).cast(_parse_type(type_name)).alias(name))
    return df.select(*out)
