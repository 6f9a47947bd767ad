"""Delimited text sources.

Only empty fields are missing: the text ``NA`` is a value (an airport continent code, for
one). Multi-line records need ``multi_line=True``, which reads each file in one task; keep
inputs split over many files at scale.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: T.StructType | str | None = None,
    na_values: tuple[str, ...] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text with a header line of column names.

    Types are inferred unless ``schema`` is given. Quoted fields may hold the separator and
    doubled quotes. White space is kept as written. ``na_values`` lists extra text that
    should read as missing; by default there is none."""
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if na_values:
        text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        df = df.select(
            *[
                F.when(~F.col(c).isin(*na_values), F.col(c)).alias(c) if c in text_cols else F.col(c)
                for c in df.columns
            ]
        )
    return df


def snake_case(name: str) -> str:
    """``Foreign-born`` -> ``foreign_born``; ``Median Age`` -> ``median_age``."""
    return re.sub(r"[ \-]", "_", name.strip().lower())


def scan_csv_delimited(spark: SparkSession, path: str, sep: str = ";", schema=None) -> DataFrame:
    """Read separator-delimited text whose header names hold spaces and hyphens, giving the
    columns lower-case names with spaces and hyphens turned into underscores."""
    df = scan_csv(spark, path, sep=sep, schema=schema)
    return df.select(*[F.col(f"`{c}`").alias(snake_case(c)) for c in df.columns])


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write text a :func:`scan_csv` reader takes back: header line, quoted fields where
    needed with doubled inner quotes, NULL as an empty field, white space kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
