"""Row filters shared by the dimension plans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any NULL (or NaN) value."""
    return df.na.drop("any")
