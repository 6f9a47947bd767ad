"""Column expressions over texts: words, and values that are computed once for a lambda."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, which alone separates words here.
WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text: runs of other characters than ASCII white space; none for NULL."""
    trimmed = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]
