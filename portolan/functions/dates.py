"""Date expressions: SAS day offsets and the fixed-width text dates of arrival records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS stores dates as days since this day.
SAS_EPOCH = "1960-01-01"
# Offsets from the SAS epoch to 0001-01-01 and to 9999-12-31: the span a DATE can hold.
MIN_SAS_DAY = -715509
MAX_SAS_DAY = 2936549


def sas_day_number(col: Column) -> Column:
    """Whole days (truncated toward zero) from a numeric or numeric-text offset; NULL when unusable."""
    days = col.try_cast("double").try_cast("int")
    return F.when(days.between(MIN_SAS_DAY, MAX_SAS_DAY), days)


def sas_date(col: Column) -> Column:
    """Date from days since 1960-01-01. NULL, NaN, infinity and offsets outside years
    1 to 9999 give NULL instead of an error."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), sas_day_number(col))


def date_parts(date: Column) -> dict[str, Column]:
    """Calendar attributes of a date: day of month, month, calendar year, ISO-8601 week
    (Monday start, week 1 holds the first Thursday) and weekday from Sunday = 1 to Saturday = 7.
    Calendar year and ISO week are deliberately independent, so 2016-01-01 is year 2016, week 53."""
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "year": F.year(date),
        "week": F.weekofyear(date),
        "weekday": F.dayofweek(date),
    }


def _eight_digit_date(col: Column, pattern: str) -> Column:
    text = col.cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, pattern))


def parse_yyyymmdd(col: Column) -> Column:
    """Date from text ``YYYYMMDD``; anything but eight digits naming a real day gives NULL."""
    return _eight_digit_date(col, "yyyyMMdd")


def parse_mmddyyyy(col: Column) -> Column:
    """Date from text ``MMDDYYYY``; anything but eight digits naming a real day gives NULL."""
    return _eight_digit_date(col, "MMddyyyy")
