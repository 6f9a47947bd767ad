"""Column expressions shared by the operators: missing values, SAS dates, stable keys,
numeric-text tests, half-up rounding and a guarded Python UDF wrapper."""

from portolan.functions.dates import (
    date_parts,
    parse_mmddyyyy,
    parse_yyyymmdd,
    sas_date,
)
from portolan.functions.keys import member_id
from portolan.functions.missing import is_missing, is_present
from portolan.functions.text import is_unsigned_decimal
from portolan.functions.udf import udf_null_on_error

__all__ = [
    "date_parts",
    "is_missing",
    "is_present",
    "is_unsigned_decimal",
    "member_id",
    "parse_mmddyyyy",
    "parse_yyyymmdd",
    "sas_date",
    "udf_null_on_error",
]
