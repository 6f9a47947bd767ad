"""Text tests used by profiling."""

from __future__ import annotations

from pyspark.sql import Column

# A digit comes first or right after the point, and there is one point at most: 12, 12. and .5 pass.
_DECIMAL = r"(?=\.?[0-9])[0-9]*\.?[0-9]*"
UNSIGNED_DECIMAL = rf"^{_DECIMAL}\z"
SIGNED_DECIMAL = rf"^[+-]?{_DECIMAL}([eE][+-]?[0-9]+)?\z"


def is_unsigned_decimal(col: Column, signed: bool = False) -> Column:
    """True when the value, as text, is an unsigned decimal (or, with ``signed``, a signed
    number with an optional exponent). NULL stays NULL."""
    return col.cast("string").rlike(SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL)
