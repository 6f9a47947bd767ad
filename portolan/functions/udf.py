"""A guarded Python UDF for callers' own conversions.

The pipeline itself uses native expressions only; this wrapper exists for conversions
that have no built-in equivalent. It is Arrow-batched and maps any exception to NULL,
so one bad value never fails a job.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import functions as F
from pyspark.sql import types as T


def udf_null_on_error(fn: Callable[..., Any], return_type: T.DataType | str):
    """Wrap ``fn`` as an Arrow-optimised UDF whose failures give NULL."""

    def guarded(*args):
        try:
            return fn(*args)
        except Exception:
            return None

    return F.udf(guarded, return_type, useArrow=True)
