"""Stable surrogate ids for dimension members.

An id is a pure function of the member's natural key, so it does not depend on run,
partitioning or load order, and a monthly refresh gives an existing member the same id.
Each key part is encoded as ``<length>:<text>`` (NULL as ``-``) and the parts are joined
with commas; the encoding is unambiguous, so different members encode differently. The id
is the first 15 hex digits of the MD5 of that text: a non-negative 60-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_key(*cols: Column) -> Column:
    """Unambiguous text encoding of a tuple of values; NULL parts are kept distinct."""
    parts = []
    for col in cols:
        text = col.cast("string")
        parts.append(F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat_ws(",", *parts)


def member_id(*cols: Column) -> Column:
    """60-bit id determined by the natural key alone (see module notes)."""
    digest = F.md5(encode_key(*cols))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
