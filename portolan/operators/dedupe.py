"""Keep one whole row per key, chosen by a total order so the result does not depend on
row order or partitioning.

A ``row_number() == 1`` filter over a window partitioned by the key. Spark plans it with a
partial ``WindowGroupLimit`` ahead of the shuffle, so each partition sends at most one row
per key: a key holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__first_rank"


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the first by ``order``, each ascending with NULL last, except
    the columns named in ``descending``, which sort highest first (NULL still last). The
    chosen row is copied whole and keeps the input's column order."""
    sort = [F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_last() for c in order]
    ranked = df.withColumn(_RANK, F.row_number().over(Window.partitionBy(*keys).orderBy(*sort)))
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)
