"""Deal rows out to tasks by their values, so that one task's share stays small in tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from portolan.operators.lookup import estimated_bytes

# Stored bytes whose rows one task takes. Packed columns grow about twentyfold when rows are compared in memory.
TASK_BYTES = 16 * 1024 * 1024
# An estimate above this one stands for a size that isn't known.
_UNKNOWN = 1 << 60


def deal_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with rows that are equal in ``columns`` in one task.

    The session's number of shuffle partitions holds for small tables. A larger one gets a partition
    for every :data:`TASK_BYTES`, so that a task needs no more memory as the table grows."""
    size = estimated_bytes(df)
    tasks = size // TASK_BYTES if size < _UNKNOWN else 0
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, *columns)
    return df.repartition(*columns)
