"""Objects that each Python worker unpacks once and keeps from task to task."""

from __future__ import annotations

from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def send(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast ``value`` with the code of its class, so executors need not have this package."""
    return spark.sparkContext.broadcast([cloudpickle.dumps(value)])


def received(sent: Broadcast) -> Any:
    """In a task: the value that was sent, the same object in every task of one worker."""
    holder = sent.value
    if isinstance(holder[0], bytes):
        holder[0] = cloudpickle.loads(holder[0])
    return holder[0]
