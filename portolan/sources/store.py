"""Stored tables: Parquet folders under one root, one folder per table name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from portolan.session import table_path


def sink_parquet(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as table ``name`` under ``root``, replacing any earlier table of that
    name, and return the table as read back from storage.

    ``df`` must not itself read the table it replaces; cut its lineage first (checkpoint
    or write elsewhere)."""
    path = table_path(root, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when a write of table ``name`` under ``root`` was committed; a folder that a
    stopped first write left behind does not count."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name), "_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)
