"""Raw source tables, one Parquet file or folder per table under a source directory."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from portolan.session import table_path

# The raw inputs of the arrivals star.
RAW_TABLES = ("arrivals", "temperatures", "demographics", "airports", "countries", "label_lines")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, f"{name}.parquet"))


@dataclass
class Sources:
    """The raw tables of one source directory, read lazily and once per name."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """The same sources with some tables given as they are, say filtered or of a later release."""
        return Sources(self.spark, self.source_dir, {**self._cache, **tables})
