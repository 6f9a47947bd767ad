"""Profiles move little: a few values a partition, or digests in place of text."""

from __future__ import annotations

from pyspark.sql import functions as F

from portolan.operators import profile
from portolan.sources.tables import Sources


def test_a_partition_passes_on_ten_values_a_column(spark, data_dir):
    arrivals = Sources(spark, f"{data_dir}/sf0.001").arrivals.repartition(5)
    passed = profile.smallest_by_partition(arrivals, 10).groupBy("column_name", F.spark_partition_id()).count()
    assert passed.agg(F.max("count")).first()[0] == 10


def test_no_text_is_shuffled_to_count_distinct_values(spark):
    df = spark.createDataFrame([("x" * 9, 1.0), ("y", -0.0), ("y", 0.0), (None, float("nan"))], "wide string, n double")
    assert dict(profile.value_digests(df).dtypes) == {"column_name": "string", "first": "bigint", "second": "bigint"}
    assert {r.column_name: r.distinct_count for r in profile.profile_columns(df, "t").collect()} == {"wide": 3, "n": 3}
