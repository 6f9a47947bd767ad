"""How many tasks rows are dealt to."""

from __future__ import annotations

from portolan.operators import dealing
from portolan.operators.clean import distinct_rows


def test_a_larger_table_is_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    spark.range(20_000).selectExpr("id div 2 AS n").write.parquet(str(tmp_path / "numbers"))
    numbers = spark.read.parquet(str(tmp_path / "numbers"))
    usual = numbers.repartition("n").rdd.getNumPartitions()
    assert dealing.deal_by(numbers, ["n"]).rdd.getNumPartitions() == usual
    monkeypatch.setattr(dealing, "TASK_BYTES", 1000)
    dealt = distinct_rows(numbers)
    assert dealt.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert dealt.count() == 10_000


def test_a_table_of_unknown_size_is_dealt_as_usual(spark):
    rows = spark.createDataFrame(spark.sparkContext.parallelize([(1,), (1,), (2,)]), "n int")
    assert dealing.deal_by(rows, ["n"]).rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
