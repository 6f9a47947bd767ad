"""How often whole arrivals are moved between tasks."""

from __future__ import annotations

import re

import pytest

from portolan import jobs
from portolan.operators.clean import distinct_rows
from portolan.plans import refresh
from portolan.plans.analysis import visitors_present_by_day
from portolan.sources.tables import Sources


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_rows_are_dealt_before_repeats_are_collected(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a"), (1, None)], "n int, word string")
    assert sorted(distinct_rows(rows).collect(), key=str) == sorted({(1, "a"), (None, "a"), (1, None)}, key=str)
    steps = re.findall("Aggregate|Exchange", plan(distinct_rows(rows), capsys))
    assert steps.count("Exchange") == 1 and steps[-1] == "Exchange"


def test_latest_records_take_one_shuffle(spark, data_dir, capsys):
    found = plan(jobs.latest_record_per_cicid(spark, f"{data_dir}/sf0.001"), capsys)
    assert found.count("Exchange ") == 1


def test_latest_records_are_not_sorted_before_the_shuffle(spark, data_dir, capsys):
    found = plan(jobs.latest_record_per_cicid(spark, f"{data_dir}/sf0.001"), capsys)
    assert "Sort" in found and "Sort" not in found.split("Exchange ")[-1]


def test_a_merged_month_is_shuffled_once(spark, data_dir, tmp_path, capsys, monkeypatch):
    merged = []
    monkeypatch.setattr(refresh, "replace_parts", lambda df, *_: merged.append(df))
    refresh.merge_month(Sources(spark, f"{data_dir}/sf0.001"), str(tmp_path), "arrivals", 2016, 4)
    assert plan(merged[0], capsys).count("Exchange ") == 1


def test_corrections_take_one_shuffle(spark, data_dir, capsys):
    found = plan(jobs.record_corrections(spark, f"{data_dir}/sf0.001"), capsys)
    assert found.count("Exchange ") == 1


def test_records_are_counted_once_for_days_and_range(spark, capsys):
    records = spark.createDataFrame([(5, 7, "NY"), (6, None, "CA")], "arrdate int, depdate int, i94addr string")
    lists = spark.createDataFrame([("i94addrl", "NY", "New York")], "list_name string, code string, label string")
    assert "InMemoryTableScan" in plan(visitors_present_by_day(records, lists), capsys)
