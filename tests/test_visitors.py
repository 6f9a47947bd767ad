"""Visitors present per day, against counting every record on every day."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest

from portolan import jobs
from portolan.plans.analysis import visitors_present_by_day


def plain_counts(records, states):
    """(day, state) to arrivals, departures, present and undeparted, from (arrdate, depdate, i94addr) rows."""
    stays = [(a, d if d is not None and d >= a else None, s if s is None or s in states else "99") for a, d, s in records]
    found, days = {}, range(min(a for a, _, _ in stays), max(a for a, _, _ in stays) + 1)
    for (a, d, s), n in Counter(stays).items():
        for day in days:
            row = found.setdefault((date(1960, 1, 1) + timedelta(day), s), [0, 0, 0, 0])
            row[0] += n * (a == day)
            row[1] += n * (d == day)
            row[2] += n * (d is not None and a <= day < d)
            row[3] += n * (d is None and a <= day)
    return found


@pytest.mark.parametrize("tables", ("sf0.001", "odd"))
def test_equals_counting_every_day(spark, data_dir, tables):
    source_dir = f"{data_dir}/{tables}"
    found = jobs.visitors_present_by_day(spark, source_dir)
    assert [kind for _, kind in found.dtypes] == ["date", "string", *["bigint"] * 4]
    states = {r.code for r in jobs.load_code_lists(spark, source_dir).where("list_name = 'i94addrl'").collect()}
    records = jobs.latest_record_per_cicid(spark, source_dir).select("arrdate", "depdate", "i94addr").collect()
    rows = found.collect()
    assert {(r.day, r.state_code): list(r)[2:] for r in rows} == plain_counts(records, states) and len(rows) == len({r[:2] for r in rows})


def test_no_records(spark):
    records = spark.createDataFrame([], "arrdate int, depdate int, i94addr string")
    lists = spark.createDataFrame([], "list_name string, code string, label string")
    assert visitors_present_by_day(records, lists).count() == 0
