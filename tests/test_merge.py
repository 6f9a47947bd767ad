"""Merging extract months into a stored table by record id, with stops half-way."""

from __future__ import annotations

import pytest
from portolan.plans import refresh
from portolan.sources.tables import Sources


def test_a_merge_scans_the_arrivals_once(spark, data_dir, tmp_path, monkeypatch):
    sources, root = Sources(spark, f"{data_dir}/sf0.001"), str(tmp_path)
    first, second = refresh.extract_months(sources.arrivals)[:2]
    refresh.merge_month(sources, root, "arrivals", *first)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    month = refresh.extract_rows(sources.arrivals, *second)
    monkeypatch.setattr(refresh, "extract_rows", lambda *_: month.mapInArrow(counted, month.schema))
    refresh.merge_month(sources, root, "arrivals", *second)
    assert read.value == month.count()
