"""Each quality check fails on its own planted defect. Rows are made up for the tests."""

from __future__ import annotations

from portolan.operators.quality import (
    ForeignKey,
    check_columns,
    check_foreign_keys,
    check_non_empty,
    check_primary_key,
    check_source_count,
)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_non_empty(spark):
    empty = spark.createDataFrame([], "k int")
    assert _one(check_non_empty(empty, "t")).passed is False
    assert _one(check_non_empty(spark.createDataFrame([(1,)], "k int"), "t")).observed == 1


def test_primary_key_repeated_and_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k int")
    row = _one(check_primary_key(df, "t", "k"))
    assert (row.observed, row.passed) == (2, False)
    assert _one(check_primary_key(spark.createDataFrame([(1,), (2,)], "k int"), "t", "k")).passed is True


def test_foreign_keys_orphans_and_unresolved(spark):
    fact = spark.createDataFrame([(1, "a"), (2, None), (9, "a")], "k int, s string")
    parents = {"p": spark.createDataFrame([(1,), (2,)], "id int"), "q": spark.createDataFrame([("a",)], "code string")}
    keys = [ForeignKey("k", "p", "id"), ForeignKey("s", "q", "code")]
    got = {r.check_name: (r.observed, r.passed) for r in check_foreign_keys(fact, "f", keys, parents).collect()}
    assert got == {"orphan:k": (1, False), "unresolved:k": (0, True), "orphan:s": (0, True), "unresolved:s": (1, True)}


def test_source_count_catches_multiplied_fact(spark):
    staged = spark.createDataFrame([(1,), (2,), (None,)], "cicid long")
    fact = spark.createDataFrame([(1,), (2,), (2,)], "cicid long")
    row = _one(check_source_count(fact, staged, "f", "cicid"))
    assert (row.observed, row.passed) == (1, False)


def test_columns_missing_extra_and_wrong_type(spark):
    stored = {"t": spark.createDataFrame([(1, "x", 2.0)], "a long, b string, extra double")}
    declared = {"t": [("a", "bigint"), ("b", "int"), ("c", "string")]}
    got = {r.column_name: (r.expected_type, r.found_type, r.passed) for r in check_columns(stored, declared).collect()}
    assert got == {
        "a": ("bigint", "bigint", True),
        "b": ("int", "string", False),
        "c": ("string", None, False),
        "extra": (None, "double", False),
    }
