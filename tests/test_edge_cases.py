"""Hand-made edge cases for the building blocks. All rows here are made up for the tests."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from portolan.functions.dates import date_parts, parse_mmddyyyy, parse_yyyymmdd, sas_date
from portolan.functions.keys import member_id
from portolan.functions.text import is_unsigned_decimal
from portolan.operators.clean import clean_table, drop_empty_rows, drop_sparse_columns, duplicate_count
from portolan.operators.codes import CodedColumn, classify_codes, decode_codes
from portolan.operators.conform import conform_schema
from portolan.operators.dedupe import first_per_key
from portolan.operators.ordered import last_event_before
from portolan.operators.profile import plain_decimal, profile_columns
from portolan.plans.bridge import bridge_country_temperature
from portolan.plans.dimensions import dim_state, dim_temperature
from portolan.sources.code_lists import load_code_lists


def test_sas_date_offsets(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (20545.0,), (20545.9,), (None,), (math.nan,), (math.inf,), (3e6,)], "d double")
    got = [r[0] for r in df.select(sas_date(F.col("d"))).collect()]
    day = datetime.date
    assert got == [day(1960, 1, 1), day(1959, 12, 31), day(2016, 4, 1), day(2016, 4, 1), None, None, None, None]


def test_calendar_parts_use_iso_week_and_sunday_first(spark):
    df = spark.createDataFrame([(datetime.date(2016, 4, 1),), (datetime.date(2016, 1, 1),)], "d date")
    parts = date_parts(F.col("d"))
    rows = df.select(*[parts[k].alias(k) for k in ("year", "week", "weekday")]).collect()
    assert [tuple(r) for r in rows] == [(2016, 13, 6), (2016, 53, 6)]


def test_text_dates_reject_anything_but_real_eight_digit_days(spark):
    df = spark.createDataFrame([("20160229", "02292016"), ("20161301", "13012016"), ("D/S", ""), (None, "0229201")], "a string, b string")
    rows = df.select(parse_yyyymmdd(F.col("a")), parse_mmddyyyy(F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [(datetime.date(2016, 2, 29), datetime.date(2016, 2, 29)), (None, None), (None, None), (None, None)]


def test_unsigned_decimal_text(spark):
    values = ["12", "12.", ".5", "-1", "1e3", ".", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(is_unsigned_decimal(F.col("v"))).collect()] == [True, True, True, False, False, False, False]


def test_sparse_columns_at_ninety_percent_and_empty_table(spark):
    rows = [(i, None if i < 8 else i, None if i < 9 else i, None) for i in range(10)]
    df = spark.createDataFrame(rows, "k int, a int, b int, c int").drop("k")
    assert drop_sparse_columns(df).columns == ["a"]
    empty = spark.createDataFrame([], "a int, b double")
    assert drop_sparse_columns(empty).columns == ["a", "b"]


def test_row_missing_everywhere_after_sparse_drop_is_removed(spark):
    rows = [(1, None)] + [(None, i) for i in range(9)] + [(None, None)] * 0
    df = spark.createDataFrame(rows, "only_here int, keep int")
    cleaned = drop_empty_rows(drop_sparse_columns(df))
    assert cleaned.columns == ["keep"] and cleaned.count() == 9


def test_nan_counts_as_missing_only_in_float_columns(spark):
    df = spark.createDataFrame([(math.nan, "NaN")] * 9 + [(1.0, "x")], "f double, s string")
    assert drop_sparse_columns(df).columns == ["s"]


def test_repeats_with_nulls_collapse(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x")], "a int, b string")
    assert clean_table(df).count() == 2
    row = duplicate_count(df, "t").first()
    assert (row.rows, row.distinct_rows, row.duplicates_removed) == (3, 2, 1)


def test_member_ids_distinguish_null_and_text_and_survive_repartition(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("a", "-")], "x string, y string")
    ids = df.select(member_id(F.col("x"), F.col("y")).alias("id"))
    first = sorted(r.id for r in ids.collect())
    again = sorted(r.id for r in df.repartition(3).select(member_id(F.col("x"), F.col("y")).alias("id")).collect())
    assert len(set(first)) == 4 and first == again and all(i >= 0 for i in first)


def test_conform_binds_by_name_and_never_fails(spark):
    df = spark.createDataFrame([("x", "20545.0", math.nan, 56582674633.0)], "name string, arrdate string, i94bir double, admnum double")
    shuffled = df.select("admnum", "i94bir", "name", "arrdate")
    out = conform_schema(shuffled, {"arrdate": "int", "i94bir": "int", "admnum": "bigint", "name": "string"})
    assert out.columns == ["admnum", "i94bir", "name", "arrdate"]
    assert tuple(out.first()) == (56582674633, None, "x", 20545)
    with pytest.raises(ValueError):
        conform_schema(df.drop("name"), {"name": "string"}, required=("name",))


def test_first_per_key_is_order_independent(spark):
    rows = [("k", "b", 2), ("k", None, 1), ("k", "a", 3), ("j", None, None)]
    df = spark.createDataFrame(rows, "key string, t string, v int")
    one = sorted(tuple(r) for r in first_per_key(df, ["key"], ["t", "v"]).collect())
    two = sorted(tuple(r) for r in first_per_key(df.repartition(4), ["key"], ["t", "v"]).collect())
    assert one == two == [("j", None, None), ("k", "a", 3)]
    latest = first_per_key(df.where("v is not null"), ["key"], ["v", "t"], descending=("v",)).first()
    assert tuple(latest) == ("k", "a", 3)


def test_last_event_carries_across_buckets(spark):
    events = {3: "x", 8: "y", 9: None, 15: "z"}
    rows = [(i, events.get(i)) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "n long, e string")
    got = {r.n: r.prev for r in last_event_before(df, "n", "e", "prev", bucket_rows=4).collect()}
    expected, last = {}, None
    for i in range(1, 21):
        expected[i] = last
        if events.get(i) is not None:
            last = events[i]
    assert got == expected


# Made-up code-list text with the format's irregularities.
CODE_TEXT = [
    "/* header comment with value fake and ; inside */",
    "  value $ports",
    "   '007'\t=\t'O''HARA, ZZ  '",
    "   'Q '  =  'a; b'",
    "   /* 'ZZZ' = 'commented out' */",
    "   'R1' = 'No PORT Code (R1)' ;",
    "value states",
    "\t'AA'='ALPHA'",
    "\t'99'='OTHER' ;",
    "/* visa",
    "   1 = Business",
    "*/",
    "value cntry",
    "   100 = 'INVALID: X'",
    "   101 =  'Collapsed into 100'",
    "   102 = 'REAL'",
    ";",
]


@pytest.mark.parametrize("bucket_rows", [100_000, 3])
def test_code_lists_parse_irregular_text(spark, bucket_rows):
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(CODE_TEXT)], "line_no long, line string")
    got = sorted(tuple(r) for r in load_code_lists(lines, bucket_rows).collect())
    assert got == [
        ("cntry", "100", "INVALID: X"), ("cntry", "101", "Collapsed into 100"), ("cntry", "102", "REAL"),
        ("ports", "007", "O'HARA, ZZ"), ("ports", "Q", "a; b"), ("ports", "R1", "No PORT Code (R1)"),
        ("states", "99", "OTHER"), ("states", "AA", "ALPHA"),
    ]


def test_decode_with_catch_all_and_classes(spark):
    lists = spark.createDataFrame(
        [("states", "AA", "ALPHA"), ("states", "99", "OTHER"), ("cntry", "100", "INVALID: X"), ("cntry", "102", "REAL")],
        "list_name string, code string, label string",
    )
    df = spark.createDataFrame([(1, "AA", 102.0), (2, "ZZ", 100.0), (3, None, None), (4, "aa", 555.0)], "id int, st string, c double")
    decoded = decode_codes(df, lists, [CodedColumn("st", "states", "state", catch_all="99"), CodedColumn("c", "cntry", "country")])
    got = sorted(tuple(r) for r in decoded.select("id", "state", "country").collect())
    assert got == [(1, "ALPHA", "REAL"), (2, "OTHER", "INVALID: X"), (3, None, None), (4, "OTHER", None)]
    classes = classify_codes(df, lists, [CodedColumn("st", "states", "sc"), CodedColumn("c", "cntry", "cc")])
    got = sorted(tuple(r) for r in classes.select("id", "sc", "cc").collect())
    assert got == [(1, "valid", "valid"), (2, "unlisted", "invalid"), (3, "missing", "missing"), (4, "unlisted", "unlisted")]


def test_profile_counts_missing_as_one_value_and_flags_text(spark):
    df = spark.createDataFrame([(1, "x"), (1, "1"), (2, None), (None, "x")], "n int, s string")
    rows = {r.column_name: r for r in profile_columns(df, "t").collect()}
    assert (rows["n"].distinct_count, rows["n"].missing_count, rows["n"].missing_pct) == (3, 1, 25.0)
    assert rows["n"].non_numeric is False and rows["s"].non_numeric is True
    assert rows["s"].distinct_count == 3


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([(2016.0,), (57125063282.0,), (0.00015,), (-1.5e-7,), (1e21,), (0.1,)], "x double")
    got = [r[0] for r in df.select(plain_decimal(F.col("x"))).collect()]
    assert got == ["2016.0", "57125063282.0", "0.00015", "-0.00000015", "1000000000000000000000.0", "0.1"]


def test_state_dimension_grains(spark):
    rows = [
        ("C1", "S", "SS", 30.0, 40, 60, 100, 5, 2.0, "r1", 1),
        ("C1", "S", "SS", 30.0, 40, 60, 100, 5, 2.0, "r2", 1),
        ("C2", "S", "SS", 60.0, 20, 30, 50, 5, 3.0, "r1", 1),
    ]
    schema = (
        "city string, state string, state_code string, median_age double, male_population long, female_population long, "
        "total_population long, foreign_born long, average_household_size double, race string, count long"
    )
    df = spark.createDataFrame(rows, schema)
    row = dim_state(df, "row").first()
    city = dim_state(df, "city").first()
    assert (row.total_population, row.median_age) == (250, 40.0)
    assert (city.total_population, city.median_age) == (150, 45.0)


def test_temperature_dimension_skips_and_drops_missing(spark):
    rows = [("A", 10.0, 1.0), ("A", 20.0, 1.0), ("A", None, 1.0), ("B", None, 1.0)]
    df = spark.createDataFrame(rows, "Country string, AverageTemperature double, AverageTemperatureUncertainty double")
    got = [(r.country, r.average_temperature) for r in dim_temperature(df).collect()]
    assert got == [("A", 15.0)]


def test_bridge_keeps_unmatched_sides(spark):
    countries = spark.createDataFrame([(1, "ALPHA"), (2, "BETA, REP.")], "country_code long, country string")
    temps = spark.createDataFrame([(10, "Alpha", 1.0, 0.1), (11, "Beta", 2.0, 0.2)], "temperature_id long, country string, average_temperature double, average_temperature_uncertainty double")
    got = sorted((tuple(r)[:3] for r in bridge_country_temperature(countries, temps).collect()), key=str)
    assert got == sorted([(1, "ALPHA", 10), (2, "BETA, REP.", None), (None, None, 11)], key=str)


def test_fact_resolution_edges(spark):
    from portolan.plans.dimensions import dim_migrant, dim_status, dim_time, dim_visa
    from portolan.plans.fact import Lookups, fact_immigration

    staged = spark.createDataFrame(
        [
            (1, 101, None, 1, "P1", 101, "AA", "A", "F", 1980, None, "G", None, None, 2, "B2", None, 20000),
            (2, None, None, 1, "P1", 101, "ZZ", "A", "F", 1980, "F", "G", None, None, 2, "B2", None, 20001),
            (None, 101, None, 1, "P1", 101, "AA", "A", "F", 1980, "F", "G", None, None, 2, "B2", None, 20002),
            (4, 102, None, 1, "P9", 101, "AA", "A", "F", 1980, "F", "G", None, None, 2, "B2", None, 20003),
        ],
        "cicid long, i94res int, depdate int, i94mode int, i94port string, i94cit int, i94addr string, airline string, "
        "fltno string, biryear int, gender string, entdepa string, entdepd string, matflag string, i94visa int, "
        "visatype string, visapost string, arrdate int",
    )
    bridge = spark.createDataFrame(
        [(101, "ALPHA", 7, 1.0, 0.1), (102, "BETA", 8, 2.0, 0.2), (102, "BETA", 9, 3.0, 0.3), (None, None, 10, 4.0, 0.4)],
        "country_code long, country string, temperature_id long, average_temperature double, average_temperature_uncertainty double",
    )
    lookups = Lookups(
        airport=spark.createDataFrame([("P1",)], "ident string"),
        bridge=bridge,
        migrant=dim_migrant(staged),
        status=dim_status(staged),
        visa=dim_visa(staged),
        state=spark.createDataFrame([("AA",)], "state_code string"),
        time=dim_time(staged),
    )
    rows = {r.cicid: r for r in fact_immigration(staged, lookups.checked()).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1].migrant_id is not None and rows[1].state_code == "AA" and rows[1].temperature_id == 7
    assert rows[2].state_code is None and rows[2].i94addr == "ZZ" and rows[2].country_code is None
    assert rows[4].ident is None
    fact = fact_immigration(staged, lookups.checked())
    assert fact.where("cicid = 4").count() == 2


def test_means_round_half_up_whatever_the_partitioning(spark):
    from portolan.plans.dimensions import dim_temperature

    readings = [("A", 28.42, 1.0), ("A", 28.43, None), ("B", -0.005, 2.0), ("B", -0.005, 2.01)] + [("C", 0.1, 0.1)] * 7
    df = spark.createDataFrame(readings, "Country string, AverageTemperature double, AverageTemperatureUncertainty double")
    for parts in (1, 3, 7):
        found = {r.country: (r.average_temperature, r.average_temperature_uncertainty) for r in dim_temperature(df.repartition(parts)).collect()}
        assert found == {"A": (28.43, 1.0), "B": (-0.01, 2.01), "C": (0.1, 0.1)}


def test_table_counts_as_stored_only_once_committed(spark, tmp_path):
    from portolan.sources.store import sink_parquet, table_exists

    # An uncommitted folder, made by hand to stand for a write that was stopped.
    (tmp_path / "t" / "_temporary" / "0").mkdir(parents=True)
    assert not table_exists(spark, str(tmp_path), "t")
    sink_parquet(spark.range(3), str(tmp_path), "t")
    assert table_exists(spark, str(tmp_path), "t")


def test_guarded_udf_gives_null_on_error(spark):
    from portolan.functions.udf import udf_null_on_error

    to_int = udf_null_on_error(lambda s: int(s), "int")
    df = spark.createDataFrame([("12",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(to_int("s")).collect()] == [12, None, None]
