"""Dimension builders over staged tables.

Members are distinct natural keys; ids are a pure function of the key
(:func:`portolan.functions.keys.member_id`), so they hold across runs, partitionings and
monthly refreshes. Distinct runs before any derived column, so derivations touch each
member once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.dates import date_parts, sas_date
from portolan.functions.keys import member_id
from portolan.operators.dedupe import first_per_key
from portolan.operators.relational import drop_incomplete_rows

MIGRANT_COLUMNS = [("migrant_id", "bigint"), ("birth_year", "int"), ("gender", "string")]
STATUS_COLUMNS = [("status_flag_id", "bigint"), ("arrival_flag", "string"), ("departure_flag", "string"), ("match_flag", "string")]
VISA_COLUMNS = [("visa_id", "bigint"), ("i94visa", "int"), ("visatype", "string"), ("visapost", "string")]
STATE_COLUMNS = [
    ("state_code", "string"), ("state", "string"), ("median_age", "double"), ("total_population", "bigint"),
    ("male_population", "bigint"), ("female_population", "bigint"), ("foreign_born", "bigint"),
    ("average_household_size", "double"),
]
TIME_COLUMNS = [("arrdate", "int"), ("arrival_date", "date"), ("day", "int"), ("month", "int"), ("year", "int"), ("week", "int"), ("weekday", "int")]
AIRPORT_COLUMNS = [
    ("ident", "string"), ("type", "string"), ("iata_code", "string"), ("name", "string"), ("iso_country", "string"),
    ("iso_region", "string"), ("municipality", "string"), ("gps_code", "string"), ("coordinates", "string"),
    ("elevation_ft", "double"),
]
TEMPERATURE_COLUMNS = [("temperature_id", "bigint"), ("country", "string"), ("average_temperature", "double"), ("average_temperature_uncertainty", "double")]
COUNTRY_COLUMNS = [("country_code", "bigint"), ("country", "string")]


def dim_migrant(staged: DataFrame) -> DataFrame:
    """One member per (birth year, gender) seen; NULL is a value of its own."""
    members = staged.select(F.col("biryear").alias("birth_year"), "gender").distinct()
    return members.select(member_id(F.col("birth_year"), F.col("gender")).alias("migrant_id"), "birth_year", "gender")


def dim_status(staged: DataFrame) -> DataFrame:
    """One member per (arrival, departure, match) flag combination seen."""
    members = staged.select(
        F.col("entdepa").alias("arrival_flag"), F.col("entdepd").alias("departure_flag"), F.col("matflag").alias("match_flag")
    ).distinct()
    flags = [F.col("arrival_flag"), F.col("departure_flag"), F.col("match_flag")]
    return members.select(member_id(*flags).alias("status_flag_id"), "arrival_flag", "departure_flag", "match_flag")


def dim_visa(staged: DataFrame) -> DataFrame:
    """One member per (category, admission class, issuing post) seen."""
    members = staged.select("i94visa", "visatype", "visapost").distinct()
    return members.select(
        member_id(F.col("i94visa"), F.col("visatype"), F.col("visapost")).alias("visa_id"), "i94visa", "visatype", "visapost"
    )


def _rounded_mean(column: str) -> Column:
    """Mean to 2 places, half up, in exact decimals; the order of rows never changes it."""
    total = F.sum(F.col(column).cast("decimal(20,8)"))
    count = F.count(column).cast("decimal(18,0)")
    halves = F.abs(total) * 200 + count
    hundredths = (halves - halves % (count * 2)) / (count * 2)
    return F.when(F.count(column) > 0, F.signum(total) * F.round(hundredths).cast("bigint") / F.lit(100.0))


def dim_state(demographics: DataFrame, grain: str = "row") -> DataFrame:
    """State totals from city demographics, grouped by (state_code, state).

    ``grain='row'`` counts every row, so a city's totals count once per race row;
    ``grain='city'`` first reduces rows to distinct city-level tuples. Means skip missing
    values and are rounded half up to 2 places; groups with any NULL output are dropped."""
    city_level = [
        "city", "state", "state_code", "median_age", "male_population", "female_population",
        "total_population", "foreign_born", "average_household_size",
    ]
    if grain == "city":
        rows = demographics.select(*city_level).distinct()
    elif grain == "row":
        rows = demographics
    else:
        raise ValueError(f"grain must be 'row' or 'city', not {grain!r}")
    grouped = rows.groupBy("state_code", "state").agg(
        _rounded_mean("median_age").alias("median_age"),
        F.sum("total_population").cast("bigint").alias("total_population"),
        F.sum("male_population").cast("bigint").alias("male_population"),
        F.sum("female_population").cast("bigint").alias("female_population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        _rounded_mean("average_household_size").alias("average_household_size"),
    )
    return drop_incomplete_rows(grouped)


def dim_time(staged: DataFrame) -> DataFrame:
    """Calendar attributes per distinct non-NULL arrival day (days since 1960-01-01)."""
    days = staged.select("arrdate").where(F.col("arrdate").isNotNull()).distinct()
    with_date = days.withColumn("arrival_date", sas_date(F.col("arrdate")))
    parts = date_parts(F.col("arrival_date"))
    return with_date.select("arrdate", "arrival_date", *[parts[p].alias(p) for p in ("day", "month", "year", "week", "weekday")])


# Order that picks one listing per airport identifier.
AIRPORT_SURVIVOR_ORDER = [
    "type", "iata_code", "name", "iso_country", "iso_region", "municipality", "gps_code", "coordinates", "elevation_ft",
]


def dim_airport(airports: DataFrame) -> DataFrame:
    """One listing per ident: the first by :data:`AIRPORT_SURVIVOR_ORDER`, each ascending
    with NULL last; ten of the twelve columns."""
    kept = airports.select(*[name for name, _ in AIRPORT_COLUMNS])
    return first_per_key(kept, ["ident"], AIRPORT_SURVIVOR_ORDER)


def dim_temperature(temperatures: DataFrame) -> DataFrame:
    """Mean temperature and uncertainty per country name exactly as written, rounded half
    up to 2 places; countries lacking either mean are dropped."""
    grouped = temperatures.groupBy(F.col("Country").alias("country")).agg(
        _rounded_mean("AverageTemperature").alias("average_temperature"),
        _rounded_mean("AverageTemperatureUncertainty").alias("average_temperature_uncertainty"),
    ).na.drop("any", subset=["average_temperature", "average_temperature_uncertainty"])
    return grouped.select(
        member_id(F.col("country")).alias("temperature_id"), "country", "average_temperature", "average_temperature_uncertainty"
    )


def dim_country(countries: DataFrame) -> DataFrame:
    """The residence-code lookup, unchanged."""
    return countries.select(F.col("country_code").cast("bigint"), F.col("country"))
