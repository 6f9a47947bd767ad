"""Staging: clean each raw source and give it declared names and types.

Cleaning follows one recipe for every source: drop columns at least 90% missing (counted
over the whole table), then rows missing in every remaining column, then exact repeats;
typing then binds the remaining columns by name. Temperatures are filtered to a date range
after cleaning; the filter is on the bare date text, so it reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from portolan.operators.clean import (
    clean_table,
    distinct_rows,
    drop_empty_rows,
    drop_sparse_columns,
    filter_date_range,
    sparse_columns,
)
from portolan.operators.conform import conform_schema

# Staging types of the arrivals columns, in source order.
ARRIVALS_TYPES = {
    "cicid": "bigint", "i94yr": "int", "i94mon": "int", "i94cit": "int", "i94res": "int",
    "i94port": "string", "arrdate": "int", "i94mode": "int", "i94addr": "string", "depdate": "int",
    "i94bir": "int", "i94visa": "int", "count": "int", "dtadfile": "string", "visapost": "string",
    "occup": "string", "entdepa": "string", "entdepd": "string", "entdepu": "string", "matflag": "string",
    "biryear": "int", "dtaddto": "string", "gender": "string", "insnum": "string", "airline": "string",
    "admnum": "bigint", "fltno": "string", "visatype": "string",
}

# Columns of arrivals too sparse to stage. Incremental loads (one month, one stream batch)
# cannot see whole-table shares, so they stage a fixed column set without these.
ARRIVALS_SPARSE = ("occup", "entdepu", "insnum")
ARRIVALS_INCREMENTAL = [c for c in ARRIVALS_TYPES if c not in ARRIVALS_SPARSE]

TEMPERATURE_TYPES = {
    "dt": "date", "AverageTemperature": "double", "AverageTemperatureUncertainty": "double",
    "City": "string", "Country": "string", "Latitude": "string", "Longitude": "string",
}

DEMOGRAPHICS_TYPES = {
    "city": "string", "state": "string", "median_age": "double", "male_population": "bigint",
    "female_population": "bigint", "total_population": "bigint", "number_of_veterans": "bigint",
    "foreign_born": "bigint", "average_household_size": "double", "state_code": "string",
    "race": "string", "count": "bigint",
}

AIRPORT_TYPES = {
    "ident": "string", "type": "string", "name": "string", "elevation_ft": "double",
    "continent": "string", "iso_country": "string", "iso_region": "string",
    "municipality": "string", "gps_code": "string", "iata_code": "string",
    "local_code": "string", "coordinates": "string",
}

# Readings kept by the temperature staging, as date text, both bounds included.
TEMPERATURE_FROM = "2010-01-01"
TEMPERATURE_TO = "2020-01-01"


def stage_arrivals(raw: DataFrame, threshold_pct: float = 90, sparse: list[str] | None = None) -> DataFrame:
    """Cleaned arrivals with staging types; one row per distinct remaining raw row.
    ``sparse`` passes the sparse-column decision when it was made already."""
    return conform_schema(clean_table(raw, threshold_pct, sparse), ARRIVALS_TYPES, required=("cicid",))


def stage_arrivals_with_repeats(raw: DataFrame) -> DataFrame:
    """:func:`stage_arrivals` with exact repeats still in place, for callers that keep one row per key anyway."""
    return conform_schema(drop_empty_rows(drop_sparse_columns(raw)), ARRIVALS_TYPES, required=("cicid",))


def stage_arrivals_incremental(raw: DataFrame) -> DataFrame:
    """Arrivals staged with the fixed incremental column set: all-missing rows and exact
    repeats within the input are dropped. Copies of a row share its extract month, so
    staging month by month gives the same rows as staging the whole table."""
    return _typed_incremental(distinct_rows(_kept_incremental(raw)))


def stage_arrivals_incremental_with_repeats(raw: DataFrame) -> DataFrame:
    """:func:`stage_arrivals_incremental` with exact repeats still in place, for callers that drop them together with rows stored before."""
    return _typed_incremental(_kept_incremental(raw))


def _kept_incremental(raw: DataFrame) -> DataFrame:
    return drop_empty_rows(raw.select(*[c for c in ARRIVALS_INCREMENTAL if c in raw.columns]))


def _typed_incremental(rows: DataFrame) -> DataFrame:
    return conform_schema(rows, ARRIVALS_TYPES, required=("cicid",), fill_absent=False)


def stage_temperatures(
    raw: DataFrame,
    lower: str = TEMPERATURE_FROM,
    upper: str = TEMPERATURE_TO,
    threshold_pct: float = 90,
    sparse: list[str] | None = None,
) -> DataFrame:
    """Clean the whole table, keep readings dated ``lower`` to ``upper`` (text comparison,
    both included), then type them: dt becomes a date, NaN readings NULL.

    Missing shares are counted before the date filter. The filter commutes with dropping
    empty rows and repeats, so it is applied at the scan."""
    if sparse is None:
        sparse = sparse_columns(raw, threshold_pct)
    kept = raw.drop(*sparse) if sparse else raw
    in_range = filter_date_range(kept, "dt", lower, upper) if "dt" in kept.columns else kept
    return conform_schema(distinct_rows(drop_empty_rows(in_range)), TEMPERATURE_TYPES)


def stage_demographics(raw: DataFrame, threshold_pct: float = 90, sparse: list[str] | None = None) -> DataFrame:
    """Cleaned demographics typed under their source names; one row per city and race."""
    return conform_schema(clean_table(raw, threshold_pct, sparse), DEMOGRAPHICS_TYPES)


def stage_airports(raw: DataFrame, threshold_pct: float = 90, sparse: list[str] | None = None) -> DataFrame:
    """Cleaned airport listings. Only NULL is missing in text: ``NA`` is a continent code."""
    return conform_schema(clean_table(raw, threshold_pct, sparse), AIRPORT_TYPES)
