"""Each job against its reference SQL, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from portolan import jobs
from portolan import reference_sql as ref
from tests.compare import assert_same_rows

CASES = {
    "stage_arrivals": (jobs.stage_arrivals, ref.STAGED_ARRIVALS_SQL),
    "conform_schema": (jobs.conform_schema_arrivals, ref.CONFORMED_ARRIVALS_SQL),
    "distinct_rows": (jobs.distinct_rows, ref.DISTINCT_ARRIVALS_SQL),
    "drop_sparse_columns": (jobs.drop_sparse_columns, ref.SPARSE_DROPPED_ARRIVALS_SQL),
    "filter_date_range": (jobs.filter_date_range, ref.RECENT_TEMPERATURES_SQL),
    "stage_temperatures": (jobs.stage_temperatures, ref.STAGED_TEMPERATURES_SQL),
    "stage_demographics": (jobs.stage_demographics, ref.STAGED_DEMOGRAPHICS_SQL),
    "stage_airports": (jobs.stage_airports, ref.STAGED_AIRPORTS_SQL),
    "dim_migrant": (jobs.dim_migrant, ref.MIGRANT_DIMENSION_SQL),
    "dim_status": (jobs.dim_status, ref.STATUS_DIMENSION_SQL),
    "dim_visa": (jobs.dim_visa, ref.VISA_DIMENSION_SQL),
    "dim_time": (jobs.dim_time, ref.TIME_DIMENSION_SQL),
    "dim_state": (jobs.dim_state, ref.STATE_DIMENSION_SQL),
    "dim_state_city_grain": (jobs.dim_state_city_grain, ref.CITY_GRAIN_STATE_DIMENSION_SQL),
    "dim_airport": (jobs.dim_airport, ref.AIRPORT_DIMENSION_SQL),
    "dim_temperature": (jobs.dim_temperature, ref.TEMPERATURE_DIMENSION_SQL),
    "dim_country": (jobs.dim_country, ref.COUNTRY_DIMENSION_SQL),
    "bridge_country_temperature": (jobs.bridge_country_temperature, ref.COUNTRY_TEMPERATURE_BRIDGE_SQL),
    "bridge_country_temperature_folded": (jobs.bridge_country_temperature_folded, ref.FOLDED_COUNTRY_TEMPERATURE_BRIDGE_SQL),
    "fact_immigration": (jobs.fact_immigration, ref.ARRIVALS_FACT_SQL),
    "climate_by_destination": (jobs.climate_by_destination, ref.CLIMATE_BY_DESTINATION_SQL),
    "climate_correlation": (jobs.climate_correlation, ref.CLIMATE_CORRELATION_SQL),
    "arrival_trends": (jobs.arrival_trends, ref.ARRIVAL_TRENDS_SQL),
    "star_example_query": (jobs.star_example_query, ref.STAR_EXAMPLE_SQL),
    "stay_length_by_visa": (jobs.stay_length_by_visa, ref.STAY_LENGTH_BY_VISA_SQL),
    "stay_length_by_port": (jobs.stay_length_by_port, ref.STAY_LENGTH_BY_PORT_SQL),
    "overstays_by_country": (jobs.overstays_by_country, ref.OVERSTAYS_BY_COUNTRY_SQL),
    "late_rows_by_extract": (jobs.late_rows_by_extract, ref.LATE_ROWS_BY_EXTRACT_SQL),
    "parse_text_dates": (jobs.parse_text_dates, ref.TEXT_DATES_SQL),
    "latest_record_per_cicid": (jobs.latest_record_per_cicid, ref.LATEST_RECORD_PER_CICID_SQL),
    "temperature_nullity_by_decade": (jobs.temperature_nullity_by_decade, ref.TEMPERATURE_NULLITY_BY_DECADE_SQL),
    "arrivals_nullity_by_month": (jobs.arrivals_nullity_by_month, ref.ARRIVALS_NULLITY_BY_MONTH_SQL),
    "record_corrections": (jobs.record_corrections, ref.RECORD_CORRECTIONS_SQL),
    "airport_climate": (jobs.airport_climate, ref.AIRPORT_CLIMATE_SQL),
    "warmth_sought_by_country": (jobs.warmth_sought_by_country, ref.WARMTH_SOUGHT_BY_COUNTRY_SQL),
    "destination_makeup_by_country": (jobs.destination_makeup_by_country, ref.DESTINATION_MAKEUP_BY_COUNTRY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """The same over the small tables seeded with NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    odd = f"{data_dir}/odd"
    assert_same_rows(job(spark, odd), odd, sql)
