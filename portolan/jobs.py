"""Runnable jobs: each takes a session and the folder holding the raw source tables
(``arrivals``, ``temperatures``, ``demographics``, ``airports``, ``countries``,
``label_lines``, one Parquet file or folder each) and returns the answer as a DataFrame.

Jobs that store tables write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run, unless they are given a root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import clean, profile
from portolan.operators.conform import conform_schema
from portolan.operators.dealing import deal_by
from portolan.operators.dedupe import first_per_key
from portolan.plans import analysis, corrections, destinations, dimensions, quarantine, staging, warehouse
from portolan.plans.bridge import bridge_country_temperature as _bridge
from portolan.plans.star import Star, write_and_read
from portolan.sources.code_lists import load_code_lists as _load_code_lists
from portolan.session import new_work_dir
from portolan.sources.tables import RAW_TABLES, Sources

# Sources profiled as raw inputs.
PROFILED_SOURCES = ("arrivals", "temperatures", "demographics", "airports")


def _staged_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_arrivals(Sources(spark, source_dir).arrivals)


def _code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed code lists, stored, as each coded column looks them up on its own."""
    return write_and_read(load_code_lists(spark, source_dir), f"{new_work_dir(spark, 'code-lists')}/code_lists")


# --- analysis over the star -------------------------------------------------------------

def climate_by_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per home country and destination state with climate and demographics."""
    star = Star(Sources(spark, source_dir), cleaned=("arrivals", "temperatures", "demographics"))
    fact = star.fact_resolving(("bridge", "state"))
    return analysis.climate_by_destination(fact, star.bridge, star.state_city)


def climate_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visa category, correlation of home temperature with destination foreign-born share."""
    star = Star(Sources(spark, source_dir), cleaned=("arrivals", "temperatures", "demographics"))
    fact = star.fact_resolving(("bridge", "visa", "state"))
    return analysis.climate_correlation(fact, star.visa, star.bridge, star.state_city)


def arrival_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per calendar year, month and visa category."""
    star = Star(Sources(spark, source_dir), cleaned=("arrivals", "temperatures", "demographics"))
    fact = star.fact_resolving(("visa", "time"))
    return analysis.arrival_trends(fact, star.time, star.visa)


def star_example_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals joined to country, temperature, migrant, state and visa through the fact."""
    star = Star(Sources(spark, source_dir), cleaned=("arrivals", "temperatures", "demographics"))
    fact = star.fact_resolving(("bridge", "migrant", "visa", "state"))
    return analysis.star_example_query(fact, star.country, star.temperature, star.migrant, star.state, star.visa)


def airport_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every airport with the mean temperature of the nearest city that has readings."""
    star = Star(Sources(spark, source_dir), cleaned=("temperatures", "airports"))
    return destinations.airport_climate(star.airport, star.staged_temperatures)


def warmth_sought_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature at home and in the chosen states per country of residence, and who went somewhere warmer."""
    star = Star(Sources(spark, source_dir))
    climate = destinations.airport_climate(star.airport, star.staged_temperatures)
    fact = star.fact_resolving(("bridge",))
    return destinations.warmth_sought_by_country(fact, star.country, star.temperature, star.airport, climate)


def destination_makeup_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race groups' shares in the states that each country's visitors chose, against those of all visitors."""
    star = Star(Sources(spark, source_dir), cleaned=("arrivals", "temperatures", "demographics"))
    fact = star.fact_resolving(("bridge", "state"))
    return destinations.destination_makeup_by_country(fact, star.country, star.staged_demographics, star.state_city)


# --- staged arrivals questions ------------------------------------------------------------

def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals, departures, impossible stays and mean stay per visa category."""
    return analysis.stay_length_by_visa(_staged_arrivals(spark, source_dir))


def stay_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile stay per visa category."""
    return analysis.stay_length_quantiles(_staged_arrivals(spark, source_dir))


def stay_length_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals, departures and median stay per port of entry."""
    return analysis.stay_length_by_port(_staged_arrivals(spark, source_dir))


def overstays_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors who left in time, left late or are overdue, per country of residence and visa category."""
    sources = Sources(spark, source_dir)
    today = analysis.latest_extract_end(sources.arrivals)
    return analysis.overstays_by_country(latest_record_per_cicid(spark, source_dir), sources.countries, today)


def late_rows_by_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per extract that arrived before the extract's month."""
    return analysis.late_rows_by_extract(_staged_arrivals(spark, source_dir))


def parse_text_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filing and admitted-until text dates of staged arrivals as dates."""
    return analysis.parse_text_dates(_staged_arrivals(spark, source_dir))


def latest_record_per_cicid(spark: SparkSession, source_dir: str) -> DataFrame:
    """One staged arrival per record id: the one from the latest extract. The choice also drops
    exact repeats, so they need no shuffle of their own. Records are dealt by id first: few come
    twice, so sorting whole input splits before the shuffle would save nothing."""
    staged = staging.stage_arrivals_with_repeats(Sources(spark, source_dir).arrivals)
    rest = [c for c in staged.columns if c not in ("cicid", "i94yr", "i94mon")]
    return first_per_key(deal_by(staged, ["cicid"]), ["cicid"], ["i94yr", "i94mon", *rest], descending=("i94yr", "i94mon"))


def record_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each corrected resend of a record changed, column by column."""
    return corrections.record_corrections(staging.stage_arrivals_with_repeats(Sources(spark, source_dir).arrivals))


def bridge_port_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ports of entry with the airports that serve them and their arrivals."""
    code_lists, airports = _code_lists(spark, source_dir), dim_airport(spark, source_dir)
    return destinations.bridge_port_airport(_staged_arrivals(spark, source_dir), code_lists, airports)


def arrivals_decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged arrivals with coded columns labelled from the code lists."""
    sources = Sources(spark, source_dir)
    return analysis.arrivals_decoded(staging.stage_arrivals(sources.arrivals), _code_lists(spark, source_dir))


def code_validity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per coded column and class of code."""
    sources = Sources(spark, source_dir)
    return analysis.code_validity_report(staging.stage_arrivals(sources.arrivals), _code_lists(spark, source_dir))


def arrivals_by_port_and_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per port of entry and travel mode, with decoded labels."""
    sources = Sources(spark, source_dir)
    return analysis.arrivals_by_port_and_mode(staging.stage_arrivals(sources.arrivals), _code_lists(spark, source_dir))


def visitors_present_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals, departures and visitors present per day and destination state."""
    return analysis.visitors_present_by_day(latest_record_per_cicid(spark, source_dir), _code_lists(spark, source_dir))


# --- code lists -----------------------------------------------------------------------------

def load_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per code-list entry: list_name, code, label."""
    return _load_code_lists(Sources(spark, source_dir).label_lines)


def country_lookup_from_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residence-code country lookup built from the country code list."""
    return analysis.country_lookup_from_labels(_load_code_lists(Sources(spark, source_dir).label_lines))


# --- staging and cleaning ----------------------------------------------------------------------

def stage_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and typed arrivals."""
    return _staged_arrivals(spark, source_dir)


def stage_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, date-filtered and typed temperature readings."""
    return staging.stage_temperatures(Sources(spark, source_dir).temperatures)


def stage_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and typed city demographics."""
    return staging.stage_demographics(Sources(spark, source_dir).demographics)


def stage_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and typed airport listings."""
    return staging.stage_airports(Sources(spark, source_dir).airports)


def conform_schema_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw arrivals typed by name, without cleaning."""
    return conform_schema(Sources(spark, source_dir).arrivals, staging.ARRIVALS_TYPES, required=("cicid",))


def drop_sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw arrivals without the columns that are at least 90% missing."""
    return clean.drop_sparse_columns(Sources(spark, source_dir).arrivals)


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw arrivals with exact repeated rows removed."""
    return clean.distinct_rows(Sources(spark, source_dir).arrivals)


def filter_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature readings dated 2010-01-01 to 2020-01-01, as stored."""
    return clean.filter_date_range(
        Sources(spark, source_dir).temperatures, "dt", staging.TEMPERATURE_FROM, staging.TEMPERATURE_TO
    )


def duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats cleaning removes, per raw source."""
    sources = Sources(spark, source_dir)
    parts = []
    for name in PROFILED_SOURCES:
        trimmed = clean.drop_empty_rows(clean.drop_sparse_columns(sources.table(name)))
        parts.append(clean.duplicate_count(trimmed, name))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- dimensions, bridge and fact ---------------------------------------------------------------

def dim_migrant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrant dimension: birth year and gender with stable ids."""
    return dimensions.dim_migrant(_staged_arrivals(spark, source_dir))


def dim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status dimension: arrival, departure and match flags with stable ids."""
    return dimensions.dim_status(_staged_arrivals(spark, source_dir))


def dim_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visa dimension: category, class and issuing post with stable ids."""
    return dimensions.dim_visa(_staged_arrivals(spark, source_dir))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes per observed arrival day."""
    return dimensions.dim_time(_staged_arrivals(spark, source_dir))


def dim_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """State dimension at the demographics row grain."""
    return dimensions.dim_state(staging.stage_demographics(Sources(spark, source_dir).demographics), grain="row")


def dim_state_city_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """State dimension counting each city once."""
    return dimensions.dim_state(staging.stage_demographics(Sources(spark, source_dir).demographics), grain="city")


def dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport dimension, one listing per identifier."""
    return dimensions.dim_airport(staging.stage_airports(Sources(spark, source_dir).airports))


def dim_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent mean temperature per country name with stable ids."""
    return dimensions.dim_temperature(staging.stage_temperatures(Sources(spark, source_dir).temperatures))


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country lookup, unchanged."""
    return dimensions.dim_country(Sources(spark, source_dir).countries)


def bridge_country_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residence codes linked to country temperatures by upper-cased name."""
    sources = Sources(spark, source_dir)
    temperature = dimensions.dim_temperature(staging.stage_temperatures(sources.temperatures))
    return _bridge(dimensions.dim_country(sources.countries), temperature)


def bridge_country_temperature_folded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge matching names after trimming and upper-casing both sides."""
    sources = Sources(spark, source_dir)
    temperature = dimensions.dim_temperature(staging.stage_temperatures(sources.temperatures))
    return _bridge(dimensions.dim_country(sources.countries), temperature, fold=True)


def fact_immigration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrivals fact with its seven lookups resolved."""
    return Star(Sources(spark, source_dir)).fact


# --- profiling ----------------------------------------------------------------------------------

def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and column names and types of every raw table."""
    sources = Sources(spark, source_dir)
    return profile.profile_schema({name: sources.table(name) for name in RAW_TABLES})


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, missing values, distinct values and non-numeric text per raw column."""
    sources = Sources(spark, source_dir)
    return profile.profile_tables({name: sources.table(name) for name in PROFILED_SOURCES})


def profile_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten smallest distinct values of every arrivals column, as text."""
    return profile.profile_samples(Sources(spark, source_dir).arrivals)


def profile_distinct_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct count of every arrivals column."""
    return profile.approx_distinct(Sources(spark, source_dir).arrivals)


def temperature_nullity_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of present temperature values per decade and column."""
    temps = Sources(spark, source_dir).temperatures
    decade = (F.floor(F.substring(F.col("dt"), 1, 4).try_cast("int") / 10) * 10).cast("int")
    return profile.nullity_by_band(temps, decade, "decade")


def arrivals_nullity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of present arrivals values per extract month and column."""
    arrivals = Sources(spark, source_dir).arrivals
    return profile.nullity_by_band(arrivals, F.col("i94mon").try_cast("int"), "i94mon")


def quarantine_arrivals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store staged arrivals as clean or quarantined rows; what is wrong with each quarantined one."""
    lists, root = _code_lists(spark, source_dir), root or new_work_dir(spark, "quarantine")
    return quarantine.quarantine_arrivals(_staged_arrivals(spark, source_dir), lists, root)


# --- stored warehouse ---------------------------------------------------------------------------

def build_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage, build, store and check the ten star tables under ``root``; rows stored per table."""
    return warehouse.build_warehouse(Sources(spark, source_dir), root or new_work_dir(spark, "warehouse"))


def check_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build and store the star, then run every check over the stored tables."""
    stored = warehouse.store_star(Sources(spark, source_dir), root or new_work_dir(spark, "warehouse"))
    return warehouse.check_warehouse(stored.tables, stored.staged_arrivals)


def check_columns(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build and store the star, then compare stored columns and types with the declared ones."""
    stored = warehouse.store_star(Sources(spark, source_dir), root or new_work_dir(spark, "warehouse"))
    return warehouse.check_columns(stored.tables)
