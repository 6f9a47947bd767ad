"""What visitors find where they go: the climate of airports and states, and who lives there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.codes import usable_codes
from portolan.operators.nearest import is_position, nearest_place

_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def _lettered_degrees(text: Column, positive: str, negative: str) -> Column:
    """``47.35N`` as 47.35 and ``10.20W`` as -10.2; NULL for other text."""
    size = F.regexp_extract(text, rf"^([0-9]+(?:\.[0-9]+)?)[{positive}{negative}]$", 1).try_cast("double")
    return F.when(text.endswith(negative), -size).otherwise(size)


def _pair_degrees(text: Column, place: int) -> Column:
    """The first or second number of a pair such as ``-10.2, 47.35``; NULL for other text."""
    return F.regexp_extract(text, rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*$", place).try_cast("double")


def airport_climate(airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Every airport with the nearest city that has readings, the mean of these, and how far it is.

    An airport whose coordinates can't be read has NULL in all columns but ``ident``, as have
    all airports when no city has readings."""
    readings = temperatures.where("AverageTemperature is not null").groupBy("City", "Country", "Latitude", "Longitude")
    # Exact decimals, so that the order of rows never changes a mean.
    mean = F.sum(F.col("AverageTemperature").cast("decimal(20,8)")).cast("double") / F.count("*")
    cities = readings.agg(mean.alias("average_temperature")).select(
        F.col("City").alias("city"), F.col("Country").alias("country"), "average_temperature",
        F.col("Latitude").alias("north"), F.col("Longitude").alias("east"),
        _lettered_degrees(F.col("Latitude"), "N", "S").alias("latitude"), _lettered_degrees(F.col("Longitude"), "E", "W").alias("longitude"),
    )
    longitude, latitude = (_pair_degrees(F.col("coordinates"), place) for place in (1, 2))
    placed = airports.select("ident", latitude.alias("latitude"), longitude.alias("longitude"))
    nearest = nearest_place(placed, cities, ["country", "city", "north", "east"])
    found = placed.join(nearest, ["latitude", "longitude"], "left")
    return found.select("ident", "place.city", "place.country", "place.average_temperature", "distance_km")


def warmth_sought_by_country(
    fact: DataFrame, country: DataFrame, temperature: DataFrame, airports: DataFrame, climate: DataFrame
) -> DataFrame:
    """Per country of residence: the mean temperature at home and in the states that its visitors
    chose, and how many went somewhere warmer.

    A state is as warm as its airports are on average. Arrivals without a home temperature or a
    state with one are left out. The fact is counted per country and state before it is joined."""
    counts = fact.where("country_code is not null").groupBy("country_code", "temperature_id", "i94addr").agg(F.count("*").alias("n"))
    homes = temperature.select("temperature_id", F.col("average_temperature").alias("home"))
    in_states = airports.where(F.col("iso_region").startswith("US-")).select("ident", F.expr("substring(iso_region, 4)").alias("i94addr"))
    states = in_states.join(climate.where("average_temperature is not null"), "ident").groupBy("i94addr").agg(F.avg("average_temperature").alias("there"))
    rows = counts.join(homes, "temperature_id").join(states, "i94addr")
    # A difference below a billionth of a degree comes from rounding in the mean.
    warmer = F.round(F.col("there") - F.col("home"), 9) > 0
    found = rows.groupBy("country_code").agg(
        F.sum("n").alias("arrivals"),
        (F.sum(F.col("n") * F.col("home")) / F.sum("n")).alias("home_temperature"),
        (F.sum(F.col("n") * F.col("there")) / F.sum("n")).alias("destination_temperature"),
        F.sum(F.when(warmer, F.col("n")).otherwise(0)).alias("went_warmer"),
    )
    return _named(found, country)


def destination_makeup_by_country(fact: DataFrame, country: DataFrame, demographics: DataFrame, state: DataFrame) -> DataFrame:
    """Per country of residence and race group: the group's mean share of the population in the
    states that the country's visitors chose, and in those that all visitors chose.

    ``state`` counts each city once. Arrivals without a country or a populated state are left
    out. A group that is absent from a state has a share of 0 there, so every country has a row for every group."""
    people = state.groupBy("state_code").agg(F.sum("total_population").alias("people")).where("people > 0")
    counts = fact.where("country_code is not null").groupBy("country_code", "state_code").agg(F.count("*").alias("n")).join(people, "state_code")
    groups = demographics.groupBy("state_code", "race").agg(F.sum("count").alias("members"))
    shares = counts.join(groups, "state_code").select(
        "country_code", "race", (F.col("n") * F.coalesce("members", F.lit(0)) / F.col("people")).alias("weighted")
    )
    arrivals = counts.groupBy("country_code").agg(F.sum("n").alias("arrivals"))
    races = demographics.agg(F.collect_set("race").alias("races")).scalar()
    absent = arrivals.select("country_code", F.explode(races).alias("race"), F.lit(0.0).alias("weighted"))
    summed = shares.unionByName(absent).groupBy("country_code", "race").agg(F.sum("weighted").alias("weighted")).join(arrivals, "country_code")
    all_countries = Window.partitionBy("race")
    found = summed.select(
        "country_code", "race", "arrivals", (F.col("weighted") / F.col("arrivals")).alias("destination_share"),
        (F.sum("weighted").over(all_countries) / F.sum("arrivals").over(all_countries)).alias("overall_share"),
    )
    return _named(found, country)


def _named(found: DataFrame, country: DataFrame) -> DataFrame:
    """``found`` with the name of its ``country_code`` as second column."""
    names = country.groupBy("country_code").agg(F.min("country").alias("country"))
    return found.join(names, "country_code", "left").select("country_code", "country", *found.columns[1:])


def bridge_port_airport(staged: DataFrame, code_lists: DataFrame, airports: DataFrame) -> DataFrame:
    """Each usable port of entry with the airports that carry its code, and its arrivals.

    Codes compare exactly. A port without an airport keeps one row with NULL airport columns; a
    port with several repeats its arrivals on each."""
    ports = usable_codes(code_lists, "i94prtl").select(F.col("code").alias("port_code"), F.col("label").alias("port"))
    counts = staged.groupBy(F.col("i94port").alias("port_code")).agg(F.count("*").alias("arrivals"))
    serving = airports.select(
        F.col("iata_code").alias("port_code"), "ident", "type", "name", "municipality", "iso_region", "coordinates"
    )
    return ports.join(serving, "port_code", "left").join(counts, "port_code", "left").select(
        "port_code", "port", *serving.columns[1:], F.coalesce("arrivals", F.lit(0).cast("bigint")).alias("arrivals")
    )
