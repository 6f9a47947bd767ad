"""Bridge from residence codes to country temperatures, matched by country name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.operators.lookup import join_full_outer

BRIDGE_COLUMNS = [
    ("country_code", "bigint"), ("country", "string"), ("temperature_id", "bigint"),
    ("average_temperature", "double"), ("average_temperature_uncertainty", "double"),
]


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def bridge_country_temperature(country: DataFrame, temperature: DataFrame, fold: bool = False) -> DataFrame:
    """Full outer match of country rows and temperature rows.

    By default a country name matches a temperature country upper-cased (full Unicode case
    mapping); nothing is trimmed and the country side is taken as written. With ``fold``
    both sides are trimmed and upper-cased. Unmatched rows of either side are kept with
    NULLs on the other side."""
    if fold:
        left_key = F.upper(_strip(country["country"]))
        right_key = F.upper(_strip(temperature["country"]))
    else:
        left_key = country["country"]
        right_key = F.upper(temperature["country"])
    joined = join_full_outer(country, temperature, left_key, right_key)
    return joined.select(
        country["country_code"],
        country["country"],
        temperature["temperature_id"],
        temperature["average_temperature"],
        temperature["average_temperature_uncertainty"],
    )
