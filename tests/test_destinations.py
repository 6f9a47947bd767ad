"""Nearest places against brute force, and ports with the airports that serve them."""

from __future__ import annotations

import math
import random

from portolan.operators.nearest import nearest_place
from portolan.plans.destinations import airport_climate, bridge_port_airport

_AT = "name string, latitude double, longitude double"


def _km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ((math.radians(x) for x in p) for p in (a, b))
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, chord)))


def test_nearest_place_equals_brute_force(spark):
    """Places crowd in one region, so that far points, the poles and the date line are served from afar."""
    draw = random.Random(4)
    places = [(f"p{i}", 48 + draw.gauss(0, 3), 9 + draw.gauss(0, 4)) for i in range(300)] + [("far", -17.0, 179.5), ("pole", 89.0, 0.0)]
    points = [("x", draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(300)]
    points += [("x", 48 + draw.gauss(0, 3), 9 + draw.gauss(0, 4)) for _ in range(200)] + [("x", -17.0, -179.5), ("x", 90.0, 10.0), ("x", -90.0, -180.0)]
    invalid = [("bad", 91.0, 0.0), ("bad", None, 0.0), ("bad", math.nan, 0.0), ("bad", 0.0, -180.5)]
    found = nearest_place(spark.createDataFrame(points + invalid, _AT), spark.createDataFrame(places + invalid, _AT), ["name"]).collect()
    assert len(found) == len({p[1:] for p in points})
    for row in found:
        want = min((_km((row.latitude, row.longitude), p[1:]), p[0]) for p in places)
        assert row.place.name == want[1] and abs(row.distance_km - want[0]) < 1e-6


def test_airports_without_a_position_and_ties(spark):
    readings = [("B", "Y", "10.00N", "5.00W", 1.0), ("A", "Y", "10.00S", "5.00W", 2.0), ("A", "Y", "10.00S", "5.00W", 4.0), ("C", "A", "95.00N", "5.00W", 9.0), ("D", "A", "0.00N", "5.00W", None)]
    cities = spark.createDataFrame(readings, "City string, Country string, Latitude string, Longitude string, AverageTemperature double")
    airports = spark.createDataFrame([("tie", "-5, 0"), ("none", None), ("text", "west, 3"), ("beyond", "-181, 3")], "ident string, coordinates string")
    found = {r.ident: tuple(r)[1:] for r in airport_climate(airports, cities).collect()}
    assert found["tie"][:3] == ("A", "Y", 3.0) and abs(found["tie"][3] - 1111.949) < 0.001
    assert all(found[name] == (None,) * 4 for name in ("none", "text", "beyond"))
    assert {tuple(r)[1:] for r in airport_climate(airports, cities.limit(0)).collect()} == {(None,) * 4}


def test_ports_keep_their_row_with_or_without_airports(spark):
    lists = [("i94prtl", "NYC", "NEW YORK"), ("i94prtl", "XXX", "No PORT Code (XXX)"), ("i94prtl", "BOS", "BOSTON"), ("i94addrl", "LAX", "no port")]
    airports = [(ident, "small_airport", ident, "town", "US-NY", "0, 0", code) for ident, code in [("A1", "NYC"), ("A2", "NYC"), ("A3", "bos"), ("A4", None)]]
    found = bridge_port_airport(
        spark.createDataFrame([("NYC",), ("NYC",), ("nyc",), (None,)], "i94port string"),
        spark.createDataFrame(lists, "list_name string, code string, label string"),
        spark.createDataFrame(airports, "ident string, type string, name string, municipality string, iso_region string, coordinates string, iata_code string"),
    )
    assert sorted((r.port_code, r.port, r.ident, r.arrivals) for r in found.collect()) == [("BOS", "BOSTON", None, 0), ("NYC", "NEW YORK", "A1", 2), ("NYC", "NEW YORK", "A2", 2)]
