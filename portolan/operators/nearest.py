"""The nearest place on the globe for every point, without comparing all points with all places.

Positions become points of the unit sphere, and space is cut into cubes of halving edge. The
smallest cube that a point shares with any place bounds how far its nearest place can be; that
distance fits into the cubes around the point one size up, so only their places are measured.
The answer is exact for any spread of points and places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Halvings of a cube that holds the whole globe: the smallest are about 25 km wide.
_FINEST = 10


def is_position(latitude: Column, longitude: Column) -> Column:
    """Whether two numbers, in degrees, name a position; false for NULL and NaN."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    north, east = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    chord = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cube(level: Column, around: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """The cube of a level that holds the position in ``latitude`` and ``longitude``, or a neighbour of it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    steps = (F.floor((axis + 1) * F.pow(F.lit(2.0), level - 2)) + move for axis, move in zip(axes, around))
    return F.struct(level.alias("level"), *(step.cast("int").alias(name) for name, step in zip("xyz", steps)))


def nearest_place(points: DataFrame, places: DataFrame, order: list[str]) -> DataFrame:
    """``latitude`` and ``longitude`` of each distinct point with ``distance_km`` and all columns in
    ``place``, a struct, of the place nearest to it.

    Both tables hold positions as doubles in degrees in ``latitude`` and ``longitude``; rows for
    which ``is_position`` is false take no part. Of places equally near (to a millimetre, so
    that rounding doesn't decide) the first by ``order`` is taken. Without places no point has a row.
    """
    valid = is_position(F.col("latitude"), F.col("longitude"))
    at = ["latitude", "longitude"]
    # Places at one position are equally near to every point, so the first stands for all.
    first = F.min_by(F.struct(*places.columns), F.struct(*order)).alias("place")
    sites = places.where(valid).groupBy(*at).agg(first)
    levels = F.explode(F.sequence(F.lit(0), F.lit(_FINEST))).alias("level")
    cubes = sites.select("*", levels).select("place", _cube(F.col("level")).alias("cube"))
    targets = points.where(valid).select(*at).distinct()

    shared = targets.select(*at, levels).select(*at, _cube(F.col("level")).alias("cube")).join(cubes.select("cube").distinct(), "cube")
    level = F.greatest(F.max("cube.level") - 1, F.lit(0)).alias("level")
    moves = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    around = F.explode(F.array(*(_cube(F.col("level"), move) for move in moves))).alias("cube")
    near = shared.groupBy(*at).agg(level).select(*at, around).join(cubes, "cube")
    far = distance_km(F.col("latitude"), F.col("longitude"), F.col("place.latitude"), F.col("place.longitude"))
    measured = near.select(*at, "place", far.alias("distance_km"))
    by = F.struct(F.round("distance_km", 6).alias("away"), *(F.col(f"place.{c}").alias(c) for c in order))
    best = measured.groupBy(*at).agg(F.min_by(F.struct("distance_km", "place"), by).alias("best"))
    return best.select(*at, "best.distance_km", "best.place")
