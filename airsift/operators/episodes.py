"""Episodes of high PM2.5 that reach over neighbouring stations and successive days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airsift import session
from airsift.functions.geo import EARTH_KM, distance_km, usable_place
from airsift.functions.rounding import rounded_mean
from airsift.operators.components import connected_components

BAD_PM25 = 25.0
NEIGHBOUR_KM = 10.0
# Stations are filed in cubes around the Earth's centre. Two in one cube are always neighbours,
# as its diagonal is shorter than their reach, and neighbours are at most two cubes apart.
CUBE_KM = 5.7


def bad_days(readings: DataFrame) -> DataFrame:
    """``day, station_id, pm25`` of station days whose mean PM2.5 is above ``BAD_PM25``, with their ``places``."""
    place = F.when(usable_place(F.col("latitude"), F.col("longitude")), F.struct("latitude", "longitude"))
    return readings.groupBy(F.to_date("measured_at").alias("day"), "station_id") \
        .agg(rounded_mean(F.col("pm25")).alias("pm25"), F.collect_set(place).alias("places")) \
        .filter(F.col("pm25") > BAD_PM25)


def _cubes(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return places.withColumns({a: F.floor(EARTH_KM * at / CUBE_KM) for a, at in axes.items()})


def _neighbours(bad: DataFrame) -> DataFrame:
    """``day, station_id, other``: enough pairs to connect all neighbours of a day.

    One station stands for each cube. A station is linked with it if any station in that cube is
    within reach, so links grow with the stations, not with their pairs.
    """
    places = session.saved(_cubes(bad.select("day", "station_id", F.explode("places").alias("place"))
                                  .select("day", "station_id", "place.*")), "bad-places")
    cube = ["day", "x", "y", "z"]
    standing = places.groupBy(*cube).agg(F.min("station_id").alias("other"))
    around = places.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    a, b = around.join(standing, cube).alias("a"), places.alias("b")
    same_cube = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in cube]
    near = distance_km(F.col("a.lat"), F.col("a.lon"), F.col("b.latitude"), F.col("b.longitude")) <= NEIGHBOUR_KM
    return a.join(b, [*same_cube, near], "left_semi").select("day", "station_id", "other")


def pollution_episodes(readings: DataFrame) -> DataFrame:
    """``first_day, first_station, last_day, stations, station_days, peak_pm25`` per episode.

    Bad days belong together if they are successive dates of one station, or one date of two
    stations at most ``NEIGHBOUR_KM`` apart, directly or through others. A station that moved within a
    day counts at each of its places; one without coordinates has no neighbours.
    """
    bad = session.saved(bad_days(readings), "bad-days")
    day = F.struct("day", "station_id")
    before = F.lag("day").over(Window.partitionBy("station_id").orderBy("day"))
    successive = bad.withColumn("before", before).filter(F.date_add("before", 1) == F.col("day")) \
        .select(day.alias("a"), F.struct(F.col("before").alias("day"), "station_id").alias("b"))
    beside = _neighbours(bad).filter("station_id <> other") \
        .select(day.alias("a"), F.struct("day", F.col("other").alias("station_id")).alias("b"))
    # An episode is known by its earliest bad day, at the least station of that date.
    found = connected_components(successive.union(beside))
    return bad.withColumn("id", day).join(found, "id", "left") \
        .groupBy(F.coalesce("component", "id").alias("first")).agg(
            F.max("day").alias("last_day"), F.count_distinct("station_id").alias("stations"),
            F.count(F.lit(1)).alias("station_days"), F.max("pm25").alias("peak_pm25")) \
        .select(F.col("first.day").alias("first_day"), F.col("first.station_id").alias("first_station"),
                "last_day", "stations", "station_days", "peak_pm25")
