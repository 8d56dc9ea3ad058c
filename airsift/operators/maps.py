"""NO2 between the stations: a daily grid estimated from all stations around each cell."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions.geo import EARTH_KM, distance_km, usable_place
from airsift.functions.rounding import finite

CELL_DEGREES = 0.05
REACH_KM = 10.0
# Nearer stations count as this near, so that one in a cell's centre doesn't outweigh all others.
LEAST_KM = 0.1


def station_points(readings: DataFrame) -> DataFrame:
    """Mean NO2 per day, station and place: day, station_id, latitude, longitude, no2."""
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = finite(F.col("no2")).isNotNull() & usable_place(lat, lon)
    return readings.filter(usable).groupBy(F.to_date("measured_at").alias("day"), "station_id", "latitude", "longitude") \
        .agg(F.avg("no2").alias("no2"))


def daily_no2_map(readings: DataFrame) -> DataFrame:
    """NO2 of every grid cell within reach of a station: day, cell_row, cell_col, no2, stations.

    Each point is handed to the few cells around it, so cells and stations meet by one
    grouping and never all with all. Cells get narrower towards the poles, where a point
    reaches more columns, and columns go on across the 180th meridian. The estimate is the mean of
    all points in reach, weighted by one over the squared distance.
    """
    columns = round(360 / CELL_DEGREES)
    rows = round(90 / CELL_DEGREES)
    lat, lon = F.col("latitude"), F.col("longitude")
    reach = REACH_KM / EARTH_KM
    # The widest difference in longitude within reach; all of them if the circle holds a pole.
    narrow = F.abs(F.radians(lat)) + reach < F.lit(math.pi / 2)
    width = F.when(narrow, F.degrees(F.asin(F.sin(F.lit(reach)) / F.cos(F.radians(lat)))) / CELL_DEGREES + 1)
    middle = F.floor(lon / CELL_DEGREES)
    half = F.coalesce(F.least(F.ceil(width), F.lit(columns // 2)), F.lit(columns // 2))
    # With all columns in reach, the last one would be the first one again.
    last = middle + F.when(half == columns // 2, half - 1).otherwise(half)
    height = int(reach * 180 / math.pi / CELL_DEGREES) + 1
    row = F.floor(lat / CELL_DEGREES)
    cells = station_points(readings) \
        .withColumn("cell_row", F.explode(F.sequence(F.greatest(row - height, F.lit(-rows)),
                                                     F.least(row + height, F.lit(rows - 1))))) \
        .withColumn("_col", F.explode(F.sequence(middle - half, last))) \
        .withColumn("cell_col", F.pmod(F.col("_col") + columns // 2, F.lit(columns)) - columns // 2)
    km = distance_km(lat, lon, (F.col("cell_row") + 0.5) * CELL_DEGREES, (F.col("cell_col") + 0.5) * CELL_DEGREES)
    near = cells.withColumn("_km", km).filter(F.col("_km") <= REACH_KM)
    weight = 1 / F.pow(F.greatest("_km", F.lit(LEAST_KM)), 2)
    return near.groupBy("day", "cell_row", "cell_col").agg(
        (F.sum(weight * F.col("no2")) / F.sum(weight)).alias("no2"), F.count_distinct("station_id").alias("stations"))
