"""The silver view and the classified detail rows.

Silver is bronze renamed to English columns, with the city added, coordinates taken
out of ``geo_point_2d`` and untimed rows dropped. It is a lazy projection and filter,
so Catalyst inlines it into every query and prunes the columns each one needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions import bands, calendar
from airsift.functions.geo import coordinate_of
from airsift.functions.jsonvalues import parse
from airsift.schemas import DETAIL_COLUMNS, SILVER_COLUMNS

# The city the network reports for; a parameter of every job.
DEFAULT_CITY = "Valencia"

# Bronze column -> silver column.
SILVER_RENAMES = {
    "objectid": "station_id",
    "fiwareid": "fiware_id",
    "nombre": "station_name",
    "calidad_am": "reported_status",
    "direccion": "address",
    "tipozona": "zone_type",
    "tipoemisio": "emission_type",
    "parametros": "parameters",
    "mediciones": "measurements_text",
    "fecha_carg": "measured_at",
}


def normalize_readings(bronze: DataFrame, city: str | None = DEFAULT_CITY) -> DataFrame:
    """Silver readings: renamed, city added, coordinates extracted, untimed rows dropped.

    With ``city=None`` the bronze rows carry their own ``city`` column (several cities).
    """
    cols = {silver: F.col(b) for b, silver in SILVER_RENAMES.items()}
    cols.update({p: F.col(p) for p in ("no2", "pm10", "pm25", "so2", "o3", "co")})
    cols["city"] = F.col("city") if city is None else F.lit(city)
    # The point is parsed once; both coordinates read from the parsed value.
    cols["latitude"] = coordinate_of(F.col("_geo"), "lat")
    cols["longitude"] = coordinate_of(F.col("_geo"), "lon")
    timed = bronze.filter(F.col("fecha_carg").isNotNull()).withColumn("_geo", parse(F.col("geo_point_2d")))
    return timed.select(*[cols[c].alias(c) for c in SILVER_COLUMNS])


def reading_detail(readings: DataFrame) -> DataFrame:
    """Every silver reading with hour, date, hour of day, day of week and severity bands."""
    t = F.col("measured_at")
    d = calendar.reading_date(t)
    cols = {
        "hour_start": calendar.hour_start(t),
        "day": d,
        "hour_of_day": calendar.hour_of_day(t),
        "day_of_week": calendar.day_of_week(d),
        "pm25_band": bands.pm25_band(F.col("pm25")),
        "no2_band": bands.no2_band(F.col("no2")),
    }
    return readings.select(*[(cols[c].alias(c) if c in cols else F.col(c)) for c in DETAIL_COLUMNS])


def silver_sql(city: str = DEFAULT_CITY) -> str:
    """Reference SQL of the silver view over a ``bronze_readings`` relation."""
    return f"""
SELECT objectid AS station_id, fiwareid AS fiware_id, nombre AS station_name, '{city}' AS city,
  no2, pm10, pm25, so2, o3, co, calidad_am AS reported_status, direccion AS address,
  tipozona AS zone_type, tipoemisio AS emission_type, parametros AS parameters,
  mediciones AS measurements_text,
  CASE WHEN json_type(try(geo_point_2d::JSON), '$.lat') IN ('BIGINT','UBIGINT','DOUBLE','VARCHAR')
       THEN TRY_CAST(json_extract_string(try(geo_point_2d::JSON), '$.lat') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(try(geo_point_2d::JSON), '$.lon') IN ('BIGINT','UBIGINT','DOUBLE','VARCHAR')
       THEN TRY_CAST(json_extract_string(try(geo_point_2d::JSON), '$.lon') AS DOUBLE) END AS longitude,
  fecha_carg AS measured_at
FROM bronze_readings WHERE fecha_carg IS NOT NULL"""


NORMALIZE_READINGS_SQL = silver_sql()

DETAIL_SQL = f"""
WITH s AS ({NORMALIZE_READINGS_SQL}), u AS (SELECT *, measured_at AT TIME ZONE 'UTC' AS t FROM s)
SELECT measured_at, date_trunc('hour', t) AT TIME ZONE 'UTC' AS hour_start, CAST(t AS DATE) AS day,
  CAST(hour(t) AS BIGINT) AS hour_of_day, CAST(dayofweek(t) + 1 AS BIGINT) AS day_of_week,
  station_id, station_name, city, no2, pm10, pm25, so2, o3, co, reported_status,
  {bands.band_sql('pm25', bands.PM25_BANDS, bands.PM25_TOP)} AS pm25_band,
  {bands.band_sql('no2', bands.NO2_BANDS, bands.NO2_TOP)} AS no2_band
FROM u"""


def publish_silver_view(bronze: DataFrame, city: str | None = DEFAULT_CITY, name: str = "readings") -> DataFrame:
    """Register silver as a temporary view (unmaterialized: every query inlines it)."""
    silver = normalize_readings(bronze, city)
    silver.createOrReplaceTempView(name)
    return silver
