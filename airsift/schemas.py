"""Column layouts of the bronze table, the silver view and the four gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The six pollutant columns, in the order the rollups report them.
POLLUTANTS = ("no2", "pm10", "pm25", "so2", "o3", "co")

# Bronze text fields (everything that is neither the id, the time, a pollutant nor geometry).
BRONZE_TEXT_FIELDS = (
    "fiwareid", "nombre", "direccion", "tipozona", "tipoemisio", "calidad_am",
    "parametros", "mediciones",
)
GEOMETRY_FIELDS = ("geo_shape", "geo_point_2d")

BRONZE_SCHEMA = T.StructType([
    T.StructField("objectid", T.LongType(), False),
    T.StructField("fiwareid", T.StringType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("direccion", T.StringType()),
    T.StructField("tipozona", T.StringType()),
    T.StructField("tipoemisio", T.StringType()),
    T.StructField("calidad_am", T.StringType()),
    T.StructField("fecha_carg", T.TimestampType()),
    T.StructField("parametros", T.StringType()),
    T.StructField("mediciones", T.StringType()),
    T.StructField("so2", T.DoubleType()),
    T.StructField("no2", T.DoubleType()),
    T.StructField("o3", T.DoubleType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("pm10", T.DoubleType()),
    T.StructField("pm25", T.DoubleType()),
    T.StructField("geo_shape", T.StringType()),
    T.StructField("geo_point_2d", T.StringType()),
])
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

# Lineage columns carried by records that come from landed files.
LINEAGE_COLUMNS = ("file_path", "line_no", "pos")

RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SILVER_COLUMNS = (
    "station_id", "fiware_id", "station_name", "city",
    "no2", "pm10", "pm25", "so2", "o3", "co",
    "reported_status", "address", "zone_type", "emission_type",
    "parameters", "measurements_text", "latitude", "longitude", "measured_at",
)

DETAIL_COLUMNS = (
    "measured_at", "hour_start", "day", "hour_of_day", "day_of_week",
    "station_id", "station_name", "city",
    "no2", "pm10", "pm25", "so2", "o3", "co",
    "reported_status", "pm25_band", "no2_band",
)
HOURLY_COLUMNS = (
    "hour_start", "city", "station_id", "station_name",
    "avg_no2", "avg_pm10", "avg_pm25", "avg_so2", "avg_o3", "avg_co", "reading_count",
)
DAILY_COLUMNS = (
    "day", "city", "station_id", "station_name",
    "avg_no2", "avg_pm10", "avg_pm25", "max_no2", "max_pm10", "reading_count",
)
WEEKLY_COLUMNS = (
    "week_start", "week_end", "week_number", "year", "station_id", "station_name", "city",
    "avg_no2", "avg_pm10", "avg_pm25", "avg_so2", "avg_o3", "avg_co",
    "max_pm25", "max_pm10", "max_no2", "min_pm25", "min_pm10", "min_no2",
    "reading_count", "days_with_data", "week_band",
)

# Stored column types of the gold tables.
MART_TYPES = {
    "detail": "measured_at timestamp, hour_start timestamp, day date, hour_of_day bigint, day_of_week bigint, "
              "station_id bigint, station_name string, city string, no2 double, pm10 double, pm25 double, so2 double, "
              "o3 double, co double, reported_status string, pm25_band string, no2_band string",
    "hourly": "hour_start timestamp, city string, station_id bigint, station_name string, avg_no2 double, "
              "avg_pm10 double, avg_pm25 double, avg_so2 double, avg_o3 double, avg_co double, reading_count bigint",
    "daily": "day date, city string, station_id bigint, station_name string, avg_no2 double, avg_pm10 double, "
             "avg_pm25 double, max_no2 double, max_pm10 double, reading_count bigint",
    "weekly": "week_start date, week_end date, week_number bigint, year bigint, station_id bigint, "
              "station_name string, city string, avg_no2 double, avg_pm10 double, avg_pm25 double, avg_so2 double, "
              "avg_o3 double, avg_co double, max_pm25 double, max_pm10 double, max_no2 double, min_pm25 double, "
              "min_pm10 double, min_no2 double, reading_count bigint, days_with_data bigint, week_band string",
    "pm25_alerts": "station_id bigint, measured_at timestamp, pm25 double, copies bigint",
}
