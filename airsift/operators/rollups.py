"""Hourly, daily and weekly statistics per station, each straight from silver readings.

Each rollup is one ``groupBy`` with partial aggregation before the shuffle, so only one
row per group and map task crosses the network. A daily mean is the mean of readings,
not of hourly means. Station name is a group column, so a rename inside a period gives
one row per name; city is a group column too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions import bands, calendar
from airsift.functions.rounding import finite, round2, rounded_max, rounded_mean, rounded_mean_sql, rounded_min, round2_sql
from airsift.operators.readings import NORMALIZE_READINGS_SQL
from airsift.schemas import DAILY_COLUMNS, HOURLY_COLUMNS, POLLUTANTS, WEEKLY_COLUMNS


def reading_count():
    """All rows of the group, duplicates and all-NULL rows included."""
    return F.count(F.lit(1)).alias("reading_count")


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Per hour, city, station id and name: rounded means of the six pollutants, row count."""
    keyed = readings.select(
        calendar.hour_start(F.col("measured_at")).alias("hour_start"),
        "city", "station_id", "station_name", *POLLUTANTS,
    )
    out = keyed.groupBy("hour_start", "city", "station_id", "station_name").agg(
        *[rounded_mean(F.col(p)).alias(f"avg_{p}") for p in POLLUTANTS], reading_count(),
    )
    return out.select(*HOURLY_COLUMNS)


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Per day, city, station id and name: means of NO2, PM10, PM2.5, peaks of NO2, PM10, count."""
    keyed = readings.select(
        calendar.reading_date(F.col("measured_at")).alias("day"),
        "city", "station_id", "station_name", "no2", "pm10", "pm25",
    )
    out = keyed.groupBy("day", "city", "station_id", "station_name").agg(
        rounded_mean(F.col("no2")).alias("avg_no2"),
        rounded_mean(F.col("pm10")).alias("avg_pm10"),
        rounded_mean(F.col("pm25")).alias("avg_pm25"),
        rounded_max(F.col("no2")).alias("max_no2"),
        rounded_max(F.col("pm10")).alias("max_pm10"),
        reading_count(),
    )
    return out.select(*DAILY_COLUMNS)


def days_with_data(day_of_week_column: str):
    """Distinct dates in a Sunday-based week, counted without a second shuffle.

    Within one week each date has its own day of week, so OR-ing one bit per day of week
    and counting the bits equals ``count(DISTINCT date)``.
    """
    return F.expr(f"CAST(bit_count(bit_or(shiftleft(1, {day_of_week_column}))) AS BIGINT)")


def weekly_rollup(readings: DataFrame) -> DataFrame:
    """Per Sunday-based week, week number, year, station and city: means, extremes, counts, band.

    Week number and year are group keys, so a week crossing New Year yields two rows.
    """
    d = calendar.reading_date(F.col("measured_at"))
    keyed = readings.select(
        calendar.week_start(d).alias("week_start"),
        calendar.week_end(d).alias("week_end"),
        calendar.week_number(d).alias("week_number"),
        calendar.year_of(d).alias("year"),
        F.dayofweek(d).alias("_dow"),
        "station_id", "station_name", "city", *POLLUTANTS,
    )
    out = keyed.groupBy(
        "week_start", "week_end", "week_number", "year", "station_id", "station_name", "city"
    ).agg(
        *[rounded_mean(F.col(p)).alias(f"avg_{p}") for p in POLLUTANTS],
        rounded_max(F.col("pm25")).alias("max_pm25"),
        rounded_max(F.col("pm10")).alias("max_pm10"),
        rounded_max(F.col("no2")).alias("max_no2"),
        rounded_min(F.col("pm25")).alias("min_pm25"),
        rounded_min(F.col("pm10")).alias("min_pm10"),
        rounded_min(F.col("no2")).alias("min_no2"),
        reading_count(),
        days_with_data("_dow").alias("days_with_data"),
        bands.week_band(exact_mean(F.col("pm25"))).alias("week_band"),
    )
    return out.select(*WEEKLY_COLUMNS)


def exact_mean(x):
    """Unrounded mean of the non-NULL values, exact in decimal so band bounds compare exactly."""
    d = x.try_cast("decimal(18,6)")
    return F.sum(d) / F.count(d)


# Rollups from exact hourly partials.
#
# A full build needs hourly, daily and weekly rows from the same readings. Rather than
# scan silver three times, one aggregation keeps per (hour, city, station, name) the
# exact decimal sum, count, maximum and minimum of each pollutant; the three tables are
# then finished from those partials (sums of sums), which gives the same values as
# aggregating readings directly, over a table the size of the hourly one.

def hourly_partials(readings: DataFrame) -> DataFrame:
    """Exact per-hour partial aggregates of every pollutant, per station and name."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for p in POLLUTANTS:
        d = F.col(p).try_cast("decimal(18,6)")
        aggs += [F.sum(d).alias(f"s_{p}"), F.count(d).alias(f"n_{p}"),
                 F.max(finite(F.col(p))).alias(f"mx_{p}"), F.min(finite(F.col(p))).alias(f"mn_{p}")]
    keyed = readings.select(calendar.hour_start(F.col("measured_at")).alias("hour_start"),
                            "city", "station_id", "station_name", *POLLUTANTS)
    return keyed.groupBy("hour_start", "city", "station_id", "station_name").agg(*aggs)


def merged_partials(partials: DataFrame) -> DataFrame:
    """One row per group from partials of several batches of readings."""
    aggs = [F.sum("rows").alias("rows")]
    for p in POLLUTANTS:
        aggs += [F.sum(f"s_{p}").cast("decimal(28,6)").alias(f"s_{p}"), F.sum(f"n_{p}").alias(f"n_{p}"),
                 F.max(f"mx_{p}").alias(f"mx_{p}"), F.min(f"mn_{p}").alias(f"mn_{p}")]
    return partials.groupBy("hour_start", "city", "station_id", "station_name").agg(*aggs)


def _mean_of_partials(p: str):
    return F.round(F.sum(f"s_{p}") / F.sum(f"n_{p}"), 2).cast("double")


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    out = partials.select(
        "hour_start", "city", "station_id", "station_name",
        *[F.round(F.col(f"s_{p}") / F.col(f"n_{p}"), 2).cast("double").alias(f"avg_{p}") for p in POLLUTANTS],
        F.col("rows").alias("reading_count"))
    return out.select(*HOURLY_COLUMNS)


def daily_from_partials(partials: DataFrame) -> DataFrame:
    keyed = partials.withColumn("day", F.to_date("hour_start"))
    out = keyed.groupBy("day", "city", "station_id", "station_name").agg(
        _mean_of_partials("no2").alias("avg_no2"), _mean_of_partials("pm10").alias("avg_pm10"),
        _mean_of_partials("pm25").alias("avg_pm25"),
        round2(F.max("mx_no2")).alias("max_no2"), round2(F.max("mx_pm10")).alias("max_pm10"),
        F.sum("rows").cast("bigint").alias("reading_count"))
    return out.select(*DAILY_COLUMNS)


def weekly_from_partials(partials: DataFrame) -> DataFrame:
    d = F.to_date("hour_start")
    keyed = partials.select(
        "*", calendar.week_start(d).alias("week_start"), calendar.week_end(d).alias("week_end"),
        calendar.week_number(d).alias("week_number"), calendar.year_of(d).alias("year"), F.dayofweek(d).alias("_dow"))
    out = keyed.groupBy("week_start", "week_end", "week_number", "year", "station_id", "station_name", "city").agg(
        *[_mean_of_partials(p).alias(f"avg_{p}") for p in POLLUTANTS],
        round2(F.max("mx_pm25")).alias("max_pm25"), round2(F.max("mx_pm10")).alias("max_pm10"),
        round2(F.max("mx_no2")).alias("max_no2"), round2(F.min("mn_pm25")).alias("min_pm25"),
        round2(F.min("mn_pm10")).alias("min_pm10"), round2(F.min("mn_no2")).alias("min_no2"),
        F.sum("rows").cast("bigint").alias("reading_count"),
        days_with_data("_dow").alias("days_with_data"),
        bands.week_band(F.sum("s_pm25") / F.sum("n_pm25")).alias("week_band"))
    return out.select(*WEEKLY_COLUMNS)


def _means_sql(pollutants) -> str:
    return ",\n  ".join(f"{rounded_mean_sql(p)} AS avg_{p}" for p in pollutants)


def hourly_sql(source: str) -> str:
    return f"""
SELECT date_trunc('hour', measured_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, city,
  station_id, station_name,
  {_means_sql(POLLUTANTS)},
  count(*) AS reading_count
FROM ({source}) s GROUP BY ALL"""


def daily_sql(source: str) -> str:
    return f"""
SELECT CAST(measured_at AT TIME ZONE 'UTC' AS DATE) AS day, city, station_id, station_name,
  {_means_sql(('no2', 'pm10', 'pm25'))},
  {round2_sql('max(no2)')} AS max_no2, {round2_sql('max(pm10)')} AS max_pm10,
  count(*) AS reading_count
FROM ({source}) s GROUP BY ALL"""


def weekly_sql(source: str) -> str:
    return f"""
WITH s AS (SELECT *, CAST(measured_at AT TIME ZONE 'UTC' AS DATE) AS d FROM ({source}) x)
SELECT CAST(d - dayofweek(d) * INTERVAL 1 DAY AS DATE) AS week_start,
  CAST(d - dayofweek(d) * INTERVAL 1 DAY + INTERVAL 6 DAY AS DATE) AS week_end,
  CAST(strftime(d, '%U') AS BIGINT) AS week_number, CAST(year(d) AS BIGINT) AS year,
  station_id, station_name, city,
  {_means_sql(POLLUTANTS)},
  {round2_sql('max(pm25)')} AS max_pm25, {round2_sql('max(pm10)')} AS max_pm10,
  {round2_sql('max(no2)')} AS max_no2, {round2_sql('min(pm25)')} AS min_pm25,
  {round2_sql('min(pm10)')} AS min_pm10, {round2_sql('min(no2)')} AS min_no2,
  count(*) AS reading_count, count(DISTINCT d) AS days_with_data,
  {bands.band_sql('(sum(CAST(pm25 AS DECIMAL(18,6))) / count(pm25))', bands.WEEK_BANDS, bands.WEEK_TOP)} AS week_band
FROM s GROUP BY ALL"""


HOURLY_ROLLUP_SQL = hourly_sql(NORMALIZE_READINGS_SQL)
DAILY_ROLLUP_SQL = daily_sql(NORMALIZE_READINGS_SQL)
WEEKLY_ROLLUP_SQL = weekly_sql(NORMALIZE_READINGS_SQL)

NEW_YEAR_WEEK_SPLITS_SQL = f"""
WITH w AS ({WEEKLY_ROLLUP_SQL})
SELECT week_start, station_id, count(*) AS weekly_rows, count(DISTINCT year) AS years,
  count(DISTINCT station_name) AS names FROM w GROUP BY 1, 2 HAVING count(*) > 1"""
