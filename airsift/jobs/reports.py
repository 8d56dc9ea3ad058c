"""Monitoring and quality jobs over bronze and the marts built from it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift import session
from airsift.functions import calendar
from airsift.operators import drift, episodes, exceedances, limits, maps, profiling, quality, rollups, stations
from airsift.operators import readings as R
from airsift.sources import tables

# The span the network's clocks should stay within; readings outside it are suspect.
PLAUSIBLE_FROM = "2025-11-16 00:00:00"
PLAUSIBLE_TO = "2026-02-15 00:00:00"
# Reference time for freshness: the end of the monitored span.
FRESHNESS_AS_OF = "2026-02-15 00:00:00"


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.bronze(spark, data_dir)


def _silver(spark, data_dir, city=R.DEFAULT_CITY):
    return R.normalize_readings(_bronze(spark, data_dir), city)


def _detail(spark, data_dir, city=R.DEFAULT_CITY):
    return R.reading_detail(_silver(spark, data_dir, city))


def run_mart_quality_checks(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    """The seventeen assertions on freshly built daily and hourly tables."""
    s = _silver(spark, data_dir, city)
    return quality.run_mart_checks(rollups.daily_rollup(s), rollups.hourly_rollup(s), city)


def check_not_null_marts(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    s = _silver(spark, data_dir, city)
    keys = ("city", "station_id", "station_name", "reading_count")
    return quality.null_counts(rollups.daily_rollup(s), "daily", ("day",) + keys).unionByName(
        quality.null_counts(rollups.hourly_rollup(s), "hourly", ("hour_start",) + keys))


def check_unique_marts(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    s = _silver(spark, data_dir, city)
    return quality.duplicate_keys(rollups.daily_rollup(s), rollups.hourly_rollup(s))


def check_status_labels(spark: SparkSession, data_dir: str,
                        accepted: tuple = quality.ACCEPTED_STATUS_LABELS) -> DataFrame:
    return quality.check_accepted_values(_bronze(spark, data_dir).select("calidad_am"), "calidad_am", accepted)


def check_range_means(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    return quality.range_violations(rollups.daily_rollup(_silver(spark, data_dir, city)))


def reading_range_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.reading_range_outliers(_silver(spark, data_dir))


def duplicate_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_reading_report(_bronze(spark, data_dir))


def dedup_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dedup_bronze(_bronze(spark, data_dir))


def station_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.station_name_changes(_bronze(spark, data_dir))


def clock_outliers(spark: SparkSession, data_dir: str, start: str = PLAUSIBLE_FROM,
                   end: str = PLAUSIBLE_TO) -> DataFrame:
    return profiling.clock_outliers(_bronze(spark, data_dir), start, end)


def station_freshness(spark: SparkSession, data_dir: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    return profiling.station_freshness(_bronze(spark, data_dir), as_of)


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sensor_coverage(_bronze(spark, data_dir))


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.station_coordinates(_silver(spark, data_dir))


def reading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.reading_calendar(_silver(spark, data_dir))


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hourly_completeness(_silver(spark, data_dir))


def daily_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.daily_band_counts(_detail(spark, data_dir))


def monthly_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.monthly_band_mix(_detail(spark, data_dir))


def status_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.status_band_crosstab(_detail(spark, data_dir))


def approx_pm25_percentiles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_pm25_percentiles_weekly(_silver(spark, data_dir))


def approx_distinct_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_stations_daily(_silver(spark, data_dir))


def new_year_week_splits(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    """Weekly merge keys (week start, station) holding more than one weekly row."""
    weekly = rollups.weekly_rollup(_silver(spark, data_dir, city))
    out = weekly.groupBy("week_start", "station_id").agg(
        F.count(F.lit(1)).alias("weekly_rows"),
        F.count_distinct("year").alias("years"),
        F.count_distinct("station_name").alias("names"))
    return out.filter(F.col("weekly_rows") > 1)


def station_daily_exceedances(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    """Station days whose daily mean PM2.5 or NO2 is above its 24-hour guideline level."""
    return exceedances.daily_exceedances(rollups.daily_rollup(_silver(spark, data_dir, city)))


def _plausible(readings: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Readings stamped from ``start`` to ``end``; a clock reset or set ahead falls outside.

    A limit that isn't given follows from the dates on which the network usually reports.
    """
    t = F.col("measured_at")
    if start is None or end is None:
        span = profiling.usual_span(readings)
        if span is None:
            return readings
        readings = readings.filter((t >= calendar.utc(span[0])) & (t < calendar.utc(span[1] + timedelta(days=1))))
    if start is not None:
        readings = readings.filter(t >= F.lit(start).cast("timestamp"))
    return readings if end is None else readings.filter(t <= F.lit(end).cast("timestamp"))


def reading_gaps(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Runs of hours without readings between each station's readings (sensor outages), by
    readings stamped from ``start`` to ``end``."""
    return exceedances.reading_gaps(_plausible(_silver(spark, data_dir), start, end))


def weekly_band_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's weekly PM2.5 class beside the previous week's, flagging worsening."""
    return exceedances.weekly_band_trend(_silver(spark, data_dir))


def pollutant_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of reporting hours in which a station's sensor for one pollutant was silent."""
    return exceedances.pollutant_gaps(_silver(spark, data_dir))


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means per station, days with data, and shares of days above the guidelines."""
    return exceedances.monthly_station_summary(_silver(spark, data_dir))


def station_rank_by_exposure(spark: SparkSession, data_dir: str, top: int = 5, start: str | None = None,
                             end: str | None = None) -> DataFrame:
    """Top stations per month by days above the daily PM2.5 guideline (hotspot report), by
    readings stamped from ``start`` to ``end``."""
    return exceedances.exposure_ranking(_plausible(_silver(spark, data_dir), start, end), top)


def build_station_history(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Versions of each station's attributes with the period in which they held, by readings
    stamped from ``start`` to ``end``."""
    return stations.station_history(_plausible(_silver(spark, data_dir), start, end))


def daily_no2_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated NO2 per day for every grid cell near a station."""
    return maps.daily_no2_map(_silver(spark, data_dir))


def hourly_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's hourly air-quality level and the pollutant behind it."""
    return limits.hourly_index(_silver(spark, data_dir))


def annual_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each station kept the yearly limit values, rule by rule."""
    return limits.annual_limits(_silver(spark, data_dir))


def sensor_drift_report(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Trend of each sensor's gap to the other stations, by readings stamped from ``start`` to ``end``."""
    return drift.sensor_drift(_plausible(_silver(spark, data_dir), start, end))


def track_pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of high PM2.5 across neighbouring stations and successive days."""
    return episodes.pollution_episodes(_silver(spark, data_dir))
