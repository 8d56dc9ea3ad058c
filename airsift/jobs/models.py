"""Model jobs: status classification, PM2.5 imputation, NO2 forecasts, anomaly scores."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airsift import session
from airsift.models import anomalies, day_ahead, forecast, imputation, status
from airsift.operators import profiling
from airsift.operators import readings as R
from airsift.sources import tables

# Readings before this instant train the models; later ones score them.
SPLIT_AT = datetime(2026, 1, 20)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return R.normalize_readings(tables.bronze(spark, data_dir))


def reported_status_classifier(spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT) -> DataFrame:
    return status.status_classifier(_silver(spark, data_dir), split_at)


def pm25_imputation_from_pm10(spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT) -> DataFrame:
    return imputation.pm25_imputation(_silver(spark, data_dir), split_at)


def next_hour_no2_forecast(spark: SparkSession, data_dir: str, split_at: datetime = SPLIT_AT) -> DataFrame:
    return forecast.no2_forecast(_silver(spark, data_dir), split_at)


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_scores(_silver(spark, data_dir))


def day_ahead_no2_forecast(spark: SparkSession, data_dir: str, first: date | None = None,
                           last: date | None = None) -> DataFrame:
    """Hourly NO2 forecasts for the days ``first`` to ``last``, by default the last two weeks with
    readings and the day after them."""
    silver = _silver(spark, data_dir)
    if first is None or last is None:
        _, latest = profiling.usual_span(silver) or (None, date.today())
        last = last or latest + timedelta(days=1)
        first = first or last - timedelta(days=14)
    return day_ahead.day_ahead_forecast(silver, first, last)
