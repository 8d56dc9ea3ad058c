"""Jobs over the silver view: detail rows and the three rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airsift import session
from airsift.operators import readings as R
from airsift.operators import rollups
from airsift.sources import tables


def silver(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    session.prepare(spark)
    return R.normalize_readings(tables.bronze(spark, data_dir), city)


def normalize_readings(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    """The silver view of bronze."""
    return silver(spark, data_dir, city)


def reading_detail(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    """Every silver reading classified into PM2.5 and NO2 bands, with calendar columns."""
    return R.reading_detail(silver(spark, data_dir, city))


def hourly_rollup(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    return rollups.hourly_rollup(silver(spark, data_dir, city))


def daily_rollup(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    return rollups.daily_rollup(silver(spark, data_dir, city))


def weekly_rollup(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    return rollups.weekly_rollup(silver(spark, data_dir, city))
