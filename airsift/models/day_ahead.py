"""Day-ahead NO2 forecasts per station and hour, each from the readings before its day only."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions import calendar
from airsift.functions.rounding import finite

# Days before the forecast day that it is made from.
HISTORY_DAYS = 7
# Share of the last day's departure from the station's usual level that is expected to go on.
CARRY_OVER = 0.5


def hourly_means(readings: DataFrame) -> DataFrame:
    """Unrounded mean of the known NO2 per station and hour; NULL, NaN and infinite values are unknown."""
    return readings.filter(finite(F.col("no2")).isNotNull()) \
        .groupBy("station_id", calendar.hour_start(F.col("measured_at")).alias("hour_start")) \
        .agg(F.avg("no2").alias("no2"))


def day_ahead_forecast(readings: DataFrame, first: date, last: date) -> DataFrame:
    """Mean NO2 of every hour of the days ``first`` to ``last``: station_id, hour_start, predicted, actual.

    A station is forecast if it had known NO2 in the seven days before. An hour's forecast is the
    median of that hour over those days, moved by part of the last day's departure from the
    week's median. Each hourly mean is handed to the days it helps to forecast, so nothing of
    a day or after it can reach its own forecast. ``actual`` is NULL where nothing was read yet.
    """
    lo, hi = calendar.utc(first - timedelta(days=HISTORY_DAYS)), calendar.utc(last + timedelta(days=1))
    series = hourly_means(readings.filter((F.col("measured_at") >= lo) & (F.col("measured_at") < hi)))
    age = F.explode(F.sequence(F.lit(1), F.lit(HISTORY_DAYS)))
    history = series.select("station_id", "no2", F.hour("hour_start").alias("hour"), F.to_date("hour_start").alias("of"),
                            age.alias("age")).withColumn("day", F.date_add("of", F.col("age"))) \
        .filter(F.col("day").between(F.lit(first), F.lit(last)))
    level = history.groupBy("station_id", "day").agg(
        F.median("no2").alias("level"), F.median(F.when(F.col("age") == 1, F.col("no2"))).alias("last_day"))
    same_hour = history.groupBy("station_id", "day", "hour").agg(F.median("no2").alias("usual"))
    hours = level.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))) \
        .join(same_hour, ["station_id", "day", "hour"], "left")
    shift = CARRY_OVER * (F.coalesce("last_day", "level") - F.col("level"))
    predicted = F.greatest(F.coalesce("usual", "level") + shift, F.lit(0.0))
    start = F.col("day").cast("timestamp") + F.make_interval(hours=F.col("hour"))
    return hours.select("station_id", start.alias("hour_start"), predicted.alias("predicted")) \
        .join(series.withColumnRenamed("no2", "actual"), ["station_id", "hour_start"], "left")
