"""Next-hour NO2 forecasts per station from its recent hourly means."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions import calendar
from airsift.operators import rollups

# Hours back whose mean NO2 feeds the forecast.
LAGS = (1, 2, 3, 24)


def hourly_no2(readings: DataFrame) -> DataFrame:
    """Mean NO2 per station and hour (station names merged): station_id, hour_start, no2."""
    return rollups.hourly_rollup(readings).groupBy("station_id", "hour_start").agg(F.avg("avg_no2").alias("no2")) \
        .filter(F.col("no2").isNotNull())


def lagged(series: DataFrame) -> DataFrame:
    """The hour after each station-hour, with its own mean and those of the lag hours (NULL
    where an hour has no data, as in the hour after a station's last reading).

    Lags are equi-joins on (station, hour - k), so gaps in a series never shift values, and
    the series (stations x hours) is small next to the readings.
    """
    following = series.select("station_id", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"))
    out = following.join(series, ["station_id", "hour_start"], "left") \
        .withColumn("hour_of_day", F.hour("hour_start").cast("double"))
    for k in LAGS:
        shifted = series.select("station_id", (F.col("hour_start") + F.expr(f"INTERVAL {k} HOURS")).alias("hour_start"),
                                F.col("no2").alias(f"lag_{k}"))
        out = out.join(shifted, ["station_id", "hour_start"], "left")
    return out


def no2_forecast(readings: DataFrame, split_at: datetime, seed: int = 7) -> DataFrame:
    """Forecast each station-hour from ``split_at`` on with a model fitted on earlier hours.

    Returns station_id, hour_start (the forecast hour), predicted_no2, actual_no2 and
    last_hour_no2 (the persistence forecast, for comparison). Every hour that follows one with
    readings is forecast; ``actual_no2`` is NULL where nothing was read yet.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    data = lagged(hourly_no2(readings)).filter(F.col("lag_1").isNotNull())
    for k in LAGS[1:]:
        data = data.withColumn(f"lag_{k}", F.coalesce(F.col(f"lag_{k}"), F.col("lag_1")))
    feats = [f"lag_{k}" for k in LAGS] + ["hour_of_day"]
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(data)
    cut = calendar.utc(split_at)
    model = GBTRegressor(labelCol="no2", featuresCol="features", maxIter=40, maxDepth=4, seed=seed) \
        .fit(data.filter((F.col("hour_start") < cut) & F.col("no2").isNotNull()))
    scored = model.transform(data.filter(F.col("hour_start") >= cut))
    return scored.select("station_id", "hour_start", F.col("prediction").alias("predicted_no2"),
                         F.col("no2").alias("actual_no2"), F.col("lag_1").alias("last_hour_no2"))
