"""Estimating PM2.5 from PM10 and the other readings, to fill gaps where the sensor is missing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions import calendar
from airsift.models.features import category_indexers, pollutant_features, with_known_categories

OTHER_POLLUTANTS = ("no2", "so2", "o3", "co")


def usable(readings: DataFrame) -> DataFrame:
    """Readings with non-negative PM10 and PM2.5."""
    return readings.filter((F.col("pm10") >= 0) & (F.col("pm25") >= 0))


def _features(df: DataFrame):
    df = with_known_categories(df, ("zone_type",)).withColumn("hour_of_day", F.hour("measured_at").cast("double")) \
        .withColumn("station", F.col("station_id").cast("double"))
    df, feats = pollutant_features(df, OTHER_POLLUTANTS)
    return df, ["pm10", "station", "hour_of_day", "i_zone_type"] + feats


def pm25_model(train: DataFrame, iterations: int = 60, depth: int = 5, seed: int = 7):
    """Fit a gradient-boosted regressor of PM2.5 (absolute-error loss) on ``train`` readings."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    df, feats = _features(train)
    stages = category_indexers(("zone_type",)) + [
        VectorAssembler(inputCols=feats, outputCol="features"),
        GBTRegressor(labelCol="pm25", featuresCol="features", maxIter=iterations, maxDepth=depth,
                     lossType="absolute", seed=seed, maxBins=64),
    ]
    return Pipeline(stages=stages).fit(df)


def impute_pm25(model, readings: DataFrame) -> DataFrame:
    """Readings with ``predicted`` PM2.5 (never negative)."""
    df, _ = _features(readings)
    return model.transform(df).withColumn("predicted", F.greatest(F.col("prediction"), F.lit(0.0)))


def pm25_imputation(readings: DataFrame, split_at: datetime) -> DataFrame:
    """Train before ``split_at``, score later usable readings: station_id, measured_at, actual, predicted."""
    data = usable(readings)
    cut = calendar.utc(split_at)
    model = pm25_model(data.filter(F.col("measured_at") < cut))
    scored = impute_pm25(model, data.filter(F.col("measured_at") >= cut))
    return scored.select("station_id", "measured_at", F.col("pm25").alias("actual"), "predicted")
