"""Predicting the API's reported air-quality status from the readings themselves."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.functions import calendar
from airsift.models.features import category_indexers, pollutant_features, with_known_categories
from airsift.operators.profiling import normalized_status
from airsift.schemas import POLLUTANTS

# Status labels the API reports, in lower case.
STATUS_LABELS = ("good", "fair", "moderate", "poor", "very poor", "extremely poor")
CATEGORIES = ("zone_type", "emission_type")


def labelled(readings: DataFrame) -> DataFrame:
    """Silver readings whose reported status is one of the known labels (``label`` column)."""
    status = normalized_status(F.col("reported_status"))
    return readings.withColumn("label", status).filter(F.col("label").isin(*STATUS_LABELS))


def status_classifier(readings: DataFrame, split_at: datetime, trees: int = 40, depth: int = 8,
                      seed: int = 7) -> DataFrame:
    """Train a random forest on readings before ``split_at``; predict the status of later ones.

    Returns station_id, measured_at, actual, predicted for every labelled later reading.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    data = with_known_categories(labelled(readings), CATEGORIES)
    data, feats = pollutant_features(data, POLLUTANTS)
    cut = calendar.utc(split_at)
    train = data.filter(F.col("measured_at") < cut)
    test = data.filter(F.col("measured_at") >= cut)
    label_ix = StringIndexer(inputCol="label", outputCol="y").fit(train)
    stages = category_indexers(CATEGORIES) + [
        label_ix,
        VectorAssembler(inputCols=feats + [f"i_{c}" for c in CATEGORIES], outputCol="features"),
        RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=trees, maxDepth=depth,
                               seed=seed, maxBins=64),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=label_ix.labels),
    ]
    model = Pipeline(stages=stages).fit(train)
    # Later readings may carry a label unseen in training; index them without failing.
    label_ix.setHandleInvalid("keep")
    return model.transform(test).select("station_id", "measured_at", F.col("label").alias("actual"), "predicted")
