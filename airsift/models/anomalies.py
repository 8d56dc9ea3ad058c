"""Robust anomaly scores: how far a reading lies from its station's usual level at that hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.schemas import POLLUTANTS

# Scale that makes the median absolute deviation estimate a normal standard deviation.
MAD_SCALE = 1.4826
# The same for the mean absolute deviation, used where over half the values are equal.
MEAN_SCALE = 1.2533
# Robust z above which a reading is flagged.
FLAG_AT = 3.5


def anomaly_scores(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per reading and pollutant: the robust z-score against (station, hour of day, pollutant).

    The baseline is the median and the median absolute deviation of the group, each from
    ``percentile_approx`` (a bounded sketch per group, so a station with a tenth of all
    rows costs no more memory than any other). Where that deviation is zero, the mean one
    takes its place, so a far value among equal ones is flagged too. Pollutants stay side by
    side until the end; baselines are one row per station and hour of day.
    """
    key = ["station_id", "hour_of_day"]
    wide = readings.select("station_id", "measured_at", F.hour("measured_at").alias("hour_of_day"), *POLLUTANTS)
    medians = wide.groupBy(*key).agg(
        *[F.percentile_approx(p, 0.5, accuracy).alias(f"{p}_median") for p in POLLUTANTS])
    centred = wide.join(medians, key)
    away = {p: F.abs(F.col(p) - F.col(f"{p}_median")) for p in POLLUTANTS}
    spreads = centred.groupBy(*key).agg(
        *[F.percentile_approx(away[p], 0.5, accuracy).alias(f"{p}_mad") for p in POLLUTANTS],
        *[F.avg(away[p]).alias(f"{p}_mean") for p in POLLUTANTS])
    stacked = ", ".join(f"'{p}', {p}, {p}_median, {p}_mad, {p}_mean" for p in POLLUTANTS)
    scored = centred.join(spreads, key).selectExpr(
        "station_id", "measured_at", f"stack({len(POLLUTANTS)}, {stacked}) AS "
        "(pollutant, value, baseline_median, baseline_mad, mean_away)").filter(F.col("value").isNotNull())
    spread = F.when(F.col("baseline_mad") > 0, F.col("baseline_mad") * MAD_SCALE) \
        .otherwise(F.col("mean_away") * MEAN_SCALE)
    score = F.when(spread > 0, F.abs(F.col("value") - F.col("baseline_median")) / spread) \
        .when(F.col("value") == F.col("baseline_median"), F.lit(0.0))
    return scored.select("station_id", "measured_at", "pollutant", "value", "baseline_median", "baseline_mad",
                         score.alias("score"), F.coalesce(score > FLAG_AT, F.lit(False)).alias("anomalous"))
