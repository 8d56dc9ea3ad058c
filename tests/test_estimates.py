"""Approximate statistics against exact brute force, and models against their baselines."""

import math
import os
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from airsift.functions import calendar
from airsift.jobs import gold, models, reports


def test_weekly_percentiles_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.week_start, r.station_id): r for r in reports.approx_pm25_percentiles_weekly(spark, folder).collect()}
    silver = gold.normalize_readings(spark, folder).filter(F.col("pm25").isNotNull())
    values = defaultdict(list)
    for r in silver.select(calendar.week_start(calendar.reading_date(F.col("measured_at"))).alias("w"),
                           "station_id", "pm25").collect():
        values[(r.w, r.station_id)].append(r.pm25)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].readings == n
        for q, v in ((0.5, got[key].p50), (0.95, got[key].p95)):
            exact = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n, (key, q)


def test_distinct_stations_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.day: r for r in reports.approx_distinct_stations_daily(spark, folder).collect()}
    silver = gold.normalize_readings(spark, folder)
    exact = {r.day: r for r in silver.groupBy(F.to_date("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("station_id").alias("stations")).collect()}
    assert set(got) == set(exact)
    for day, e in exact.items():
        assert got[day].readings == e.readings
        assert abs(got[day].stations - e.stations) <= max(1, 0.05 * e.stations)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_status_classifier_beats_majority_label(spark, folder):
    from airsift.models import status

    scored = models.reported_status_classifier(spark, folder).cache()
    train = status.labelled(gold.normalize_readings(spark, folder)).filter(
        F.col("measured_at") < F.lit(models.SPLIT_AT))
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first()[0]
    n = scored.count()
    accuracy = scored.filter(F.col("actual") == F.col("predicted")).count() / n
    baseline = scored.filter(F.col("actual") == majority).count() / n
    assert n > 0 and accuracy >= baseline


def test_pm25_imputation_beats_training_median(spark, folder):
    from airsift.models import imputation

    scored = models.pm25_imputation_from_pm10(spark, folder).cache()
    train = imputation.usable(gold.normalize_readings(spark, folder)).filter(
        F.col("measured_at") < F.lit(models.SPLIT_AT))
    median = train.agg(F.median("pm25")).first()[0]
    mae = scored.agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.col("actual") - F.lit(median)))).first()[0]
    assert scored.filter(F.col("predicted") < 0).count() == 0 and mae < base


def test_no2_forecast_beats_persistence(spark, folder):
    f = models.next_hour_no2_forecast(spark, folder)
    row = f.agg(F.avg(F.abs(F.col("actual_no2") - F.col("predicted_no2"))).alias("model"),
                F.avg(F.abs(F.col("actual_no2") - F.col("last_hour_no2"))).alias("persistence")).first()
    assert row.model < row.persistence
    assert f.agg(F.min("hour_start")).first()[0] >= datetime(2026, 1, 20)
    # The hour after a station's last reading is forecast too.
    last = f.groupBy("station_id").agg(F.max_by("actual_no2", "hour_start").alias("actual"),
                                       F.max_by("predicted_no2", "hour_start").alias("predicted"))
    assert last.filter("actual IS NOT NULL OR predicted IS NULL").isEmpty()


def test_anomaly_scores_flag_far_values(spark, folder):
    a = models.sensor_anomaly_scores(spark, folder)
    flagged = a.filter("anomalous").agg(F.min("score")).first()[0]
    assert flagged is None or flagged > 3.5
    assert a.filter(F.col("score") < 0).count() == 0


def test_a_far_value_among_equal_ones_is_flagged(spark):
    from airsift.models.anomalies import anomaly_scores

    rows = spark.range(20).selectExpr(
        "1L AS station_id", "timestamp'2026-01-01 08:00:00' + make_interval(0, 0, 0, int(id)) AS measured_at",
        "CASE WHEN id = 7 THEN 90D ELSE 10D END AS no2",
        *[f"CAST(NULL AS DOUBLE) AS {p}" for p in ("so2", "o3", "co", "pm10", "pm25")])
    found = anomaly_scores(rows).collect()
    assert len(found) == 20 and [r.value for r in found if r.anomalous] == [90.0]
