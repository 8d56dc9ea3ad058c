"""Cursors, slices, keyed upserts on storage, backfills and the hourly-schedule replay."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from airsift.operators import incremental as I
from airsift.operators import readings as R
from airsift.operators import rollups
from airsift.sources import tables


def _readings(spark, rows):
    # Made-up readings: (station, time, pm25).
    return spark.createDataFrame(
        [(s, "S%d" % s, "Valencia", datetime.fromisoformat(t), None, None, v, None, None, None) for s, t, v in rows],
        "station_id bigint, station_name string, city string, measured_at timestamp, no2 double, pm10 double, "
        "pm25 double, so2 double, o3 double, co double")


def test_detail_and_hour_cursors(spark):
    r = _readings(spark, [(1, t, 1.0) for t in ("2024-01-10 09:30:00", "2024-01-10 10:00:00",
                                                 "2024-01-10 10:20:00", "2024-01-10 11:00:00")])
    cursor = datetime(2024, 1, 10, 10)
    detail = sorted(x.measured_at.minute + 60 * x.measured_at.hour for x in I.after_last_reading(r, cursor).collect())
    hourly = [x.measured_at for x in I.after_last_hour(r, cursor).collect()]
    assert detail == [10 * 60 + 20, 11 * 60] and hourly == [datetime(2024, 1, 10, 11)]
    assert I.after_last_reading(r, None).count() == 4


def test_day_lookback(spark):
    r = _readings(spark, [(1, "2024-01-08 05:00:00", 1.0), (1, "2024-01-09 05:00:00", 1.0),
                          (1, "2024-01-11 05:00:00", 1.0)])
    days = sorted(x.measured_at.day for x in I.day_lookback(r, date(2024, 1, 10)).collect())
    assert days == [9, 11]


@pytest.mark.parametrize("align,first,second", [
    (False, (5.5, 4), (7.0, 1)),
    (True, (4.0, 7), (4.0, 7)),
])
def test_week_lookback(spark, align, first, second):
    r = _readings(spark, [(1, f"2024-01-{7 + i:02d} 12:00:00", float(i + 1)) for i in range(7)])
    for as_of, expect in ((date(2024, 1, 17), first), (date(2024, 1, 20), second)):
        w = rollups.weekly_rollup(I.week_lookback(r, as_of, align=align)).first()
        assert (w.avg_pm25, w.days_with_data) == expect


def test_merge_rows_replaces_inserts_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    updates = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    once = I.merge_rows(target, updates, ["k"])
    assert sorted(tuple(r) for r in once.collect()) == [("a", 1), ("b", 2), ("c", 2)]
    twice = I.merge_rows(once, updates, ["k"])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_merge_rows_matches_null_key_parts(spark):
    target = spark.createDataFrame([("a", None, 1), ("b", "x", 1)], "k string, n string, v int")
    updates = spark.createDataFrame([("a", None, 2)], "k string, n string, v int")
    got = sorted(tuple(r) for r in I.merge_rows(target, updates, ["k", "n"]).collect())
    assert got == [("a", None, 2), ("b", "x", 1)]


def _silver(spark, folder, cut=None, before=True):
    b = tables.bronze(spark, folder)
    if cut is not None:
        c = F.lit(cut).cast("timestamp")
        b = b.filter(F.col("fecha_carg") < c) if before else b.filter(F.col("fecha_carg") >= c)
    return R.normalize_readings(b)


def _files(root, name):
    out = []
    for d, _, fs in os.walk(os.path.join(root, name)):
        out += [os.path.join(d, f) for f in fs if f.endswith(".parquet")]
    return out
