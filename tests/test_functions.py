"""Calendar parts, bands and rounded statistics on hand-computed cases."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from airsift.functions import bands, calendar
from airsift.operators import rollups

CALENDAR = [
    # date, week start, week end, week number, year, day of week
    (date(2022, 12, 31), date(2022, 12, 25), date(2022, 12, 31), 52, 2022, 7),
    (date(2023, 1, 1), date(2023, 1, 1), date(2023, 1, 7), 1, 2023, 1),
    (date(2023, 12, 31), date(2023, 12, 31), date(2024, 1, 6), 53, 2023, 1),
    (date(2024, 1, 1), date(2023, 12, 31), date(2024, 1, 6), 0, 2024, 2),
    (date(2024, 1, 7), date(2024, 1, 7), date(2024, 1, 13), 1, 2024, 1),
    (date(2024, 2, 29), date(2024, 2, 25), date(2024, 3, 2), 8, 2024, 5),
]


def test_sunday_weeks(spark):
    df = spark.createDataFrame([(c[0],) for c in CALENDAR], "d date")
    d = F.col("d")
    got = df.select("d", calendar.week_start(d), calendar.week_end(d), calendar.week_number(d),
                    calendar.year_of(d), calendar.day_of_week(d)).collect()
    assert sorted(tuple(r) for r in got) == sorted(CALENDAR)


def test_sunday_week_number_matches_python_over_decades(spark):
    df = spark.sql("SELECT explode(sequence(DATE'2000-01-01', DATE'2040-12-31')) AS d")
    got = {r[0]: r[1] for r in df.select("d", calendar.week_number(F.col("d"))).collect()}
    assert all(int(d.strftime("%U")) == n for d, n in got.items())


def test_offset_time_lands_in_utc_week(spark):
    df = spark.createDataFrame([("2024-01-07T00:30:00+01:00",)], "t string")
    t = F.col("t").cast("timestamp")
    r = df.select(calendar.week_start(calendar.reading_date(t)), calendar.week_number(calendar.reading_date(t))).first()
    assert (r[0], r[1]) == (date(2023, 12, 31), 0)


@pytest.mark.parametrize("values,expected", [
    ([None, -1, 5, 5.01, 15, 25, 35, 35.01],
     ["Sin Datos", "Excelente", "Excelente", "Buena", "Moderada", "Pobre", "Muy Pobre", "Peligrosa"]),
])
def test_pm25_bands(spark, values, expected):
    df = spark.createDataFrame([(i, v if v is None else float(v)) for i, v in enumerate(values)], "i int, x double")
    got = [r[0] for r in df.orderBy("i").select(bands.pm25_band(F.col("x"))).collect()]
    assert got == expected


def test_no2_bands(spark):
    values = [None, 10.0, 25.0, 40.0, 50.0, 50.01]
    df = spark.createDataFrame(list(enumerate(values)), "i int, x double")
    got = [r[0] for r in df.orderBy("i").select(bands.no2_band(F.col("x"))).collect()]
    assert got == ["Sin Datos", "Excelente", "Buena", "Moderada", "Pobre", "Peligrosa"]


def _silver(spark, rows):
    # Made-up readings of one station, for the aggregate rules only.
    return spark.createDataFrame(
        [(1, "S", "Valencia", datetime.fromisoformat(t), no2, pm10, pm25, None, None, None) for t, no2, pm10, pm25 in rows],
        "station_id bigint, station_name string, city string, measured_at timestamp, no2 double, pm10 double, "
        "pm25 double, so2 double, o3 double, co double")


def test_means_extremes_and_counts(spark):
    s = _silver(spark, [("2024-01-08 10:00:00", 10.0, None, None), ("2024-01-08 11:00:00", None, None, None),
                        ("2024-01-08 12:00:00", 15.0, None, None)])
    r = rollups.weekly_rollup(s).first()
    assert (r.avg_no2, r.max_no2, r.min_no2, r.reading_count) == (12.5, 15.0, 10.0, 3)
    assert r.avg_pm25 is None and r.week_band == "Sin Datos" and r.days_with_data == 1


def test_week_band_uses_unrounded_mean(spark):
    r = rollups.weekly_rollup(_silver(spark, [("2024-01-08 10:00:00", None, None, 10.004)])).first()
    assert r.avg_pm25 == 10.0 and r.week_band == "Semana Moderada"


def test_tie_rounds_half_away_from_zero(spark):
    s = _silver(spark, [("2024-01-08 10:00:00", 1.0, None, None), ("2024-01-08 10:30:00", 1.01, None, None)])
    assert rollups.daily_rollup(s).first().avg_no2 == 1.01


def test_new_year_week_splits_into_two_rows(spark):
    s = _silver(spark, [("2023-12-31 10:00:00", 1.0, None, None), ("2024-01-01 10:00:00", 2.0, None, None)])
    rows = rollups.weekly_rollup(s).collect()
    assert len(rows) == 2 and {r.week_start for r in rows} == {date(2023, 12, 31)}
    assert {(r.week_number, r.year) for r in rows} == {(53, 2023), (0, 2024)}


def test_daily_count_sums_to_silver_rows(spark, sf0001):
    from airsift.jobs import gold

    silver = gold.normalize_readings(spark, sf0001)
    for rollup in (rollups.hourly_rollup, rollups.daily_rollup, rollups.weekly_rollup):
        assert rollup(silver).agg(F.sum("reading_count")).first()[0] == silver.count()


def test_rollups_from_hourly_partials_equal_direct_rollups(spark, data_root):
    import os

    from airsift.jobs import gold
    from conftest import rows_of

    for folder in ("sf0.001", "odd"):
        silver = gold.normalize_readings(spark, os.path.join(data_root, folder))
        partials = rollups.hourly_partials(silver)
        assert rows_of(rollups.hourly_from_partials(partials)) == rows_of(rollups.hourly_rollup(silver))
        assert rows_of(rollups.daily_from_partials(partials)) == rows_of(rollups.daily_rollup(silver))
        assert rows_of(rollups.weekly_from_partials(partials)) == rows_of(rollups.weekly_rollup(silver))
