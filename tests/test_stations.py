"""Station history and NO2 map against brute force, forecasts that see no later reading, usual dates."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airsift.jobs import gold, models
from airsift.models.day_ahead import day_ahead_forecast, hourly_means
from airsift.operators import maps, profiling, rollups, stations
from conftest import rows_of


def _history(rows):
    """Versions by walking through each station's times in order."""
    times = defaultdict(list)
    for station, at, *values in rows:
        times[station, at].append(values)
    out, last = [], {}
    for station, at in sorted(times):
        group, values = times[station, at], []
        for i in range(5):
            known = Counter(v[i] for v in group if v[i] is not None)
            before = last[station][i] if station in last else None
            values.append(min(known, key=lambda v: (-known[v], v)) if known else before)
        if station in last and last[station] == values:
            out[-1][-1] += len(group)
        else:
            if station in last:
                out[-1][2] = at
            out.append([station, at, None, *values, len(group)])
        last[station] = values
    return Counter(tuple(v.isoformat() if isinstance(v, datetime) else v for v in r) for r in out)


def test_station_history_equals_a_walk_through_time(spark):
    # Made-up stations: several readings a time, missing values, ties, changes at midnight and returns.
    start, rows = datetime(2024, 1, 7, 18), []
    for i in range(240):
        name = [None, "A", "A", "B", "é"][(i // 7) % 5] if i % 3 else None
        rows.append((i % 2, start + timedelta(minutes=20 * (i // 4)), name, "x" if i > 60 else None,
                     "Urbana" if i % 11 else "Rural", None, "NO2" if (i // 90) % 2 else "NO2, CO"))
    readings = spark.createDataFrame(rows, "station_id bigint, measured_at timestamp, " + ", ".join(
        f"{a} string" for a in stations.ATTRIBUTES))
    got = stations.station_history(readings)
    assert rows_of(got) == _history(rows) and got.count() > 10
    assert stations.station_history(readings.limit(0)).count() == 0


# Made-up stations: two close ones, one at the 180th meridian, one near each pole and on it.
PLACES = [(1, 39.47, -0.37, 10.0), (2, 39.5, -0.33, 50.0), (2, 39.5, -0.33, -2.0), (3, -17.0, 179.99, 7.0),
          (4, 89.93, 12.0, 5.0), (5, -90.0, 0.0, 3.0), (6, 75.0, 180.0, 8.0), (7, 39.47, -0.37, math.nan)]


def _km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_no2_map_equals_all_cells_against_all_stations(spark):
    readings = spark.createDataFrame([(s, datetime(2024, 1, 7, 9), lat, lon, v) for s, lat, lon, v in PLACES],
                                     "station_id bigint, measured_at timestamp, latitude double, longitude double, no2 double")
    got = {(r.cell_row, r.cell_col): (round(r.no2, 6), r.stations) for r in maps.daily_no2_map(readings).collect()}
    means = {1: 10.0, 2: 24.0, 3: 7.0, 4: 5.0, 5: 3.0, 6: 8.0}
    points = [(s, lat, lon, means[s]) for s, lat, lon in sorted({p[:3] for p in PLACES if p[0] in means})]
    expected = {}
    for row in sorted({r + d for _, lat, _, _ in points for r in [math.floor(lat / 0.05)] for d in range(-4, 5)}):
        if not -1800 <= row < 1800:
            continue
        for col in range(-3600, 3600):
            near = [(s, v, _km(lat, lon, (row + 0.5) * 0.05, (col + 0.5) * 0.05)) for s, lat, lon, v in points
                    if abs(lat - row * 0.05) < 0.2]
            near = [(s, v, 1 / max(km, 0.1) ** 2) for s, v, km in near if km <= 10]
            if near:
                expected[row, col] = (round(sum(v * w for _, v, w in near) / sum(w for *_, w in near), 6),
                                      len({s for s, *_ in near}))
    assert got == expected


def test_forecasts_never_see_their_own_day(spark, sf001):
    silver = gold.normalize_readings(spark, sf001)
    day = date(2026, 1, 10)
    cut = F.lit("2026-01-10").cast("timestamp")
    changed = silver.withColumn("no2", F.when(F.col("measured_at") < cut, F.col("no2")).otherwise(500.0))
    columns = ["station_id", "hour_start", "predicted"]
    full = rows_of(day_ahead_forecast(silver, day, day).select(columns))
    assert full and full == rows_of(day_ahead_forecast(changed, day, day).select(columns))
    assert full == rows_of(day_ahead_forecast(silver.filter(F.col("measured_at") < cut), day, day).select(columns))


def test_day_ahead_forecast_beats_the_last_known_hour(spark, sf001):
    forecast = models.day_ahead_no2_forecast(spark, sf001).withColumn("day", F.to_date("hour_start"))
    assert forecast.filter("predicted IS NULL OR predicted < 0").isEmpty()
    assert forecast.groupBy("station_id", "day").count().filter("count <> 24").isEmpty()
    # The day after the last reading is forecast too.
    assert forecast.filter("day = '2026-02-15' AND actual IS NULL").count() > 0
    series = hourly_means(gold.normalize_readings(spark, sf001)).selectExpr("station_id", "hour_start AS h", "no2")
    last = forecast.select("station_id", "day").distinct().join(series, "station_id").filter("h < day") \
        .groupBy("station_id", "day").agg(F.max_by("no2", "h").alias("last"))
    error = forecast.join(last, ["station_id", "day"]).agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("last") - F.col("actual")))).first()
    assert error[0] < error[1]


@pytest.mark.parametrize("dates,expected", [
    ({"2000-01-01": 1, "2024-01-07": 30, "2024-01-08": 40, "2025-01-07": 2}, ("2024-01-07", "2024-01-08")),
    ({"2024-01-01": 1, "2024-01-05": 3, "2024-01-08": 40, "2024-02-20": 50}, ("2024-01-01", "2024-02-20")),
])
def test_usual_dates_leave_out_clock_faults_but_not_a_small_start(spark, dates, expected):
    rows = spark.createDataFrame(list(dates.items()), "d string, n int") \
        .selectExpr("cast(d AS timestamp) AS measured_at", "explode(sequence(1, n))")
    assert profiling.usual_span(rows) == tuple(map(date.fromisoformat, expected))
    assert profiling.usual_span(rows.limit(0)) is None


def test_an_unknown_value_does_not_hide_the_peak(spark):
    rows = spark.createDataFrame([(1, "A", "V", datetime(2024, 1, 7, 9), v) for v in (math.nan, 5.0, math.inf)],
                                 "station_id bigint, station_name string, city string, measured_at timestamp, no2 double") \
        .selectExpr("*", *[f"cast(null AS double) AS {p}" for p in ("pm10", "pm25", "so2", "o3", "co")])
    assert rollups.daily_rollup(rows).first().max_no2 == 5.0
    assert rollups.daily_from_partials(rollups.hourly_partials(rows)).first().max_no2 == 5.0
