"""Pollution episodes and the air-quality scales against brute force, on made-up stations."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

from airsift.operators import episodes, limits
from airsift.operators.components import connected_components
from airsift.schemas import POLLUTANTS
from conftest import rows_of


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _expected(rows):
    """Episodes by comparing all bad days with all others."""
    values, places = {}, {}
    for station, at, value, lat, lon in rows:
        key = (at.date(), station)
        values.setdefault(key, []).append(value)
        if lat is not None and abs(lat) <= 90 and abs(lon) <= 180:
            places.setdefault(key, set()).add((lat, lon))
    bad = {k: round(sum(v) / len(v), 2) for k, v in values.items() if round(sum(v) / len(v), 2) > 25}
    group = {k: k for k in bad}
    changed = True
    while changed:
        changed = False
        for a in bad:
            for b in bad:
                linked = (a[1] == b[1] and abs((a[0] - b[0]).days) == 1) or a[0] == b[0] and any(
                    _km(p, q) <= 10 for p in places.get(a, ()) for q in places.get(b, ()))
                if linked and group[b] < group[a]:
                    group[a], changed = group[b], True
    out = Counter()
    for first in set(group.values()):
        members = [k for k in bad if group[k] == first]
        out[first[0].isoformat(), first[1], max(d for d, _ in members).isoformat(), len({s for _, s in members}),
            len(members), max(bad[k] for k in members)] += 1
    return out


def test_episodes_equal_all_pairs_of_bad_days(spark):
    rng, rows = random.Random(5), []
    # Around a city, at the 180th meridian, at a pole; one station without a place, one off the map.
    places = [(39.4 + rng.random() / 2, -0.6 + rng.random() / 2) for _ in range(14)]
    places += [(-17.0, 179.98), (-17.0, -179.98), (89.97, 10.0), (89.97, -170.0), (None, None), (120.0, 0.0)]
    for station, (lat, lon) in enumerate(places):
        for day in range(12):
            for hour in range(rng.randrange(3)):
                moved = 0.2 if lat and lat < 80 and rng.random() < 0.1 else 0
                rows.append((station, datetime(2023, 12, 26, hour) + timedelta(days=day), float(rng.choice([10, 25, 26, 60])),
                             lat and lat + moved, lon))
    readings = spark.createDataFrame(rows, "station_id bigint, measured_at timestamp, pm25 double, latitude double, longitude double")
    expected = _expected(rows)
    assert rows_of(episodes.pollution_episodes(readings)) == expected and len(expected) > 10
    assert episodes.pollution_episodes(readings.limit(0)).count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = [*chain, *[(7, i) for i in range(8, 40)], (50, 50), (3, None), (8, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, 50: 50}


def _hours(spark, values, pollutant, start=datetime(2024, 1, 7)):
    """One station's readings of one pollutant, by hours after ``start``."""
    rows = [(1, start + timedelta(hours=h, minutes=20), float(v)) for h, v in values.items()]
    return spark.createDataFrame(rows, f"station_id bigint, measured_at timestamp, {pollutant} double") \
        .selectExpr("*", "'V' AS city", *[f"CAST(NULL AS double) AS {p}" for p in POLLUTANTS if p != pollutant])


def test_index_needs_eighteen_hours_of_particles(spark):
    got = limits.hourly_index(_hours(spark, {h: 30 for h in range(20)}, "pm25")).collect()
    assert sorted((r.hour_start.hour, r.level, r.status, r.pollutant) for r in got) == [
        (hour, 4, "poor", "pm25") for hour in (17, 18, 19)]


def test_ozone_spans_may_end_in_hours_without_readings(spark):
    # Six hours before midnight: the span that ends at one o'clock belongs to the next year.
    hours = _hours(spark, {h: 130 for h in range(18, 24)}, "o3", datetime(2023, 12, 31))
    got = limits.annual_limits(hours).select("year", "rule", "tested", "exceedances", "highest", "kept")
    assert rows_of(got) == Counter({(2023, "o3_day", 1, 1, 130.0, True): 1, (2024, "o3_day", 1, 1, 130.0, True): 1})
