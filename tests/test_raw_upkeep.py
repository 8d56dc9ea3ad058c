"""Laws of checked publishing, bronze repair, merging raw files and curated readings."""

import json
from datetime import date, datetime

import pytest

from airsift.operators import cleaning, curation
from airsift.plans import  publishing, repair


def _readings(spark, rows):
    # Made-up silver readings: station, name, time, NO2.
    return spark.createDataFrame(
        [(s, n, "Valencia", datetime.fromisoformat(t), v) for s, n, t, v in rows],
        "station_id bigint, station_name string, city string, measured_at timestamp, no2 double") \
        .selectExpr("*", *[f"cast(null AS double) AS {p}" for p in ("pm10", "pm25", "so2", "o3", "co")])


def _lines(spark, rows):
    """Made-up landed lines: file hour, arrival, line number and records."""
    return spark.createDataFrame(
        [(f"raw/testville/2024/01/07/{h:02d}/testville_20240107_{h:02d}0001.json", n, datetime.fromisoformat(f"2024-01-07 {a}"),
          records if isinstance(records, str) else json.dumps(records)) for h, a, n, records in rows],
        "file_path string, line_no int, arrived_at timestamp, line string")


SAME = {"objectid": 1, "fecha_carg": "2024-01-07T09:00:00Z", "no2": 1.0}


def test_the_latest_poll_wins_whenever_its_file_arrives(spark):
    changed = {**SAME, "no2": None, "nombre": "New"}
    lines = _lines(spark, [(9, "23:00", 1, [SAME]), (10, "10:05", 1, [{**SAME, "no2": 2}, changed]),
                           (11, "11:05", 1, [{"objectid": 2, "fecha_carg": "2024-01-07T10:00:00+01:00", "no2": 7}]),
                           (8, "08:05", 1, [{"objectid": 2, "fecha_carg": "2024-01-07T09:00:00Z", "no2": 7.0}])])
    good, _ = cleaning.conform_bronze(lines)
    got = {r.station_id: (r.no2, r.station_name, r.pos, r.record_count, r.revised)
           for r in curation.latest_readings(good).collect()}
    assert got == {1: (None, "New", 1, 3, True), 2: (7.0, None, 0, 2, False)}


def test_schema_profile_takes_any_field(spark):
    lines = _lines(spark, [(9, "09:10", 1, '[{"a b": 1, "no2": null}, {"a b": "x", "no2": 7.0}, 5, []]'),
                           (8, "08:10", 1, '{"a b": 2, "a b": [1], "A b": true, "no2": {"x": 1}}')])
    got = {(r.field, r.json_type): (r.records, r.first_hour.hour, r.known) for r in curation.schema_profile(lines).collect()}
    assert got == {("a b", "number"): (1, 9, False), ("a b", "string"): (1, 9, False), ("a b", "array"): (1, 8, False),
                   ("A b", "boolean"): (1, 8, False), ("no2", "null"): (1, 9, True), ("no2", "number"): (1, 9, True),
                   ("no2", "object"): (1, 8, True)}
