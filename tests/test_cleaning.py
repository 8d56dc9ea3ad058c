"""Parsing, exploding, id conversion, error policies and bronze typing of raw lines."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from airsift.operators import cleaning as C

# Made-up raw lines covering the loader's error cases.
LINES = [
    ('[{"objectid":1},{"objectid":2}]', [1, 2], [1, 2]),
    ('{"objectid":"7"}', [7], [7]),
    ('[{"objectid":12.9}]', [12], [12]),
    ("[]", [], []),
    ("{bad", [], []),
    ("{'objectid':1}", [], []),
    ("", [], []),
    ('[{"objectid":"12.9"}]', [], []),
    ('[{"objectid":1},{"objectid":"x"},{"objectid":3}]', [1], [1, 3]),
    ('[{"objectid":1},5,{"objectid":3}]', [1], [1, 3]),
    ('[{"objectid":null},{"objectid":2}]', [], [2]),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("f.json", i + 1, line) for i, (line, _, _) in enumerate(LINES)],
                                 "file_path string, line_no int, line string")


@pytest.mark.parametrize("policy,index", [("truncate", 1), ("row", 2)])
def test_kept_ids_per_policy(lines, policy, index):
    got = {}
    for r in C.split_rejects(lines, policy).filter("kept").collect():
        got.setdefault(r.line_no, []).append((r.pos, r.station_id))
    for i, case in enumerate(LINES):
        assert [sid for _, sid in sorted(got.get(i + 1, []))] == case[index], case[0]


@pytest.mark.parametrize("text,ok", [
    ('{"a":1}', True), ('  [1, 2]  ', True), ('"s"', True), ("-1.5e3", True), ("null", True),
    ('{"a":"}]"}', True), ('{"a":1} xyz', False), ('"fiwareid": "A", "x": 1}', False), ("1 2", False),
    ('{"a":1}}', False), ('[1] [2]', False), ("", False),
])
def test_a_line_is_json_only_if_nothing_follows_its_value(spark, text, ok):
    from airsift.functions import jsonvalues as J

    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(J.parse(F.col("t"))).first()[0] is not None) == ok


def test_every_record_kept_or_rejected_once(lines):
    records = C.explode_records(lines).select("file_path", "line_no", "pos")
    outcomes = C.split_rejects(lines, "row").filter("pos >= 0").select("file_path", "line_no", "pos")
    assert sorted(records.collect()) == sorted(outcomes.collect())
    assert outcomes.count() == outcomes.distinct().count()


def test_unparsable_lines_get_position_minus_one(lines):
    bad = C.split_rejects(lines, "row").filter("reason = 'unparsable_line'").collect()
    assert sorted(r.line_no for r in bad) == [5, 6, 7] and all(r.pos == -1 for r in bad)


@pytest.mark.parametrize("value,expected", [
    ("7", (7, "ok")), ('"7"', (7, "ok")), ("7.9", (7, "ok")), ('" 7"', (7, "ok")), ("-7.9", (-7, "ok")),
    ("true", (1, "ok")), ('"7.5"', (None, "error")), ('"x"', (None, "error")), ('""', (None, "error")),
    ("null", (None, "error")), ("[1]", (None, "error")),
])
def test_station_id_conversion(spark, value, expected):
    df = spark.createDataFrame([("f", 1, '{"objectid": %s}' % value)], "file_path string, line_no int, line string")
    r = C.coerce_station_ids(C.explode_records(df)).first()
    assert (r.station_id, r.id_status) == expected


def test_absent_id_is_marked(spark):
    df = spark.createDataFrame([("f", 1, '{"nombre": "A"}')], "file_path string, line_no int, line string")
    assert C.coerce_station_ids(C.explode_records(df)).first().id_status == "absent"


def test_geometry_text(spark):
    # Made-up geometry values: object, JSON null, absent, and text that already holds JSON.
    rows = ['{"objectid":1,"geo_shape":{"type":"Point"},"geo_point_2d":null}',
            '{"objectid":2}', '{"objectid":3,"geo_point_2d":"{\\"lat\\": 1}"}']
    df = spark.createDataFrame([("f", i, r) for i, r in enumerate(rows)], "file_path string, line_no int, line string")
    got = {r.line_no: (r.geo_shape_text, r.geo_point_text)
           for r in C.stringify_geometry(C.explode_records(df)).collect()}
    assert got[0] == ('{"type":"Point"}', None) and got[1] == (None, None)
    assert got[2][1] == '"{\\"lat\\": 1}"'


def test_conform_types_and_rejects(spark):
    rows = [
        '{"objectid": 1, "fecha_carg": "2024-01-07T00:30:00+01:00", "no2": 3.5, "nombre": "Molí", "extra_key": null}',
        '{"nombre": "A"}',
        '{"objectid": 1, "no2": "n/d"}',
        '{"objectid": 1, "fecha_carg": "N/D"}',
        '{"objectid": "2", "fecha_carg": "2024-01-07 10:00:00", "pm25": 7, "nombre": "Estació "}',
    ]
    df = spark.createDataFrame([("f", i, r) for i, r in enumerate(rows)], "file_path string, line_no int, line string")
    good, rejects = C.conform_bronze(df)
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert reasons == {0: "unknown_field", 1: "missing_objectid", 2: "bad_value", 3: "bad_value"}
    g = good.first()
    assert (g.objectid, g.fecha_carg, g.pm25, g.nombre) == (2, datetime(2024, 1, 7, 10), 7.0, "Estació ")


def test_row_policy_keeps_at_least_truncate(sf001, spark):
    from airsift.sources import tables

    lines = tables.landed_lines(spark, sf001)
    row = C.split_rejects(lines, "row").filter("kept").count()
    trunc = C.split_rejects(lines, "truncate").filter("kept").count()
    assert row >= trunc > 0


def test_no_python_in_cleaning_plan(spark, sf001):
    from airsift.sources import tables

    good, _ = C.conform_bronze(tables.landed_lines(spark, sf001))
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
