"""Files round-trip through the landing area; loads never create bronze or load a file twice."""

import os
import time
from datetime import datetime

import pytest
from conftest import rows_of

# Made-up snapshot files: a good array, a line cut in two, and an empty line at the end.
FILES = {
    "raw/testville/2024/01/07/09/testville_20240107_090001.json":
        '[{"objectid": 1, "nombre": "Estació Ú", "fecha_carg": "2024-01-07T09:00:00+00:00", "no2": 20.5}]\n',
    "raw/testville/2024/01/07/10/testville_20240107_100002.json":
        '[{"objectid": 2, "no2": 1}, {"objectid": 3,\n "nombre": "x"}]\n\n',
    "raw/testville/2024/01/07/11/testville_20240107_110003.json": '{"objectid": "4"}\n{"objectid": 5}\n',
}


@pytest.fixture
def madrid_clock():
    """The planning machine in another zone than UTC."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Europe/Madrid"
    time.tzset()
    yield
    os.environ["TZ"] = before or "UTC"
    time.tzset()


def test_slices_and_cursors_do_not_depend_on_the_local_zone(spark, madrid_clock):
    from datetime import date

    from airsift.operators import incremental as I

    stamps = ["2025-12-30 23:30:00", "2025-12-31 00:00:00", "2025-12-31 22:30:00"]
    rows = spark.createDataFrame([(s,) for s in stamps], "s string").selectExpr("cast(s AS timestamp) AS measured_at")
    assert I.high_water_mark(rows, "measured_at") == datetime(2025, 12, 31, 22, 30)
    assert I.day_lookback(rows, date(2026, 1, 1)).count() == 2
    assert I.after_last_reading(rows, datetime(2025, 12, 31)).count() == 1


def test_jobs_write_what_they_reject(spark, tmp_path, sf0001):
    from airsift.jobs import raw

    for job in (raw.split_rejects_row_policy, raw.split_rejects_truncate_policy):
        path = str(tmp_path / job.__name__)
        fates = job(spark, sf0001, path)
        columns = ["file_path", "line_no", "pos", "reason"]
        written = spark.read.parquet(path)
        assert rows_of(written.select(columns)) == rows_of(fates.filter("not kept").select(columns))
        assert written.filter("raw_text IS NULL").isEmpty()
    raw.conform_bronze_records(spark, sf0001, str(tmp_path / "schema"))
    assert rows_of(spark.read.parquet(str(tmp_path / "schema"))) == rows_of(raw.quarantined_records(spark, sf0001))
    raw.unwrap_envelopes(spark, sf0001, str(tmp_path / "errors"))
    errors = raw.envelope_errors(spark, sf0001).filter("reason <> 'http_status'")
    assert rows_of(spark.read.parquet(str(tmp_path / "errors"))) == rows_of(errors)
