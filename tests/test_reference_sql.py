"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from airsift.jobs import gold, raw
from airsift.operators import ( readings,
                               stations)
from airsift.streaming import rollups as stream_rollups
from conftest import duck_rows, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in ("bronze_readings", "air_responses", "landed_lines"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_alert_rows_match_sql(spark, folder, duck):
    from airsift.sources import tables

    df = stream_rollups.pm25_alerts(tables.bronze(spark, folder))
    assert rows_of(df) == duck_rows(duck, stream_rollups.PM25_ALERTS_SQL)
