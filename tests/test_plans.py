"""Physical plans: no per-row Python, filters pushed into scans, one shuffle per rollup."""

from datetime import date, datetime

import pytest

from airsift import session
from airsift.jobs import gold, raw, reports
from airsift.operators import incremental as I
from airsift.operators import readings as R
from airsift.operators import rollups
from airsift.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    gold.reading_detail, gold.hourly_rollup, gold.daily_rollup, gold.weekly_rollup,
    reports.run_mart_quality_checks, reports.duplicate_reading_report, reports.sensor_coverage,
    raw.unwrap_envelopes, raw.conform_bronze_records, raw.split_rejects_truncate_policy,
    raw.reject_reason_summary, raw.city_poll_summary,
], ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_cursor_slice_is_pushed_into_the_scan(spark, sf0001):
    silver = R.normalize_readings(tables.read_table(spark, sf0001, "bronze_readings"))
    plan = _plan(I.after_last_reading(silver, datetime(2026, 1, 1)))
    assert "PushedFilters" in plan and "GreaterThan(fecha_carg" in plan
    plan = _plan(I.day_lookback(silver, date(2026, 1, 1)))
    assert "GreaterThanOrEqual(fecha_carg" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    silver = R.normalize_readings(tables.read_table(spark, sf0001, "bronze_readings"))
    plan = _plan(rollups.daily_rollup(silver))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    text = " ".join(scan)
    assert "mediciones" not in text and "geo_shape" not in text and "pm10" in text


def test_rollup_shuffles_once(spark, sf0001):
    silver = R.normalize_readings(tables.read_table(spark, sf0001, "bronze_readings"))
    for rollup in (rollups.hourly_rollup, rollups.daily_rollup, rollups.weekly_rollup):
        assert _plan(rollup(silver)).count("Exchange hashpartitioning") == 1


def test_command_line_lists_every_job():
    from airsift.__main__ import available_jobs

    jobs = available_jobs()
    assert {"daily_rollup", "build_gold_marts_full", "conform_bronze_records", "reading_gaps"} <= set(jobs)


def test_tasks_of_a_large_table_read_a_bounded_share(spark, tmp_path):
    # Twelve small files, which count as 4 MB each, on a session that asks for no more tasks than needed.
    spark.range(0, 1200, 1, 12).write.parquet(str(tmp_path / "rows"))
    session.prepare(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_shuffled_shares_are_put_together_up_to_the_same_size(spark):
    session.prepare(spark)
    sizes = [spark.conf.get(f"spark.sql.{name}") for name in ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes")]
    assert sizes == ["32m", "32m"]
