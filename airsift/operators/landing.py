"""The landing area as lines of raw files: hour scans, arrival delays, loss to late arrival."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airsift.functions.paths import city_segment, hour_folder
from airsift.operators import cleaning

# Minute of the hour at which the hourly loader reads its hour folder.
LOAD_MINUTE = 45


def _hour(hour: str | datetime) -> datetime:
    return hour if isinstance(hour, datetime) else datetime.fromisoformat(str(hour))


def scan_raw_hour(lines: DataFrame, hour: str | datetime) -> DataFrame:
    """Lines of files in the hour folder ``YYYY/MM/DD/HH`` of ``hour``, whatever their arrival."""
    h = _hour(hour)
    folder = h.strftime("%Y/%m/%d/%H")
    # The substring test is cheap and prunes first; the anchored pattern is exact.
    pattern = rf"^[^/]*/[^/]*/{folder}/"
    return lines.filter(F.col("file_path").contains(f"/{folder}/") & F.col("file_path").rlike(pattern)) \
        .select("file_path", "line_no", "line")


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per file: file_path, city, hour_folder, arrived_at, lines."""
    return lines.groupBy("file_path").agg(
        F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines")
    ).select("file_path", city_segment(F.col("file_path")).alias("city"),
             hour_folder(F.col("file_path")).alias("hour_folder"), "arrived_at", "lines")


def load_time(hf):
    """When the hourly loader reads the hour folder ``hf``."""
    return hf + F.expr(f"INTERVAL {LOAD_MINUTE} MINUTES")


def raw_files_missed_by_hourly_load(lines: DataFrame) -> DataFrame:
    """Files that arrived after their hour folder was loaded at minute 45."""
    files = landed_files(lines)
    due = load_time(F.col("hour_folder"))
    late = files.filter(F.col("arrived_at") > due)
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros(due)) / 60_000_000).cast("bigint")
    return late.select("file_path", "hour_folder", "arrived_at", delay.alias("delay_minutes"),
                       F.col("lines").cast("bigint"))


def arrival_lag_profile(lines: DataFrame) -> DataFrame:
    """Per city and day of the hour folder: files, files late for the load, largest delay."""
    files = landed_files(lines)
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("hour_folder")
    return files.groupBy("city", F.to_date("hour_folder").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("arrived_at") > load_time(F.col("hour_folder"))).cast("bigint").alias("late_files"),
        F.floor(F.max(delay_us) / 1_000_000).cast("bigint").alias("max_delay_seconds"))


def reject_reason_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines and records per hour folder and first reason: items and files involved."""
    outcomes = cleaning.conform_outcomes(lines).filter(~F.col("kept"))
    return outcomes.groupBy(hour_folder(F.col("file_path")).alias("hour_folder"), "reason").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("file_path").alias("files"))


def late_rows_lost_by_cursor(lines: DataFrame) -> DataFrame:
    """Good timed records that an hourly detail refresh with a strict time cursor never takes.

    A record is available at the first whole hour after its file arrived. The cursor at
    hour A is the latest measurement time among records available before A. The running
    maximum is taken over one row per hour (bounded by the time span, not the data), and
    joined back by hour.
    """
    good, _ = cleaning.conform_bronze(lines, carry=("arrived_at",))
    recs = good.select("file_path", "line_no", "pos", F.col("objectid").alias("station_id"),
                       F.col("fecha_carg").alias("measured_at"), "arrived_at") \
        .filter(F.col("measured_at").isNotNull()).withColumn(
        "available_at", F.date_trunc("hour", F.col("arrived_at")) + F.expr("INTERVAL 1 HOUR"))
    per_hour = recs.groupBy("available_at").agg(F.max("measured_at").alias("_m"))
    earlier = Window.orderBy("available_at").rowsBetween(Window.unboundedPreceding, -1)
    cursors = per_hour.select("available_at", F.max("_m").over(earlier).alias("cursor"))
    out = recs.join(cursors, "available_at")
    return out.filter(F.col("cursor").isNotNull() & (F.col("measured_at") <= F.col("cursor"))).select(
        "file_path", "line_no", "pos", "station_id", "measured_at", "available_at", "cursor")


# Reference SQL (DuckDB) over the tables as views.
_HOUR_FOLDER_SQL = ("(try_strptime(regexp_extract(file_path, '^[^/]*/[^/]*/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1),"
                    " '%Y/%m/%d/%H') AT TIME ZONE 'UTC')")

SCAN_LATEST_HOUR_SQL = f"""
WITH l AS (SELECT *, {_HOUR_FOLDER_SQL} AS hf FROM landed_lines)
SELECT file_path, line_no, line FROM l WHERE hf = (SELECT max(hf) FROM l)"""

RAW_FILES_MISSED_SQL = f"""
WITH f AS (SELECT file_path, {_HOUR_FOLDER_SQL} AS hour_folder, max(arrived_at) AS arrived_at, count(*) AS lines
  FROM landed_lines GROUP BY 1, 2)
SELECT file_path, hour_folder, arrived_at,
  CAST(floor((epoch_us(arrived_at) - epoch_us(hour_folder + INTERVAL 45 MINUTE)) / 60000000) AS BIGINT) AS delay_minutes,
  lines FROM f WHERE arrived_at > hour_folder + INTERVAL 45 MINUTE"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH f AS (SELECT file_path, split_part(file_path, '/', 2) AS city, {_HOUR_FOLDER_SQL} AS hf,
  max(arrived_at) AS arrived_at FROM landed_lines GROUP BY 1, 2, 3)
SELECT city, CAST(hf AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS files,
  count_if(arrived_at > hf + INTERVAL 45 MINUTE) AS late_files,
  CAST(floor(max(epoch_us(arrived_at) - epoch_us(hf)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM f GROUP BY 1, 2"""

REJECT_REASON_SUMMARY_SQL = f"""
WITH o AS ({cleaning.CONFORM_OUTCOMES_SQL})
SELECT {_HOUR_FOLDER_SQL} AS hour_folder, reason, count(*) AS items, count(DISTINCT file_path) AS files
FROM o WHERE reason IS NOT NULL GROUP BY 1, 2"""

LATE_ROWS_LOST_BY_CURSOR_SQL = f"""
WITH o AS ({cleaning.CONFORM_OUTCOMES_SQL}),
g AS (SELECT o.file_path, o.line_no, o.pos, o.station_id,
    TRY_CAST(replace(json_extract_string(o.r, '$.fecha_carg'), ',', '.') AS TIMESTAMPTZ) AS measured_at,
    date_trunc('hour', l.arrived_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' + INTERVAL 1 HOUR AS available_at
  FROM o JOIN landed_lines l USING (file_path, line_no) WHERE o.reason IS NULL),
t AS (SELECT * FROM g WHERE measured_at IS NOT NULL),
h AS (SELECT available_at, max(measured_at) AS m FROM t GROUP BY 1),
c AS (SELECT available_at, max(m) OVER (ORDER BY available_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  AS cursor FROM h)
SELECT file_path, line_no, pos, station_id, measured_at, available_at, cursor
FROM t JOIN c USING (available_at) WHERE cursor IS NOT NULL AND measured_at <= cursor"""
