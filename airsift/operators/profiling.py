"""Monitoring reports over bronze and silver: duplicates, renames, clocks, coverage, bands.

Every report is a grouping with partial aggregation; wide inputs are narrowed to the
columns a report needs before the shuffle, and multi-column reports unpivot with
``stack`` so one shuffle serves all columns.
"""

from __future__ import annotations

from datetime import date

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airsift import session
from airsift.functions import calendar
from airsift.operators.readings import DETAIL_SQL, NORMALIZE_READINGS_SQL
from airsift.schemas import BRONZE_COLUMNS, POLLUTANTS

# Plausible single-reading ranges (µg/m³), bounds inclusive.
READING_RANGES = (("no2", 0, 500), ("pm10", 0, 600), ("pm25", 0, 500))


def usual_span(readings: DataFrame) -> tuple[date, date] | None:
    """First and last date on which the network really reported; None without readings.

    Clocks that are reset or run ahead put a few readings on far dates. A date is usual if it
    has a tenth of the readings of a typical one. The span ends at the last usual date and
    reaches back over smaller dates, as a network starts small, until a week without readings.
    """
    counts = readings.groupBy(F.to_date("measured_at").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return None
    total, seen = sum(r.n for r in counts), 0
    for r in sorted(counts, key=lambda r: r.n):
        seen += r.n
        if 2 * seen >= total:
            typical = r.n
            break
    usual = [r.d for r in counts if 10 * r.n >= typical]
    first = min(usual)
    for d in sorted((r.d for r in counts if r.d < first), reverse=True):
        if (first - d).days > 7:
            break
        first = d
    return first, max(usual)


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def dedup_bronze(bronze: DataFrame) -> DataFrame:
    """One row per distinct bronze row (NULL equal to NULL) with its copy count."""
    # Whole rows are the keys, so a task's share of them takes many times its packed size in memory.
    return session.saved(bronze.groupBy(*BRONZE_COLUMNS).agg(_count("copies")), "distinct-rows", session.MANY_SHARES)


def duplicate_reading_report(bronze: DataFrame) -> DataFrame:
    """Readings (station, time) held by several rows: copies, value versions, exact copies.

    Three chained groupings, each combined map-side first: identical copies collapse
    before the first shuffle, so a reading loaded a huge number of times costs one row per
    map task, not one task holding all its copies.
    """
    versioned = ("no2", "pm10", "pm25", "so2", "o3", "co", "calidad_am")
    rows = bronze.filter(F.col("fecha_carg").isNotNull())
    full = rows.groupBy(*BRONZE_COLUMNS).agg(_count("n"))
    by_version = full.groupBy("objectid", "fecha_carg", *versioned).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
    out = by_version.groupBy("objectid", "fecha_carg").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        (F.sum("variants") == 1).alias("exact_copies"),
    )
    return out.filter(F.col("copies") > 1).select(
        F.col("objectid").alias("station_id"), F.col("fecha_carg").alias("measured_at"),
        "copies", "versions", "exact_copies")


def station_name_changes(bronze: DataFrame) -> DataFrame:
    """Every name of each station that appears under more than one name (NULL counts)."""
    names = bronze.groupBy("objectid", "nombre").agg(
        F.min("fecha_carg").alias("first_seen"), F.max("fecha_carg").alias("last_seen"),
        _count("rows"))
    per_station = Window.partitionBy("objectid")
    return (names.withColumn("_names", F.count(F.lit(1)).over(per_station))
            .filter(F.col("_names") > 1)
            .select(F.col("objectid").alias("station_id"), F.col("nombre").alias("station_name"),
                    "first_seen", "last_seen", "rows"))


def clock_outliers(bronze: DataFrame, start: str, end: str) -> DataFrame:
    """Stations with readings stamped before ``start`` or after ``end``."""
    t = F.col("fecha_carg")
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    bad = bronze.select("objectid", "fecha_carg").filter(t.isNotNull() & ((t < lo) | (t > hi)))
    return bad.groupBy(F.col("objectid").alias("station_id")).agg(
        F.count_if(t < lo).cast("bigint").alias("early"),
        F.count_if(t > hi).cast("bigint").alias("late"),
        F.min(t).alias("first_bad"), F.max(t).alias("last_bad"))


def station_freshness(bronze: DataFrame, as_of: str) -> DataFrame:
    """Latest reading at or before ``as_of`` per station and its age in whole hours."""
    ref = F.lit(as_of).cast("timestamp")
    t = F.col("fecha_carg")
    latest = bronze.groupBy(F.col("objectid").alias("station_id")).agg(
        F.max(F.when(t <= ref, t)).alias("latest"))
    age = F.floor((F.unix_micros(ref) - F.unix_micros(F.col("latest"))) / F.lit(3_600_000_000))
    return latest.withColumn("hours_stale", age.cast("bigint"))


def declared_pollutants(parametros):
    """Pollutant column names a station's ``parametros`` text declares."""
    items = F.transform(F.split(parametros, ","), lambda s: F.lower(F.trim(s)))
    return F.transform(items, lambda s: F.when(s.isin("pm2.5", "pm25"), F.lit("pm25")).otherwise(s))


def sensor_coverage(bronze: DataFrame) -> DataFrame:
    """Per station and pollutant: declared anywhere, rows, rows with the column filled.

    Rows are first counted per (station, parametros) text, which has few distinct values,
    so the list is parsed once per distinct text rather than once per row.
    """
    per_text = bronze.groupBy(F.col("objectid").alias("station_id"), "parametros").agg(
        _count("rows"), *[F.count(p).alias(f"f_{p}") for p in POLLUTANTS])
    declared = declared_pollutants(F.col("parametros"))
    aggs = [F.sum("rows").cast("bigint").alias("rows")]
    for p in POLLUTANTS:
        aggs.append(F.coalesce(F.bool_or(F.array_contains(declared, p)), F.lit(False)).alias(f"d_{p}"))
        aggs.append(F.sum(f"f_{p}").cast("bigint").alias(f"f_{p}"))
    per_station = per_text.groupBy("station_id").agg(*aggs)
    stacked = ", ".join(f"'{p}', d_{p}, f_{p}" for p in POLLUTANTS)
    return per_station.selectExpr(
        "station_id", f"stack({len(POLLUTANTS)}, {stacked}) AS (pollutant, declared, filled_rows)", "rows"
    ).select("station_id", "pollutant", "declared", "rows", "filled_rows")


def station_coordinates(readings: DataFrame) -> DataFrame:
    """Distinct coordinate pairs per station with their reading counts (NULL is a value)."""
    return readings.groupBy("station_id", "latitude", "longitude").agg(_count("reading_count"))


def reading_calendar(readings: DataFrame) -> DataFrame:
    """Each date with readings: Sunday week start and end, week number, year, day of week."""
    per_day = readings.groupBy(calendar.reading_date(F.col("measured_at")).alias("day")).agg(_count("readings"))
    d = F.col("day")
    return per_day.select(
        "day", calendar.week_start(d).alias("week_start"), calendar.week_end(d).alias("week_end"),
        calendar.week_number(d).alias("week_number"), calendar.year_of(d).alias("year"),
        calendar.day_of_week(d).alias("day_of_week"), "readings")


def hourly_completeness(readings: DataFrame) -> DataFrame:
    """Hours of the day with at least one reading, per station and day."""
    t = F.col("measured_at")
    keyed = readings.select("station_id", calendar.reading_date(t).alias("day"), F.hour(t).alias("_h"))
    out = keyed.groupBy("station_id", "day").agg(
        F.expr("CAST(bit_count(bit_or(shiftleft(1L, _h))) AS BIGINT)").alias("hours_with_data"),
        _count("reading_count"))
    return out.select("station_id", "day", "hours_with_data",
                      (F.lit(24) - F.col("hours_with_data")).cast("bigint").alias("missing_hours"),
                      "reading_count")


def daily_band_counts(detail: DataFrame) -> DataFrame:
    """Readings per day, station, pollutant (pm25, no2) and band; one shuffle for both."""
    long = detail.selectExpr("day", "station_id", "stack(2, 'pm25', pm25_band, 'no2', no2_band) AS (pollutant, band)")
    return long.groupBy("day", "station_id", "pollutant", "band").agg(_count("readings"))


def monthly_band_mix(detail: DataFrame) -> DataFrame:
    """Share of each station's monthly readings in each PM2.5 band."""
    counts = detail.groupBy("station_id", calendar.month_start(F.col("day")).alias("month"), "pm25_band") \
        .agg(_count("readings"))
    total = F.sum("readings").over(Window.partitionBy("station_id", "month"))
    return counts.withColumn("share", F.col("readings") / total)


def normalized_status(status):
    """Reported status with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(status, r"^\s+|\s+$", ""))


def status_band_crosstab(detail: DataFrame) -> DataFrame:
    """Reported status (trimmed, lower case) against the computed PM2.5 band."""
    return detail.groupBy(normalized_status(F.col("reported_status")).alias("status"), "pm25_band") \
        .agg(_count("readings"))


def reading_range_outliers(readings: DataFrame, ranges: Sequence = READING_RANGES) -> DataFrame:
    """Distinct out-of-range (station, time, pollutant, value) with their row counts."""
    stacked = ", ".join(f"'{c}', {c}, {lo}D, {hi}D" for c, lo, hi in ranges)
    long = readings.selectExpr("station_id", "measured_at",
                               f"stack({len(ranges)}, {stacked}) AS (pollutant, value, lo, hi)")
    v = F.col("value")
    bad = long.filter(v.isNotNull() & ((v < F.col("lo")) | (v > F.col("hi"))))
    return bad.groupBy("station_id", "measured_at", "pollutant", "value").agg(_count("rows"))


def approx_pm25_percentiles_weekly(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile of PM2.5 per station and Sunday week.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy, a
    tenth of the 1% allowed), so
    memory does not grow with a hot station's row count.
    """
    keyed = readings.filter(F.col("pm25").isNotNull()).select(
        calendar.week_start(calendar.reading_date(F.col("measured_at"))).alias("week_start"),
        "station_id", "pm25")
    q = F.percentile_approx("pm25", [0.5, 0.95], accuracy)
    out = keyed.groupBy("week_start", "station_id").agg(_count("readings"), q.alias("_q"))
    return out.select("week_start", "station_id", "readings",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_distinct_stations_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact readings and HyperLogLog++ estimate of distinct stations per day."""
    return readings.groupBy(calendar.reading_date(F.col("measured_at")).alias("day")).agg(
        _count("readings"), F.approx_count_distinct("station_id", rsd).cast("bigint").alias("stations"))


# Reference SQL (DuckDB) for the reports above, over the tables as views.
_B = "bronze_readings"
_S = NORMALIZE_READINGS_SQL
_UTC_DAY = "CAST(measured_at AT TIME ZONE 'UTC' AS DATE)"

DEDUP_BRONZE_SQL = f"SELECT {', '.join(BRONZE_COLUMNS)}, count(*) AS copies FROM {_B} GROUP BY ALL"

DUPLICATE_READING_REPORT_SQL = f"""
SELECT objectid AS station_id, fecha_carg AS measured_at, count(*) AS copies,
  count(DISTINCT (no2, pm10, pm25, so2, o3, co, calidad_am)) AS versions,
  count(DISTINCT ({', '.join(BRONZE_COLUMNS)})) = 1 AS exact_copies
FROM {_B} WHERE fecha_carg IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

STATION_NAME_CHANGES_SQL = f"""
WITH n AS (SELECT objectid, nombre, min(fecha_carg) f, max(fecha_carg) l, count(*) r FROM {_B} GROUP BY 1, 2)
SELECT objectid AS station_id, nombre AS station_name, f AS first_seen, l AS last_seen, r AS rows
FROM n WHERE objectid IN (SELECT objectid FROM n GROUP BY 1 HAVING count(*) > 1)"""

STATION_COORDINATES_SQL = f"SELECT station_id, latitude, longitude, count(*) AS reading_count FROM ({_S}) GROUP BY ALL"

READING_CALENDAR_SQL = f"""
WITH d AS (SELECT {_UTC_DAY} AS day, count(*) AS readings FROM ({_S}) GROUP BY 1)
SELECT day, CAST(day - dayofweek(day) * INTERVAL 1 DAY AS DATE) AS week_start,
  CAST(day - dayofweek(day) * INTERVAL 1 DAY + INTERVAL 6 DAY AS DATE) AS week_end,
  CAST(strftime(day, '%U') AS BIGINT) AS week_number, CAST(year(day) AS BIGINT) AS year,
  CAST(dayofweek(day) + 1 AS BIGINT) AS day_of_week, readings FROM d"""

HOURLY_COMPLETENESS_SQL = f"""
SELECT station_id, {_UTC_DAY} AS day, count(DISTINCT hour(measured_at AT TIME ZONE 'UTC')) AS hours_with_data,
  24 - count(DISTINCT hour(measured_at AT TIME ZONE 'UTC')) AS missing_hours, count(*) AS reading_count
FROM ({_S}) GROUP BY 1, 2"""

DAILY_BAND_COUNTS_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT day, station_id, pollutant, band, count(*) AS readings FROM (
  SELECT day, station_id, 'pm25' AS pollutant, pm25_band AS band FROM d
  UNION ALL SELECT day, station_id, 'no2', no2_band FROM d) GROUP BY ALL"""

MONTHLY_BAND_MIX_SQL = f"""
WITH d AS ({DETAIL_SQL}), c AS (
  SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month, pm25_band, count(*) AS readings FROM d GROUP BY ALL)
SELECT *, readings / sum(readings) OVER (PARTITION BY station_id, month) AS share FROM c"""

STATUS_BAND_CROSSTAB_SQL = f"""
WITH d AS ({DETAIL_SQL})
SELECT lower(regexp_replace(reported_status, '^\\s+|\\s+$', '', 'g')) AS status, pm25_band, count(*) AS readings
FROM d GROUP BY ALL"""

READING_RANGE_OUTLIERS_SQL = f"""
WITH s AS ({_S})
SELECT station_id, measured_at, pollutant, value, count(*) AS rows FROM (
  SELECT station_id, measured_at, 'no2' AS pollutant, no2 AS value, 0 lo, 500 hi FROM s
  UNION ALL SELECT station_id, measured_at, 'pm10', pm10, 0, 600 FROM s
  UNION ALL SELECT station_id, measured_at, 'pm25', pm25, 0, 500 FROM s)
WHERE value IS NOT NULL AND (value < lo OR value > hi) GROUP BY ALL"""

SENSOR_COVERAGE_SQL = f"""
WITH b AS (SELECT objectid, so2, no2, o3, co, pm10, pm25,
    list_transform(string_split(parametros, ','),
      lambda x: CASE WHEN lower(trim(x)) IN ('pm2.5', 'pm25') THEN 'pm25' ELSE lower(trim(x)) END) AS decl
  FROM {_B}),
p AS (SELECT * FROM (VALUES ('no2'), ('pm10'), ('pm25'), ('so2'), ('o3'), ('co')) v(pollutant))
SELECT objectid AS station_id, pollutant, coalesce(bool_or(list_contains(decl, pollutant)), false) AS declared,
  count(*) AS rows,
  count(CASE pollutant WHEN 'no2' THEN no2 WHEN 'pm10' THEN pm10 WHEN 'pm25' THEN pm25
    WHEN 'so2' THEN so2 WHEN 'o3' THEN o3 ELSE co END) AS filled_rows
FROM b, p GROUP BY 1, 2"""

APPROX_DISTINCT_STATIONS_DAILY_SQL = f"""
SELECT {_UTC_DAY} AS day, count(*) AS readings, count(DISTINCT station_id) AS stations FROM ({_S}) GROUP BY 1"""


def clock_outliers_sql(start: str, end: str) -> str:
    return f"""
SELECT objectid AS station_id, count_if(fecha_carg < TIMESTAMPTZ '{start}+00') AS early,
  count_if(fecha_carg > TIMESTAMPTZ '{end}+00') AS late, min(fecha_carg) AS first_bad, max(fecha_carg) AS last_bad
FROM {_B} WHERE fecha_carg < TIMESTAMPTZ '{start}+00' OR fecha_carg > TIMESTAMPTZ '{end}+00' GROUP BY 1"""


def station_freshness_sql(as_of: str) -> str:
    return f"""
WITH l AS (SELECT objectid AS station_id, max(CASE WHEN fecha_carg <= TIMESTAMPTZ '{as_of}+00' THEN fecha_carg END) AS latest
  FROM {_B} GROUP BY 1)
SELECT station_id, latest,
  CAST(floor((epoch_us(TIMESTAMPTZ '{as_of}+00') - epoch_us(latest)) / 3600000000) AS BIGINT) AS hours_stale FROM l"""
