"""Declarative data-quality checks over gold tables.

Each check returns the violating rows or groups; a check passes when it returns none.
``mart_assertions`` evaluates the configured set in one aggregation pass per table plus
one grouping for uniqueness, and reports every assertion as a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift.operators import rollups


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key combinations occurring more than once, with how often they occur."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside ``values`` with their row counts; NULL passes."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(*values))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def check_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose ``column`` lies outside ``[lo, hi]``; NULL passes."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ((c < lo) | (c > hi)))


@dataclass(frozen=True)
class Assertion:
    check: str          # not_null, unique, accepted_values or range
    column: str         # checked column, or key columns joined by commas
    severity: str = "error"
    values: tuple = ()  # accepted values
    lo: float | None = None
    hi: float | None = None


# Means plausible for a day at one station (µg/m³), reported as warnings.
DAILY_MEAN_RANGES = (("avg_no2", 0, 500), ("avg_pm10", 0, 600), ("avg_pm25", 0, 500))


def mart_assertions(time_key: str, city: str, ranges=()) -> list[Assertion]:
    """The configured assertions of the daily (``day``) or hourly (``hour_start``) table."""
    out = [Assertion("unique", f"{time_key},station_id,city")]
    out += [Assertion("not_null", c) for c in (time_key, "city", "station_id", "station_name", "reading_count")]
    out.append(Assertion("accepted_values", "city", values=(city,)))
    out += [Assertion("range", c, "warn", lo=lo, hi=hi) for c, lo, hi in ranges]
    return out


def _failures(a: Assertion):
    """How often an assertion other than uniqueness fails, as an aggregate."""
    c = F.col(a.column)
    if a.check == "not_null":
        return F.count_if(c.isNull())
    if a.check == "accepted_values":
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(*a.values), c))
    return F.count_if(c.isNotNull() & ((c < a.lo) | (c > a.hi)))


def partition_failures(df: DataFrame, partition: str, assertions: Sequence[Assertion]) -> DataFrame:
    """Assertions evaluated on each date alone: partition_date, row_count, errors, warnings.

    Errors and warnings sum the failures of the assertions of that severity.
    """
    by_date = {severity: F.lit(0) for severity in ("error", "warn")}
    unique = []
    for a in assertions:
        if a.check == "unique":
            unique.append(a)
        else:
            by_date[a.severity] = by_date[a.severity] + _failures(a)
    out = df.groupBy(partition).agg(F.count(F.lit(1)).alias("row_count"), by_date["error"].alias("_error"),
                                    by_date["warn"].alias("_warn"))
    for a in unique:
        repeated = check_unique(df, [partition, *[k for k in a.column.split(",") if k != partition]]) \
            .groupBy(F.col(partition).alias("_date")).agg(F.count(F.lit(1)).alias("_repeated"))
        out = out.join(repeated, F.col(partition).eqNullSafe(F.col("_date")), "left") \
            .withColumn(f"_{a.severity}", F.col(f"_{a.severity}") + F.coalesce("_repeated", F.lit(0))) \
            .drop("_date", "_repeated")
    return out.select(F.col(partition).alias("partition_date"), "row_count",
                      F.col("_error").cast("bigint").alias("errors"), F.col("_warn").cast("bigint").alias("warnings"))


def evaluate(df: DataFrame, mart: str, assertions: Sequence[Assertion]) -> DataFrame:
    """One row per assertion: mart, check, column_name, severity, failures, status."""
    exprs, labels = [], []
    unique_checks = []
    for i, a in enumerate(assertions):
        if a.check == "unique":
            unique_checks.append((i, a))
            continue
        exprs.append(_failures(a).cast("bigint").alias(f"f{i}"))
        labels.append((i, a))
    parts = []
    if exprs:
        stacked = ", ".join(
            f"'{a.check}', '{a.column}', '{a.severity}', f{i}" for i, a in labels
        )
        parts.append(df.agg(*exprs).selectExpr(
            f"stack({len(labels)}, {stacked}) AS (check, column_name, severity, failures)"))
    for i, a in unique_checks:
        keys = a.column.split(",")
        dupes = check_unique(df, keys).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        parts.append(dupes.select(F.lit(a.check).alias("check"), F.lit(a.column).alias("column_name"),
                                  F.lit(a.severity).alias("severity"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return out.select(F.lit(mart).alias("mart"), "check", "column_name", "severity", "failures",
                      status.alias("status"))


def run_mart_checks(daily: DataFrame, hourly: DataFrame, city: str) -> DataFrame:
    """The seventeen assertions on the daily and hourly tables."""
    return evaluate(daily, "daily", mart_assertions("day", city, DAILY_MEAN_RANGES)).unionByName(
        evaluate(hourly, "hourly", mart_assertions("hour_start", city)))


def null_counts(df: DataFrame, mart: str, columns: Sequence[str]) -> DataFrame:
    """NULL rows per column, one pass: mart, column_name, null_rows, passed."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"'{mart}' AS mart", f"stack({len(columns)}, {stacked}) AS (column_name, null_rows)") \
        .withColumn("passed", F.col("null_rows") == 0)


def duplicate_keys(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Daily and hourly key combinations that occur more than once."""
    d = check_unique(daily, ["day", "station_id", "city"]).select(
        F.lit("daily").alias("mart"), F.col("day").cast("timestamp").alias("period"),
        "station_id", "city", "occurrences")
    h = check_unique(hourly, ["hour_start", "station_id", "city"]).select(
        F.lit("hourly").alias("mart"), F.col("hour_start").alias("period"),
        "station_id", "city", "occurrences")
    return d.unionByName(h)


def range_violations(daily: DataFrame, ranges=DAILY_MEAN_RANGES) -> DataFrame:
    """Daily rows and mean columns outside their range: day, station, column_name, value."""
    stacked = ", ".join(f"'{c}', {c}, {lo}D, {hi}D" for c, lo, hi in ranges)
    long = daily.selectExpr("day", "station_id", "station_name",
                            f"stack({len(ranges)}, {stacked}) AS (column_name, value, lo, hi)")
    return long.filter(F.col("value").isNotNull() & ((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))) \
        .select("day", "station_id", "station_name", "column_name", "value")


# Status labels the API is documented to report.
ACCEPTED_STATUS_LABELS = ("Good", "Fair", "Moderate", "Poor", "Very Poor", "Extremely Poor")


_DAILY = rollups.DAILY_ROLLUP_SQL
_HOURLY = rollups.HOURLY_ROLLUP_SQL

CHECK_NOT_NULL_MARTS_SQL = f"""
WITH d AS ({_DAILY}), h AS ({_HOURLY})
SELECT 'daily' AS mart, c AS column_name, n AS null_rows, n = 0 AS passed FROM (
  SELECT 'day' c, count_if(day IS NULL) n FROM d UNION ALL SELECT 'city', count_if(city IS NULL) FROM d
  UNION ALL SELECT 'station_id', count_if(station_id IS NULL) FROM d
  UNION ALL SELECT 'station_name', count_if(station_name IS NULL) FROM d
  UNION ALL SELECT 'reading_count', count_if(reading_count IS NULL) FROM d)
UNION ALL
SELECT 'hourly', c, n, n = 0 FROM (
  SELECT 'hour_start' c, count_if(hour_start IS NULL) n FROM h UNION ALL SELECT 'city', count_if(city IS NULL) FROM h
  UNION ALL SELECT 'station_id', count_if(station_id IS NULL) FROM h
  UNION ALL SELECT 'station_name', count_if(station_name IS NULL) FROM h
  UNION ALL SELECT 'reading_count', count_if(reading_count IS NULL) FROM h)"""

CHECK_UNIQUE_MARTS_SQL = f"""
WITH d AS ({_DAILY}), h AS ({_HOURLY})
SELECT 'daily' AS mart, CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' AS period, station_id, city, count(*) AS occurrences
FROM d GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'hourly', hour_start, station_id, city, count(*) FROM h GROUP BY ALL HAVING count(*) > 1"""

CHECK_RANGE_MEANS_SQL = f"""
WITH d AS ({_DAILY})
SELECT day, station_id, station_name, column_name, value FROM (
  SELECT day, station_id, station_name, 'avg_no2' AS column_name, avg_no2 AS value, 0 lo, 500 hi FROM d
  UNION ALL SELECT day, station_id, station_name, 'avg_pm10', avg_pm10, 0, 600 FROM d
  UNION ALL SELECT day, station_id, station_name, 'avg_pm25', avg_pm25, 0, 500 FROM d)
WHERE value IS NOT NULL AND (value < lo OR value > hi)"""

CHECK_STATUS_LABELS_SQL = """
SELECT calidad_am AS value, count(*) AS rows FROM bronze_readings
WHERE calidad_am IS NOT NULL AND calidad_am NOT IN ('Good', 'Fair', 'Moderate', 'Poor', 'Very Poor', 'Extremely Poor')
GROUP BY 1"""


def _mart_checks_sql(rel: str, mart: str, time_key: str, city: str, ranges) -> str:
    rows = [f"SELECT 'unique' AS \"check\", '{time_key},station_id,city' AS column_name, 'error' AS severity, "
            f"(SELECT count(*) FROM (SELECT 1 FROM {rel} GROUP BY {time_key}, station_id, city HAVING count(*) > 1)) AS failures"]
    for c in (time_key, "city", "station_id", "station_name", "reading_count"):
        rows.append(f"SELECT 'not_null', '{c}', 'error', (SELECT count_if({c} IS NULL) FROM {rel})")
    rows.append(f"SELECT 'accepted_values', 'city', 'error', "
                f"(SELECT count(DISTINCT city) FROM {rel} WHERE city IS NOT NULL AND city <> '{city}')")
    for c, lo, hi in ranges:
        rows.append(f"SELECT 'range', '{c}', 'warn', (SELECT count_if({c} < {lo} OR {c} > {hi}) FROM {rel})")
    body = " UNION ALL ".join(rows)
    return (f"SELECT '{mart}' AS mart, \"check\", column_name, severity, CAST(failures AS BIGINT) AS failures, "
            f"CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status "
            f"FROM ({body})")


RUN_MART_QUALITY_CHECKS_SQL = (
    f"WITH d AS ({_DAILY}), h AS ({_HOURLY}) "
    + _mart_checks_sql("d", "daily", "day", "Valencia", DAILY_MEAN_RANGES)
    + " UNION ALL "
    + _mart_checks_sql("h", "hourly", "hour_start", "Valencia", ())
)


def _partition_failures_sql(rel: str, mart: str, time_key: str, date: str, ranges) -> str:
    nulls = " + ".join(f"count_if({c} IS NULL)" for c in (time_key, "city", "station_id", "station_name", "reading_count"))
    warnings = " + ".join(f"count_if(coalesce({c} < {lo} OR {c} > {hi}, false))" for c, lo, hi in ranges) or "0"
    return f"""
SELECT '{mart}' AS mart, r.d AS partition_date, count(*) AS row_count,
  CAST({nulls} + coalesce(any_value(repeated), 0) AS BIGINT) AS errors, CAST({warnings} AS BIGINT) AS warnings
FROM (SELECT *, {date} AS d FROM {rel}) r LEFT JOIN (SELECT d, count(*) AS repeated FROM
  (SELECT {date} AS d FROM {rel} GROUP BY {time_key}, station_id, city HAVING count(*) > 1) GROUP BY d) k ON k.d = r.d
GROUP BY r.d"""


_HOUR_DATE = "CAST(hour_start AT TIME ZONE 'UTC' AS DATE)"
CHECKED_PARTITIONS_SQL = f"""
WITH d AS ({_DAILY}), h AS ({_HOURLY}),
p AS ({_partition_failures_sql("d", "daily", "day", "day", DAILY_MEAN_RANGES)}
  UNION ALL {_partition_failures_sql("h", "hourly", "hour_start", _HOUR_DATE, ())})
SELECT *, errors = 0 AS published FROM p"""
