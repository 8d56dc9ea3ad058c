"""Air quality against published scales: the hourly index and the yearly limit values.

Both start from a station's hourly means, all of its names together. That table has at most
one row per station and hour, so a station that reports far more often than others weighs no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airsift import session
from airsift.functions import calendar
from airsift.functions.rounding import as_decimal6, micros_sql, rounded_mean, rounded_mean_sql, rounded_ratio_sql
from airsift.operators.readings import NORMALIZE_READINGS_SQL
from airsift.schemas import POLLUTANTS

# Upper bounds of the European index's levels 1 to 5, in µg/m³; the order settles ties.
INDEX_BOUNDS = {
    "pm25": (10, 20, 25, 50, 75),
    "pm10": (20, 40, 50, 100, 150),
    "no2": (40, 90, 120, 230, 340),
    "o3": (50, 100, 130, 240, 380),
    "so2": (100, 200, 350, 500, 750),
}
INDEX_STATUS = ("good", "fair", "moderate", "poor", "very poor", "extremely poor")
# Particles count with their mean over a day's hours, of which so many must be known.
RUNNING, RUNNING_HOURS, LEAST_HOURS = ("pm25", "pm10"), 24, 18

# European limit values in µg/m³, each with the exceedances allowed in a year.
LIMITS = {
    "no2_hour": (200, 18),
    "no2_year": (40, 0),
    "pm10_day": (50, 35),
    "pm10_year": (40, 0),
    "pm25_year": (25, 0),
    "o3_day": (120, 25),
}
OZONE_HOURS, LEAST_OZONE_HOURS = 8, 6


def station_hours(readings: DataFrame) -> DataFrame:
    """``station_id, hour_start`` and the rounded mean of every pollutant in that hour."""
    return readings.groupBy("station_id", calendar.hour_start(F.col("measured_at")).alias("hour_start")) \
        .agg(*[rounded_mean(F.col(p)).alias(p) for p in POLLUTANTS])


def _running_mean(pollutant: str) -> Column:
    """Mean of the hour values in the day that ends with each hour, if enough are known."""
    hours = Window.partitionBy("station_id").orderBy(F.unix_seconds("hour_start")) \
        .rangeBetween(-3600 * (RUNNING_HOURS - 1), 0)
    value = as_decimal6(F.col(pollutant))
    known = F.count(value).over(hours)
    return F.when(known >= LEAST_HOURS, F.round(F.sum(value).over(hours) / known, 2).cast("double"))


def hourly_index(readings: DataFrame) -> DataFrame:
    """``station_id, hour_start, level, status, pollutant``: the worst pollutant's level per hour.

    Gases count with the hour's own mean. Hours in which no pollutant can be judged have no row.
    """
    values = station_hours(readings).withColumns({p: _running_mean(p) for p in RUNNING})
    levels = values.select("station_id", "hour_start", *[
        F.when(F.col(p).isNotNull(), 1 + sum((F.col(p) > bound).cast("int") for bound in bounds)).alias(p)
        for p, bounds in INDEX_BOUNDS.items()])
    worst = F.greatest(*INDEX_BOUNDS)
    return levels.withColumn("level", worst).filter("level IS NOT NULL").select(
        "station_id", "hour_start", F.col("level").cast("bigint").alias("level"),
        F.element_at(F.lit(list(INDEX_STATUS)), F.col("level")).alias("status"),
        F.coalesce(*[F.when(F.col(p) == F.col("level"), F.lit(p)) for p in INDEX_BOUNDS]).alias("pollutant"))


def _ozone_days(hours: DataFrame) -> DataFrame:
    """``day, station_id, value``: the greatest mean of eight successive hours that ends on a date.

    Each hour's value is handed to the eight spans it lies in, so spans that end in an hour
    without readings count as well.
    """
    end = F.explode(F.sequence(F.lit(0), F.lit(OZONE_HOURS - 1)))
    spans = hours.filter("o3 IS NOT NULL").select("station_id", "hour_start", "o3", end.alias("later")) \
        .groupBy("station_id", F.expr("hour_start + make_interval(0, 0, 0, 0, later)").alias("end")) \
        .agg(rounded_mean(F.col("o3")).alias("value"), F.count("o3").alias("known")) \
        .filter(F.col("known") >= LEAST_OZONE_HOURS)
    return spans.groupBy(F.to_date("end").alias("day"), "station_id").agg(F.max("value").alias("value"))


def annual_limits(readings: DataFrame) -> DataFrame:
    """``year, station_id, rule, tested, exceedances, highest, kept`` for every rule of ``LIMITS``.

    Day and year values are means of hour values, each rounded before it is used further. A
    rule without any value in a year has no row.
    """
    hours = session.saved(station_hours(readings), "station-hours", session.MANY_SHARES)
    day, year = F.to_date("hour_start"), F.year("hour_start")

    def means(pollutant: str, period: Column) -> DataFrame:
        return hours.groupBy(period.alias("period"), "station_id").agg(rounded_mean(F.col(pollutant)).alias("value"))

    def values(rule: str, rows: DataFrame, of_year: Column) -> DataFrame:
        return rows.select(of_year.cast("bigint").alias("year"), "station_id", F.lit(rule).alias("rule"), "value")

    found = values("no2_hour", hours.withColumn("value", F.col("no2")), year) \
        .unionByName(values("pm10_day", means("pm10", day), F.year("period"))) \
        .unionByName(values("o3_day", _ozone_days(hours), F.year("day")))
    for pollutant in ("no2", "pm10", "pm25"):
        found = found.unionByName(values(f"{pollutant}_year", means(pollutant, year), F.col("period")))

    def of_rule(place: int) -> Column:
        chosen = F.lit(None)
        for rule, limit in LIMITS.items():
            chosen = F.when(F.col("rule") == rule, limit[place]).otherwise(chosen)
        return chosen

    return found.filter("value IS NOT NULL").groupBy("year", "station_id", "rule").agg(
        F.count("value").alias("tested"), F.count_if(F.col("value") > of_rule(0)).alias("exceedances"),
        F.max("value").alias("highest")).withColumn("kept", F.col("exceedances") <= of_rule(1))


STATION_HOURS_SQL = f"""SELECT station_id, date_trunc('hour', measured_at AT TIME ZONE 'UTC') AS h,
  {', '.join(f'{rounded_mean_sql(p)} AS {p}' for p in POLLUTANTS)}
FROM ({NORMALIZE_READINGS_SQL}) s GROUP BY 1, 2"""


def _level_sql(p: str) -> str:
    above = " + ".join(f"CAST({p} > {bound} AS INTEGER)" for bound in INDEX_BOUNDS[p])
    return f"CASE WHEN {p} IS NOT NULL THEN 1 + {above} END AS {p}"


HOURLY_INDEX_SQL = f"""
WITH h AS ({STATION_HOURS_SQL}),
r AS (SELECT station_id, h, no2, o3, so2,
    {', '.join(f'sum({micros_sql(p)}) OVER w AS s_{p}, count({p}) OVER w AS n_{p}' for p in RUNNING)} FROM h
  WINDOW w AS (PARTITION BY station_id ORDER BY h RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)),
v AS (SELECT station_id, h, no2, o3, so2,
    {', '.join(f'CASE WHEN n_{p} >= 18 THEN {rounded_ratio_sql(f"s_{p}", f"n_{p}")} END AS {p}' for p in RUNNING)} FROM r),
l AS (SELECT station_id, h, {', '.join(map(_level_sql, INDEX_BOUNDS))} FROM v),
g AS (SELECT *, greatest(pm25, pm10, no2, o3, so2) AS level FROM l)
SELECT station_id, h AT TIME ZONE 'UTC' AS hour_start, CAST(level AS BIGINT) AS level,
  ['good', 'fair', 'moderate', 'poor', 'very poor', 'extremely poor'][level] AS status,
  CASE level WHEN pm25 THEN 'pm25' WHEN pm10 THEN 'pm10' WHEN no2 THEN 'no2' WHEN o3 THEN 'o3' ELSE 'so2' END AS pollutant
FROM g WHERE level IS NOT NULL"""

ANNUAL_LIMITS_SQL = f"""
WITH h AS ({STATION_HOURS_SQL}),
spans AS (SELECT e.station_id, e.h, {rounded_mean_sql('o3')} AS v
  FROM (SELECT DISTINCT station_id, h + later * INTERVAL 1 HOUR AS h FROM h, range(8) r(later)) e
  JOIN h ON h.station_id = e.station_id AND h.h BETWEEN e.h - INTERVAL 7 HOURS AND e.h
  GROUP BY 1, 2 HAVING count(o3) >= 6),
v AS (SELECT year(h) AS year, station_id, 'no2_hour' AS rule, no2 AS v, 200 AS most, 18 AS allowed FROM h
  UNION ALL SELECT year(h), station_id, 'no2_year', {rounded_mean_sql('no2')}, 40, 0 FROM h GROUP BY 1, 2
  UNION ALL SELECT year(h), station_id, 'pm10_year', {rounded_mean_sql('pm10')}, 40, 0 FROM h GROUP BY 1, 2
  UNION ALL SELECT year(h), station_id, 'pm25_year', {rounded_mean_sql('pm25')}, 25, 0 FROM h GROUP BY 1, 2
  UNION ALL SELECT year(any_value(h)), station_id, 'pm10_day', {rounded_mean_sql('pm10')}, 50, 35 FROM h
    GROUP BY station_id, CAST(h AS DATE)
  UNION ALL SELECT year(any_value(h)), station_id, 'o3_day', max(v), 120, 25 FROM spans GROUP BY station_id, CAST(h AS DATE))
SELECT year, station_id, rule, count(*) AS tested, count(*) FILTER (v > most) AS exceedances, max(v) AS highest,
  count(*) FILTER (v > most) <= any_value(allowed) AS kept
FROM v WHERE v IS NOT NULL GROUP BY 1, 2, 3"""
