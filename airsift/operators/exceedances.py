"""Limit-value exceedances and outage gaps per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airsift.functions import calendar
from airsift.operators import rollups

# 24-hour guideline levels (µg/m³) that daily means are compared with.
DAILY_LIMITS = (("pm25", 15.0), ("no2", 25.0))


def daily_exceedances(daily: DataFrame, limits=DAILY_LIMITS) -> DataFrame:
    """Days per station whose rounded daily mean is above a limit: station, day, pollutant, mean, limit."""
    stacked = ", ".join(f"'{p}', avg_{p}, {lim}D" for p, lim in limits)
    long = daily.selectExpr("station_id", "station_name", "day",
                            f"stack({len(limits)}, {stacked}) AS (pollutant, daily_mean, limit_value)")
    return long.filter(F.col("daily_mean") > F.col("limit_value"))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Runs of whole hours without any reading between a station's readings, longest first.

    Hours with readings are first reduced to one row per station and hour (bounded by
    the time span, whatever a station's reading rate), so the per-station ordering works
    on a small table.
    """
    hours = readings.select("station_id", calendar.hour_start(F.col("measured_at")).alias("hour")).distinct()
    prev = F.lag("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    with_prev = hours.withColumn("_prev", prev)
    missing = ((F.unix_micros("hour") - F.unix_micros("_prev")) / F.lit(3_600_000_000)).cast("bigint") - 1
    gaps = with_prev.filter(F.col("_prev").isNotNull()).withColumn("missing_hours", missing) \
        .filter(F.col("missing_hours") > 0)
    return gaps.select("station_id", (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                       (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"), "missing_hours")


DAILY_EXCEEDANCES_SQL = f"""
WITH d AS ({rollups.DAILY_ROLLUP_SQL})
SELECT * FROM (
  SELECT station_id, station_name, day, 'pm25' AS pollutant, avg_pm25 AS daily_mean, 15.0::DOUBLE AS limit_value FROM d
  UNION ALL
  SELECT station_id, station_name, day, 'no2', avg_no2, 25.0::DOUBLE FROM d)
WHERE daily_mean > limit_value"""


def plausible_readings_sql(start: str, end: str) -> str:
    """Silver readings stamped from ``start`` to ``end``."""
    return f"""SELECT * FROM ({rollups.NORMALIZE_READINGS_SQL}) s
  WHERE measured_at BETWEEN TIMESTAMPTZ '{start}+00' AND TIMESTAMPTZ '{end}+00'"""


def reading_gaps_sql(start: str, end: str) -> str:
    return f"""
WITH h AS (SELECT DISTINCT station_id, date_trunc('hour', measured_at AT TIME ZONE 'UTC') AS hour
  FROM ({rollups.NORMALIZE_READINGS_SQL}) s
  WHERE measured_at BETWEEN TIMESTAMPTZ '{start}+00' AND TIMESTAMPTZ '{end}+00'),
p AS (SELECT station_id, hour, lag(hour) OVER (PARTITION BY station_id ORDER BY hour) AS prev FROM h)
SELECT station_id, (prev + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS gap_start,
  (hour - INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS gap_end,
  CAST((epoch_us(hour) - epoch_us(prev)) // 3600000000 - 1 AS BIGINT) AS missing_hours
FROM p WHERE prev IS NOT NULL AND (epoch_us(hour) - epoch_us(prev)) // 3600000000 > 1"""


def weekly_band_trend(readings: DataFrame) -> DataFrame:
    """Each station's Sunday-week PM2.5 band next to its band of the week before.

    The band is taken on the exact mean over all the station's readings of the week (names
    and the New Year split merged). ``worsened`` is true when both weeks have data and the
    band moved to a worse class. Weeks are one row per station and week, so the
    previous-week lookup is an equi-join on a small table.
    """
    from airsift.functions import bands

    d = calendar.reading_date(F.col("measured_at"))
    dec = F.col("pm25").try_cast("decimal(18,6)")
    weeks = readings.select("station_id", calendar.week_start(d).alias("week_start"), dec.alias("_v")) \
        .groupBy("station_id", "week_start").agg((F.sum("_v") / F.count("_v")).alias("_mean"))
    weeks = weeks.select("station_id", "week_start", bands.week_band(F.col("_mean")).alias("week_band"))
    prev = weeks.select("station_id", F.date_add("week_start", 7).alias("week_start"),
                        F.col("week_band").alias("previous_band"))
    rank = {label: i for i, (_, label) in enumerate(bands.WEEK_BANDS)}
    rank[bands.WEEK_TOP] = len(bands.WEEK_BANDS)

    def rank_of(c):
        expr = F.lit(None).cast("int")
        for label, i in rank.items():
            expr = F.when(c == label, F.lit(i)).otherwise(expr)
        return expr

    out = weeks.join(prev, ["station_id", "week_start"], "left")
    worse = F.coalesce(rank_of(F.col("week_band")) > rank_of(F.col("previous_band")), F.lit(False))
    return out.select("station_id", "week_start", "week_band", "previous_band", worse.alias("worsened"))


_WEEK_RANK_SQL = ("CASE {c} WHEN 'Semana Buena' THEN 0 WHEN 'Semana Moderada' THEN 1 WHEN 'Semana Pobre' THEN 2 "
                  "WHEN 'Semana Muy Contaminada' THEN 3 END")

WEEKLY_BAND_TREND_SQL = f"""
WITH s AS ({rollups.NORMALIZE_READINGS_SQL}),
w AS (SELECT station_id, CAST(CAST(measured_at AT TIME ZONE 'UTC' AS DATE)
      - dayofweek(CAST(measured_at AT TIME ZONE 'UTC' AS DATE)) * INTERVAL 1 DAY AS DATE) AS week_start,
    sum(CAST(pm25 AS DECIMAL(18,6))) / count(pm25) AS m FROM s GROUP BY 1, 2),
b AS (SELECT station_id, week_start, CASE WHEN m IS NULL THEN 'Sin Datos' WHEN m <= 10 THEN 'Semana Buena'
    WHEN m <= 15 THEN 'Semana Moderada' WHEN m <= 25 THEN 'Semana Pobre' ELSE 'Semana Muy Contaminada' END AS week_band
  FROM w)
SELECT b.station_id, b.week_start, b.week_band, p.week_band AS previous_band,
  coalesce({_WEEK_RANK_SQL.format(c='b.week_band')} > {_WEEK_RANK_SQL.format(c='p.week_band')}, false) AS worsened
FROM b LEFT JOIN b p ON p.station_id = b.station_id AND p.week_start = CAST(b.week_start - INTERVAL 7 DAY AS DATE)"""


def pollutant_gaps(readings: DataFrame) -> DataFrame:
    """Runs of reporting hours in which a station sent no value for one pollutant.

    Only runs with a reported value of that pollutant both before and after count (a
    sensor that went silent while the station kept reporting), not a sensor the station
    never had or has not yet installed. Per station the input is one row per reporting
    hour (bounded by the time span), so the ordered windows stay small.
    """
    from airsift.schemas import POLLUTANTS

    hours = readings.groupBy("station_id", calendar.hour_start(F.col("measured_at")).alias("hour")).agg(
        *[(F.count(p) > 0).alias(p) for p in POLLUTANTS])
    stacked = ", ".join(f"'{p}', {p}" for p in POLLUTANTS)
    long = hours.selectExpr("station_id", "hour", f"stack({len(POLLUTANTS)}, {stacked}) AS (pollutant, reported)")
    w = Window.partitionBy("station_id", "pollutant").orderBy("hour")
    whole = Window.partitionBy("station_id", "pollutant")
    seen = F.sum(F.col("reported").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    marked = long.withColumn("_seen", seen).withColumn("_total", F.sum(F.col("reported").cast("int")).over(whole))
    silent = marked.filter(~F.col("reported") & (F.col("_seen") > 0) & (F.col("_seen") < F.col("_total")))
    return silent.groupBy("station_id", "pollutant", "_seen").agg(
        F.min("hour").alias("gap_start"), F.max("hour").alias("gap_end"),
        F.count(F.lit(1)).alias("silent_hours")).drop("_seen")


POLLUTANT_GAPS_SQL = f"""
WITH s AS ({rollups.NORMALIZE_READINGS_SQL}),
h AS (SELECT station_id, date_trunc('hour', measured_at AT TIME ZONE 'UTC') AS hour,
    count(no2) > 0 AS no2, count(pm10) > 0 AS pm10, count(pm25) > 0 AS pm25, count(so2) > 0 AS so2,
    count(o3) > 0 AS o3, count(co) > 0 AS co FROM s GROUP BY 1, 2),
l AS (UNPIVOT h ON no2, pm10, pm25, so2, o3, co INTO NAME pollutant VALUE reported),
m AS (SELECT *, sum(CAST(reported AS INTEGER)) OVER (PARTITION BY station_id, pollutant ORDER BY hour
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen,
    sum(CAST(reported AS INTEGER)) OVER (PARTITION BY station_id, pollutant) AS total FROM l)
SELECT station_id, pollutant, min(hour) AT TIME ZONE 'UTC' AS gap_start, max(hour) AT TIME ZONE 'UTC' AS gap_end,
  count(*) AS silent_hours
FROM m WHERE NOT reported AND seen > 0 AND seen < total GROUP BY station_id, pollutant, seen"""


def monthly_station_summary(readings: DataFrame, limits=DAILY_LIMITS) -> DataFrame:
    """Per station and calendar month: mean NO2, PM10 and PM2.5 over readings, days with
    data, and for PM2.5 and NO2 the share of days with a daily mean (rounded) above its
    guideline, among the days that have one (NULL when none has).

    Station names are merged. Days are first reduced to exact per-day sums and counts, so
    the month step works on one row per station and day.
    """
    from airsift.functions.rounding import DECIMAL6

    d = calendar.reading_date(F.col("measured_at"))
    aggs = []
    for p in ("no2", "pm10", "pm25"):
        v = F.col(p).try_cast(DECIMAL6)
        aggs += [F.sum(v).alias(f"s_{p}"), F.count(v).alias(f"n_{p}")]
    days = readings.groupBy("station_id", d.alias("day")).agg(*aggs)
    month_aggs = [F.round(F.sum(f"s_{p}") / F.sum(f"n_{p}"), 2).cast("double").alias(f"avg_{p}")
                  for p in ("no2", "pm10", "pm25")]
    month_aggs.append(F.count(F.lit(1)).alias("days_with_data"))
    for p, limit in limits:
        daily_mean = F.round(F.col(f"s_{p}") / F.col(f"n_{p}"), 2)
        over, with_mean = F.count_if(daily_mean > limit), F.count(daily_mean)
        month_aggs.append(F.when(with_mean > 0, over / with_mean).alias(f"{p}_days_over_share"))
    return days.groupBy("station_id", calendar.month_start(F.col("day")).alias("month")).agg(*month_aggs)


def _round_half_away_sql(sum_expr: str, count_expr: str) -> str:
    return (f"CAST(sign({sum_expr}) * ((2 * abs({sum_expr}) + {count_expr} * 10000) // "
            f"(2 * nullif({count_expr}, 0) * 10000)) AS DOUBLE) / 100")


MONTHLY_STATION_SUMMARY_SQL = f"""
WITH s AS ({rollups.NORMALIZE_READINGS_SQL}),
d AS (SELECT station_id, CAST(measured_at AT TIME ZONE 'UTC' AS DATE) AS day,
    sum(CAST(round(CAST(no2 AS DECIMAL(18,6)) * 1000000) AS HUGEINT)) AS s_no2, count(no2) AS n_no2,
    sum(CAST(round(CAST(pm10 AS DECIMAL(18,6)) * 1000000) AS HUGEINT)) AS s_pm10, count(pm10) AS n_pm10,
    sum(CAST(round(CAST(pm25 AS DECIMAL(18,6)) * 1000000) AS HUGEINT)) AS s_pm25, count(pm25) AS n_pm25
  FROM s GROUP BY 1, 2)
SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month,
  {_round_half_away_sql('sum(s_no2)', 'sum(n_no2)')} AS avg_no2,
  {_round_half_away_sql('sum(s_pm10)', 'sum(n_pm10)')} AS avg_pm10,
  {_round_half_away_sql('sum(s_pm25)', 'sum(n_pm25)')} AS avg_pm25,
  count(*) AS days_with_data,
  count_if({_round_half_away_sql('s_pm25', 'n_pm25')} > 15.0) / nullif(count(nullif(n_pm25, 0)), 0)
    AS pm25_days_over_share,
  count_if({_round_half_away_sql('s_no2', 'n_no2')} > 25.0) / nullif(count(nullif(n_no2, 0)), 0)
    AS no2_days_over_share
FROM d GROUP BY 1, 2"""


def exposure_ranking(readings: DataFrame, top: int = 5, limit: float = 15.0) -> DataFrame:
    """The ``top`` stations per month by days whose daily mean PM2.5 (rounded) is above ``limit``.

    Ties share a rank (``rank``), so a month can list more than ``top`` stations. The
    ranking runs over one row per station and month, a table the time span bounds.
    """
    d = calendar.reading_date(F.col("measured_at"))
    v = F.col("pm25").try_cast("decimal(18,6)")
    days = readings.groupBy("station_id", d.alias("day")).agg(F.sum(v).alias("s"), F.count(v).alias("n"))
    daily_mean = F.round(F.col("s") / F.col("n"), 2)
    months = days.groupBy("station_id", calendar.month_start(F.col("day")).alias("month")).agg(
        F.count_if(daily_mean > limit).alias("days_over"))
    ranked = months.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("days_over"))))
    return ranked.filter((F.col("rank") <= top) & (F.col("days_over") > 0)) \
        .select("month", F.col("rank").cast("int").alias("rank"), "station_id", "days_over")


def exposure_ranking_sql(start: str, end: str) -> str:
    return f"""
WITH s AS ({rollups.NORMALIZE_READINGS_SQL}),
d AS (SELECT station_id, CAST(measured_at AT TIME ZONE 'UTC' AS DATE) AS day,
    sum(CAST(round(CAST(pm25 AS DECIMAL(18,6)) * 1000000) AS HUGEINT)) AS s_pm25, count(pm25) AS n_pm25
  FROM s WHERE measured_at BETWEEN TIMESTAMPTZ '{start}+00' AND TIMESTAMPTZ '{end}+00' GROUP BY 1, 2),
m AS (SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month,
    count_if({_round_half_away_sql('s_pm25', 'n_pm25')} > 15.0) AS days_over FROM d GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY days_over DESC) AS rank FROM m)
SELECT month, CAST(rank AS INTEGER) AS rank, station_id, days_over FROM r WHERE rank <= 5 AND days_over > 0"""
