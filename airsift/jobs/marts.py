"""Jobs that write, refresh, backfill and replay the gold tables.

Jobs that write put their tables in a fresh folder under the session's checkpoint root
and return what they read back. Stand-in states ("the marts as an earlier run left
them") are produced by the same build code over the bronze rows stamped before a cut.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift import session
from airsift.functions import calendar
from airsift.operators import incremental as I
from airsift.operators import readings as R
from airsift.operators import rollups
from airsift.plans import marts as P
from airsift.plans import publishing
from airsift.sources import marts as M
from airsift.sources import tables

# Replay points inside the sample span (UTC): a midnight cut, a Sunday cut, a run date.
CUT = datetime(2026, 1, 1)
WEEK_CUT = datetime(2025, 12, 28)
AS_OF = date(2026, 1, 7)
BACKFILL_FROM = date(2025, 12, 29)
BACKFILL_TO = date(2026, 1, 4)
REPLAY_START = datetime(2025, 12, 27)
REPLAY_END = datetime(2026, 1, 10)


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.bronze(spark, data_dir)


def _stamped_before(bronze: DataFrame, cut: datetime) -> DataFrame:
    return bronze.filter(F.col("fecha_carg") < calendar.utc(cut))


def _stamped_from(bronze: DataFrame, cut: datetime) -> DataFrame:
    return bronze.filter(F.col("fecha_carg") >= calendar.utc(cut))


def build_gold_marts_full(spark: SparkSession, data_dir: str, city: str = R.DEFAULT_CITY) -> DataFrame:
    """Write all four marts from all of bronze; rows per mart and partition date."""
    root = session.work_dir(spark, "gold")
    P.build_marts(R.normalize_readings(_bronze(spark, data_dir), city), root)
    return M.partition_counts(spark, root)


def high_water_marks(spark: SparkSession, data_dir: str, cut: datetime = CUT,
                     city: str = R.DEFAULT_CITY) -> DataFrame:
    """Cursor of each mart as built from the bronze rows stamped before ``cut``.

    Every mart's time key is a non-decreasing function of the reading time (its hour,
    date or Sunday week start), so all four cursors follow from one maximum over silver.
    """
    s = R.normalize_readings(_stamped_before(_bronze(spark, data_dir), cut), city)
    latest = s.agg(F.max("measured_at").alias("m"))
    m = F.col("m")
    none_ts, none_d = F.lit(None).cast("timestamp"), F.lit(None).cast("date")
    def row(mart, ts, d):
        return F.struct(F.lit(mart).alias("mart"), ts.alias("cursor_ts"), d.alias("cursor_date"))

    rows = F.array(
        row("detail", m, none_d),
        row("hourly", calendar.hour_start(m), none_d),
        row("daily", none_ts, calendar.reading_date(m)),
        row("weekly", none_ts, calendar.week_start(calendar.reading_date(m))),
    )
    return latest.select(F.inline(rows))


def _silver_and_target(spark, data_dir, cut, city):
    bronze = _bronze(spark, data_dir)
    return R.normalize_readings(bronze, city), R.normalize_readings(_stamped_before(bronze, cut), city)


def after_last_reading(spark: SparkSession, data_dir: str, cut: datetime = CUT, lookback=None,
                       city: str = R.DEFAULT_CITY) -> DataFrame:
    """Silver rows the detail table takes next, given a detail table built before ``cut``."""
    from datetime import timedelta

    silver, before = _silver_and_target(spark, data_dir, cut, city)
    cursor = I.high_water_mark(R.reading_detail(before), "measured_at")
    return I.after_last_reading(silver, cursor, lookback or timedelta(0))


def after_last_hour(spark: SparkSession, data_dir: str, cut: datetime = CUT, lookback_hours: int = 0,
                    city: str = R.DEFAULT_CITY) -> DataFrame:
    """Silver rows the hourly table takes next, given an hourly table built before ``cut``."""
    silver, before = _silver_and_target(spark, data_dir, cut, city)
    cursor = I.high_water_mark(rollups.hourly_rollup(before), "hour_start")
    return I.after_last_hour(silver, cursor, lookback_hours)


def day_lookback_slice(spark: SparkSession, data_dir: str, cut: datetime = CUT, days: int = 1,
                       city: str = R.DEFAULT_CITY) -> DataFrame:
    """Daily rows the daily table's next refresh writes: whole days from its cursor minus ``days``."""
    silver, before = _silver_and_target(spark, data_dir, cut, city)
    cursor = I.high_water_mark(rollups.daily_rollup(before), "day")
    return rollups.daily_rollup(I.day_lookback(silver, cursor, days))


def week_lookback_aligned(spark: SparkSession, data_dir: str, as_of: date = AS_OF,
                          city: str = R.DEFAULT_CITY) -> DataFrame:
    silver = R.normalize_readings(_bronze(spark, data_dir), city)
    return rollups.weekly_rollup(I.week_lookback(silver, as_of, align=True))


def week_lookback_unaligned(spark: SparkSession, data_dir: str, as_of: date = AS_OF,
                            city: str = R.DEFAULT_CITY) -> DataFrame:
    silver = R.normalize_readings(_bronze(spark, data_dir), city)
    return rollups.weekly_rollup(I.week_lookback(silver, as_of, align=False))


def _upsert_job(spark, data_dir, cut, city, name):
    root = session.work_dir(spark, f"upsert-{name}")
    bronze = _bronze(spark, data_dir)
    spec = M.MARTS[name]
    P.build_marts(R.normalize_readings(_stamped_before(bronze, cut), city), root, [name])
    updates = P.COMPUTE[name](R.normalize_readings(_stamped_from(bronze, cut), city))
    M.upsert_mart(updates, root, spec)
    return M.read_mart(spark, root, spec)


def upsert_daily_mart(spark: SparkSession, data_dir: str, cut: datetime = CUT,
                      city: str = R.DEFAULT_CITY) -> DataFrame:
    """Daily table built before ``cut``, merged with the daily rows of the readings from ``cut`` on."""
    return _upsert_job(spark, data_dir, cut, city, "daily")


def upsert_weekly_mart(spark: SparkSession, data_dir: str, cut: datetime = WEEK_CUT,
                       city: str = R.DEFAULT_CITY) -> DataFrame:
    """Weekly table built before ``cut``, merged with the weekly rows of the readings from ``cut`` on."""
    return _upsert_job(spark, data_dir, cut, city, "weekly")


def refresh_gold_marts_incremental(spark: SparkSession, data_dir: str, cut: datetime = CUT,
                                   as_of: date = AS_OF, city: str = R.DEFAULT_CITY) -> DataFrame:
    """Marts built before ``cut``, then one refresh over all of bronze; rows per mart and date."""
    root = session.work_dir(spark, "refresh")
    bronze = _bronze(spark, data_dir)
    P.build_marts(R.normalize_readings(_stamped_before(bronze, cut), city), root)
    P.refresh_marts(R.normalize_readings(bronze, city), root, as_of)
    return M.partition_counts(spark, root)


def backfill_marts_by_day(spark: SparkSession, data_dir: str, start: date = BACKFILL_FROM,
                          end: date = BACKFILL_TO, city: str = R.DEFAULT_CITY) -> DataFrame:
    """Empty marts refreshed once per day from ``start`` to ``end``; rows per mart and date."""
    root = session.work_dir(spark, "backfill")
    P.backfill_by_day(R.normalize_readings(_bronze(spark, data_dir), city), root, start, end)
    return M.partition_counts(spark, root)


def publish_checked_marts(spark: SparkSession, data_dir: str, gold_root: str | None = None,
                          city: str = R.DEFAULT_CITY) -> DataFrame:
    """Daily and hourly tables built aside, checked per date, and published where no assertion fails.

    ``gold_root`` holds the published tables (by default new ones in the work folder).
    """
    work = session.work_dir(spark, "publish")
    return publishing.publish_checked(R.normalize_readings(_bronze(spark, data_dir), city), f"{work}/staged",
                                      gold_root or f"{work}/published", city)


def replay_hourly_refreshes(spark: SparkSession, data_dir: str, start: datetime = REPLAY_START,
                            end: datetime = REPLAY_END, city: str = R.DEFAULT_CITY) -> DataFrame:
    """Weekly table left by an hourly refresh schedule with the unaligned weekly lookback."""
    silver = R.normalize_readings(_bronze(spark, data_dir), city)
    return P.replayed_weekly(silver, start, end)


def stale_weekly_rows(spark: SparkSession, data_dir: str, start: datetime = REPLAY_START,
                      end: datetime = REPLAY_END, city: str = R.DEFAULT_CITY) -> DataFrame:
    """Weekly rows where the replayed schedule differs from a full build over the same readings."""
    from airsift.schemas import WEEKLY_COLUMNS

    bronze = _bronze(spark, data_dir)
    replay = P.replayed_weekly(R.normalize_readings(bronze, city), start, end)
    full = rollups.weekly_rollup(R.normalize_readings(_stamped_before(bronze, end), city))
    key = ["week_start", "year", "station_id", "station_name"]
    rest = [c for c in WEEKLY_COLUMNS if c not in key]
    r = replay.select(*[F.col(c).alias(f"r_{c}") for c in key], *[F.col(c).alias(f"r_{c}") for c in rest], F.lit(True).alias("_r"))
    f = full.select(*[F.col(c).alias(f"f_{c}") for c in key], *[F.col(c).alias(f"f_{c}") for c in rest], F.lit(True).alias("_f"))
    # Stations without a name meet too.
    j = r.join(f, [F.col(f"r_{c}").eqNullSafe(F.col(f"f_{c}")) for c in key], "full_outer")
    differs = F.lit(False)
    for c in rest:
        differs = differs | ~F.col(f"r_{c}").eqNullSafe(F.col(f"f_{c}"))
    differs = differs | F.col("_r").isNull() | F.col("_f").isNull()
    return j.filter(differs).select(
        *[F.coalesce(f"r_{c}", f"f_{c}").alias(c) for c in key], F.col("r_reading_count").alias("replay_readings"), F.col("r_days_with_data").alias("replay_days"),
        F.col("f_reading_count").alias("full_readings"), F.col("f_days_with_data").alias("full_days"))


# Reference SQL (DuckDB) of the jobs above at their default parameters.
def _sql_ts(t: datetime) -> str:
    return f"TIMESTAMPTZ '{t.isoformat(sep=' ')}+00'"


def _sql_silver(where: str = "") -> str:
    base = R.NORMALIZE_READINGS_SQL
    return f"SELECT * FROM ({base}) s {('WHERE ' + where) if where else ''}"


def _utc_date(col: str = "measured_at") -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS DATE)"


def _week_start_sql(d: str) -> str:
    return f"CAST({d} - dayofweek({d}) * INTERVAL 1 DAY AS DATE)"


_BEFORE = _sql_silver(f"measured_at < {_sql_ts(CUT)}")

HIGH_WATER_MARKS_SQL = f"""
WITH b AS ({_BEFORE})
SELECT 'detail' AS mart, (SELECT max(measured_at) FROM b) AS cursor_ts, CAST(NULL AS DATE) AS cursor_date
UNION ALL SELECT 'hourly', (SELECT max(date_trunc('hour', measured_at AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' FROM b), NULL
UNION ALL SELECT 'daily', NULL, (SELECT max({_utc_date()}) FROM b)
UNION ALL SELECT 'weekly', NULL, (SELECT max({_week_start_sql(_utc_date())}) FROM b)"""

AFTER_LAST_READING_SQL = _sql_silver(
    f"measured_at > coalesce((SELECT max(measured_at) FROM ({_BEFORE})), TIMESTAMPTZ '0001-01-01 00:00:00+00')")

AFTER_LAST_HOUR_SQL = _sql_silver(
    "date_trunc('hour', measured_at AT TIME ZONE 'UTC') > coalesce((SELECT max(date_trunc('hour', measured_at AT TIME ZONE"
    f" 'UTC')) FROM ({_BEFORE})), TIMESTAMP '0001-01-01 00:00:00')")

DAY_LOOKBACK_SLICE_SQL = rollups.daily_sql(_sql_silver(
    f"{_utc_date()} >= coalesce((SELECT max({_utc_date()}) FROM ({_BEFORE})) - INTERVAL 1 DAY, DATE '0001-01-01')"))


def _week_lookback_sql(align: bool) -> str:
    cut = I.week_cutoff(AS_OF, 7, align)
    return rollups.weekly_sql(_sql_silver(f"{_utc_date()} >= DATE '{cut.isoformat()}'"))


WEEK_LOOKBACK_ALIGNED_SQL = _week_lookback_sql(True)
WEEK_LOOKBACK_UNALIGNED_SQL = _week_lookback_sql(False)


def _upsert_sql(make, cut: datetime, key: str) -> str:
    target = make(_sql_silver(f"measured_at < {_sql_ts(cut)}"))
    updates = make(_sql_silver(f"measured_at >= {_sql_ts(cut)}"))
    return f"""
WITH t AS ({target}), u AS ({updates})
SELECT * FROM t WHERE ({key}) NOT IN (SELECT ({key}) FROM u)
UNION ALL SELECT * FROM u"""


UPSERT_DAILY_MART_SQL = _upsert_sql(rollups.daily_sql, CUT, "day, station_id, city")
UPSERT_WEEKLY_MART_SQL = _upsert_sql(rollups.weekly_sql, WEEK_CUT, "week_start, station_id, city")


def _partition_counts_sql(where: str = "") -> str:
    s = _sql_silver(where)
    return f"""
WITH s AS ({s})
SELECT 'detail' AS mart, {_utc_date()} AS partition_date, count(*) AS row_count FROM s GROUP BY 2
UNION ALL SELECT 'hourly', CAST(hour_start AT TIME ZONE 'UTC' AS DATE), count(*) FROM ({rollups.hourly_sql(s)}) GROUP BY 2
UNION ALL SELECT 'daily', day, count(*) FROM ({rollups.daily_sql(s)}) GROUP BY 2
UNION ALL SELECT 'weekly', week_start, count(*) FROM ({rollups.weekly_sql(s)}) GROUP BY 2"""


BUILD_GOLD_MARTS_FULL_SQL = _partition_counts_sql()
BACKFILL_MARTS_BY_DAY_SQL = _partition_counts_sql(
    f"{_utc_date()} BETWEEN DATE '{BACKFILL_FROM.isoformat()}' AND DATE '{BACKFILL_TO.isoformat()}'")
# The stand-in state splits bronze by stamp at a UTC midnight and the weekly cutoff is
# aligned, so one refresh ends where a full build over all rows would.
REFRESH_GOLD_MARTS_INCREMENTAL_SQL = BUILD_GOLD_MARTS_FULL_SQL
