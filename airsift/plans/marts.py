"""Building and refreshing the four gold tables from bronze.

A full build computes every mart from silver and overwrites it. A refresh selects a
slice of silver per mart with that mart's cursor or lookback, recomputes it and merges
it on the mart's key, rewriting only the partitions the slice touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift import session
from airsift.functions import calendar
from airsift.operators import incremental as I
from airsift.operators import readings as R
from airsift.operators import rollups
from airsift.sources import marts as M
from airsift.sources.bronze import table_exists

COMPUTE = {
    "detail": R.reading_detail,
    "hourly": rollups.hourly_rollup,
    "daily": rollups.daily_rollup,
    "weekly": rollups.weekly_rollup,
}


FROM_PARTIALS = {
    "hourly": rollups.hourly_from_partials,
    "daily": rollups.daily_from_partials,
    "weekly": rollups.weekly_from_partials,
}


def compute_marts(readings: DataFrame, names: Sequence[str] = tuple(M.MARTS)):
    """The marts' rows from ``readings``, and the cached frames to release after use.

    The rollups share one cached exact hourly aggregation (recomputed from its lineage if
    an executor holding part of it is lost).
    """
    out, cached = {}, []
    rolled = [n for n in names if n in FROM_PARTIALS]
    if len(rolled) > 1:
        partials = rollups.hourly_partials(readings).persist()
        cached.append(partials)
        out.update({n: FROM_PARTIALS[n](partials) for n in rolled})
    for n in names:
        out.setdefault(n, COMPUTE[n](readings))
    return out, cached


def build_marts(readings: DataFrame, gold_root: str, names: Sequence[str] = tuple(M.MARTS)) -> None:
    """Build each mart from all ``readings`` (silver), replacing earlier content."""
    marts, cached = compute_marts(readings, names)
    try:
        session.run_concurrently(
            [lambda n=name, r=rows: M.write_mart(r, gold_root, M.MARTS[n], "overwrite_all")
             for name, rows in marts.items()])
    finally:
        for df in cached:
            df.unpersist()


def refresh_slices(spark: SparkSession, readings: DataFrame, gold_root: str, as_of: date,
                   align_weeks: bool = True, lookback: timedelta = timedelta(0),
                   lookback_hours: int = 0, day_lookback: int = 1) -> dict[str, DataFrame]:
    """Slice of silver each mart takes on its next refresh; a mart without rows takes everything."""
    cur = {name: M.mart_cursor(spark, gold_root, M.MARTS[name]) for name in ("detail", "hourly", "daily")}
    return {
        "detail": I.after_last_reading(readings, cur["detail"], lookback),
        "hourly": I.after_last_hour(readings, cur["hourly"], lookback_hours),
        "daily": I.day_lookback(readings, cur["daily"], day_lookback),
        "weekly": (I.week_lookback(readings, as_of, align=align_weeks)
                   if M.mart_cursor(spark, gold_root, M.MARTS["weekly"]) else readings),
    }


def refresh_marts(readings: DataFrame, gold_root: str, as_of: date, align_weeks: bool = True,
                  names: Sequence[str] = tuple(M.MARTS), **lookbacks) -> dict[str, list[date]]:
    """One incremental refresh of the marts; returns the partition dates each one rewrote.

    Readings are shared by the four slices, so they are read once per mart but filtered at
    the scan by each mart's cursor.
    """
    spark = readings.sparkSession
    session.prepare(spark)
    slices = refresh_slices(spark, readings, gold_root, as_of, align_weeks, **lookbacks)
    names = list(names)
    done = session.run_concurrently(
        [lambda n=name: M.upsert_mart(COMPUTE[n](slices[n]), gold_root, M.MARTS[n]) for name in names])
    return dict(zip(names, done))


def readings_for_dates(readings: DataFrame, dates: Sequence[date], spec: M.MartSpec) -> DataFrame:
    """Readings that belong to the given partition dates of a mart (as pushed-down time ranges)."""
    t = F.col("measured_at")
    cond = F.lit(False)
    for d in dates:
        start = datetime(d.year, d.month, d.day)
        if spec.name == "weekly":
            if (d.weekday() + 1) % 7 != 0:
                continue
            end = start + timedelta(days=7)
        else:
            end = start + timedelta(days=1)
        cond = cond | ((t >= calendar.utc(start)) & (t < calendar.utc(end)))
    return readings.filter(cond)


def rebuild_partitions(readings: DataFrame, gold_root: str, dates: Sequence[date],
                       names: Sequence[str] = tuple(M.MARTS)) -> None:
    """Recompute the given date partitions of each mart from silver and overwrite just those.

    Cursors play no part; other partitions keep their files. A listed date without readings
    loses its rows.
    """
    def rebuild(name: str) -> None:
        spec = M.MARTS[name]
        M.write_mart(COMPUTE[name](readings_for_dates(readings, dates, spec)), gold_root, spec, "overwrite_partitions")
        for day in set(dates) & set(M.partition_dates(readings.sparkSession, gold_root, spec)):
            if readings_for_dates(readings, [day], spec).isEmpty():
                M.clear_partition(readings.sparkSession, gold_root, spec, day)

    session.run_concurrently([lambda n=name: rebuild(n) for name in names])


def _sundays(dates) -> set[date]:
    """The first days of the weeks that hold the given dates."""
    return {date.fromordinal(d.toordinal() - d.isoweekday() % 7) for d in dates if d.toordinal() > 6}


def weeks_of(dates: Sequence[date]) -> list[date]:
    """All dates of the Sunday-based weeks that hold the given dates."""
    sundays = {d.toordinal() - d.isoweekday() % 7 for d in dates}
    days = (day for sunday in sundays for day in range(sunday, sunday + 7))
    return [date.fromordinal(day) for day in sorted(days) if date.min.toordinal() <= day <= date.max.toordinal()]


def update_dates(readings_of: Callable[[Sequence[date]], DataFrame], gold_root: str, dates: Sequence[date],
                 clear: bool = False) -> None:
    """Bring the rows of the given dates, and of their weeks, up to date in all four tables.

    ``readings_of`` gives the silver readings of a list of dates. Each date is computed anew
    from all of its readings, however old it is, and replaces its own partition; other
    partitions keep their files. Repeating the call changes nothing. With ``clear``, dates and weeks
    that have no readings any more lose their rows; otherwise they are taken to have some.
    """
    if not dates:
        return
    spec = M.MARTS
    partials = rollups.hourly_partials(readings_of(weeks_of(dates))).persist()
    try:
        touched = partials.filter(F.to_date("hour_start").isin(*dates))
        rows = {"detail": R.reading_detail(readings_of(dates)), "hourly": rollups.hourly_from_partials(touched),
                "daily": rollups.daily_from_partials(touched), "weekly": rollups.weekly_from_partials(partials)}
        session.run_concurrently([lambda n=name, r=part: M.write_mart(r, gold_root, spec[n], "overwrite_partitions")
                                  for name, part in rows.items()])
        if clear:
            left = {r.d for r in partials.select(F.to_date("hour_start").alias("d")).distinct().collect()}
            for name in spec:
                whole = _sundays if name == "weekly" else set
                for day in (whole(dates) - whole(left)) & set(M.partition_dates(partials.sparkSession, gold_root, spec[name])):
                    M.clear_partition(partials.sparkSession, gold_root, spec[name], day)
    finally:
        partials.unpersist()


def _progress_path(gold_root: str) -> str:
    return f"{gold_root.rstrip('/')}/_backfill_progress"


def _last_completed(spark: SparkSession, gold_root: str, start: date) -> date | None:
    """Last day done by a backfill from ``start``; None if there was none."""
    if not table_exists(spark, _progress_path(gold_root)):
        return None
    steps = [r[0].split() for r in spark.read.text(_progress_path(gold_root)).collect()]
    return max((date.fromisoformat(s[1]) for s in steps if s and s[0] == start.isoformat()), default=None)


def backfill_by_day(readings: DataFrame, gold_root: str, start: date, end: date) -> list[date]:
    """Bring the tables up to date once per day from ``start`` to ``end``, each day seeing readings dated up to it.

    Readings dated outside the range never enter. After each day the completed day is
    recorded next to the marts with the range's start, so a stopped backfill resumes at the
    following day, and one from another start begins anew. Returns the days processed by this call.
    """
    spark = readings.sparkSession
    session.prepare(spark)
    done = _last_completed(spark, gold_root, start)
    day = start if done is None else max(start, done + timedelta(days=1))
    processed = []
    while day <= end:
        seen = readings.filter((F.col("measured_at") >= calendar.utc(start))
                               & (F.col("measured_at") < calendar.utc(day + timedelta(days=1))))
        update_dates(lambda days: readings_for_dates(seen, days, M.MARTS["daily"]), gold_root, [day])
        spark.createDataFrame([(f"{start.isoformat()} {day.isoformat()}",)], "value string").coalesce(1) \
            .write.mode("append").text(_progress_path(gold_root))
        processed.append(day)
        day += timedelta(days=1)
    return processed


def replayed_weekly(readings: DataFrame, start: datetime, end: datetime, days: int = 7) -> DataFrame:
    """Weekly table left by hourly refreshes at every whole hour H from ``start`` to ``end``.

    Refresh H sees readings stamped before H; the first is a full build, later ones
    recompute the weeks of readings dated on or after ``date(H) - days`` and replace
    their merge keys. Rather than run every refresh, this finds for each merge key the
    last refresh whose slice held it, and computes that slice once:

    * a reading dated d is in the slice of H when ``t < H`` and ``H < d + days + 1``
      (midnight), so the last such refresh is ``min(end, d + days + 1 - 1h)``;
    * readings stamped before ``start`` are also in the first, full build at ``start``.

    One shuffle finds the last writer per key; a second recomputes the weekly rows.
    """
    t = F.col("measured_at")
    d = F.to_date(t)
    start_l, end_l = calendar.utc(start), calendar.utc(end)
    last_h = F.least(end_l, F.date_add(d, days + 1).cast("timestamp") - F.expr("INTERVAL 1 HOUR"))
    in_slice = (last_h >= start_l) & (t < last_h)
    writer = F.greatest(F.when(in_slice, last_h), F.when(t < start_l, start_l))
    keyed = readings.withColumn("_week", I.week_start_of(t)).withColumn("_h", writer) \
        .filter(F.col("_h").isNotNull())
    last = keyed.groupBy("_week", "station_id", "city").agg(F.max("_h").alias("_last"))
    joined = keyed.join(last, ["_week", "station_id", "city"])
    hk = F.col("_last")
    first_build = (hk == start_l) & (t < start_l)
    later = (hk > start_l) & (t < hk) & (d >= F.date_sub(F.to_date(hk), days))
    sliced = joined.filter(first_build | later).drop("_week", "_h", "_last")
    return rollups.weekly_rollup(sliced)
