"""Incremental selection: high-water marks, cursor and lookback slices, keyed merge.

Cursors are global scalars (one per table). Every slice is written as a comparison of
the raw time column with a literal, so it reaches the Parquet scan as a pushed filter
and skips row groups, instead of wrapping the column in a function.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift.functions import calendar


def high_water_mark(target: DataFrame, column: str):
    """Greatest value of ``column`` in ``target`` (times in UTC); None for an empty table."""
    latest = F.max(column)
    if dict(target.dtypes)[column] != "timestamp":
        return target.agg(latest).first()[0]
    # As a number, since collected timestamps come in the zone of the driver's machine.
    micros = target.agg(F.unix_micros(latest)).first()[0]
    return None if micros is None else datetime(1970, 1, 1) + timedelta(microseconds=micros)


def after_last_reading(readings: DataFrame, cursor: datetime | None,
                       lookback: timedelta = timedelta(0)) -> DataFrame:
    """Readings strictly later than ``cursor - lookback``; all of them when the cursor is None."""
    if cursor is None:
        return readings
    return readings.filter(F.col("measured_at") > calendar.utc(cursor - lookback))


def after_last_hour(readings: DataFrame, cursor_hour: datetime | None, lookback_hours: int = 0) -> DataFrame:
    """Readings whose hour is later than ``cursor_hour - lookback_hours``.

    ``date_trunc('hour', t) > H`` is written as ``t >= H + 1 hour`` so it can be pushed down.
    """
    if cursor_hour is None:
        return readings
    return readings.filter(F.col("measured_at") >= calendar.utc(cursor_hour - timedelta(hours=lookback_hours - 1)))


def day_lookback(readings: DataFrame, cursor_day: date | None, days: int = 1) -> DataFrame:
    """Readings dated on or after ``cursor_day - days``; all of them when the cursor is None."""
    if cursor_day is None:
        return readings
    return readings.filter(F.col("measured_at") >= calendar.utc(cursor_day - timedelta(days=days)))


def week_cutoff(as_of: date, days: int = 7, align: bool = True) -> date:
    """First date a weekly refresh recomputes: ``as_of - days``, moved back to its Sunday if aligned."""
    cut = as_of - timedelta(days=days)
    if align:
        cut -= timedelta(days=(cut.weekday() + 1) % 7)
    return cut


def week_lookback(readings: DataFrame, as_of: date, days: int = 7, align: bool = True) -> DataFrame:
    """Readings dated on or after the weekly cutoff (see ``week_cutoff``)."""
    return readings.filter(F.col("measured_at") >= calendar.utc(week_cutoff(as_of, days, align)))


def merge_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed merge: all target rows of a key present in ``updates`` are replaced by its update rows.

    Keys compare NULL-safely, so a NULL key part (say a missing station name) still matches.
    """
    update_keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
    cond = [target[k].eqNullSafe(update_keys[f"_u_{k}"]) for k in keys]
    kept = target.join(update_keys, cond, "left_anti")
    return kept.unionByName(updates)


def week_start_of(ts: Column) -> Column:
    return calendar.week_start(calendar.reading_date(ts))
