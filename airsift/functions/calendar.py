"""UTC calendar parts with Sunday-based weeks.

Spark's own ``date_trunc('week')`` starts weeks on Monday and ``weekofyear`` is ISO, so
the Sunday week start and the Sunday-based week number (days before the year's first
Sunday are week 0) are built from ``dayofweek`` and ``dayofyear``.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """Timestamp truncated to the hour."""
    return F.date_trunc("hour", ts)


def reading_date(ts: Column) -> Column:
    """UTC date of a timestamp (session time zone is UTC)."""
    return F.to_date(ts)


def week_start(d: Column) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(d: Column) -> Column:
    """The Saturday that closes the Sunday-based week of a date."""
    return F.date_add(week_start(d), 6)


def week_number(d: Column) -> Column:
    """Sunday-based week of the year, 0 to 53."""
    return ((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def year_of(d: Column) -> Column:
    return F.year(d).cast("bigint")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("bigint")


def day_of_week(d: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(d).cast("bigint")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def utc(value: date | datetime) -> Column:
    """The instant of a datetime, or of a date's midnight, as a literal.

    A datetime without a zone is in UTC, whatever the zone of the machine that plans the query.
    """
    moment = value if isinstance(value, datetime) else datetime(value.year, value.month, value.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment.isoformat()).cast("timestamp")
