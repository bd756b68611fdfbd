"""Wall-clock fields at a fixed UTC offset, independent of the session zone.

All fields come from the epoch seconds of the instant, so the result does
not depend on ``spark.sql.session.timeZone``.  The offset is in hours and
has no daylight saving.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _local_seconds(ts: Column, utc_offset: float) -> Column:
    return F.unix_seconds(ts) + F.lit(int(round(utc_offset * 3600)))


def local_date(ts: Column, utc_offset: float) -> Column:
    """Calendar date of the instant at the offset."""
    return F.date_from_unix_date(F.floor(_local_seconds(ts, utc_offset) / _DAY).cast("int"))


def local_hour(ts: Column, utc_offset: float) -> Column:
    """Hour 0-23 of the instant at the offset."""
    return F.floor(F.pmod(_local_seconds(ts, utc_offset), F.lit(_DAY)) / 3600).cast("int")


def local_weekday(ts: Column, utc_offset: float) -> Column:
    """Weekday of the instant at the offset, Monday 0 to Sunday 6."""
    days = F.floor(_local_seconds(ts, utc_offset) / _DAY)
    # 1970-01-01 was a Thursday (3).
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def utc_date(ts: Column) -> Column:
    return local_date(ts, 0)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of the instant."""
    return F.trunc(utc_date(ts), "month")


def utc_month_number(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def at_utc(value: dt.datetime | dt.date | str) -> Column:
    """Instant literal, read as UTC when it carries no zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def local_midnight(day: dt.date | str, utc_offset: float) -> dt.datetime:
    """The UTC instant of local midnight starting ``day`` at the offset."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start - dt.timedelta(hours=utc_offset)


def in_window(ts: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """Half-open [start, end) test; a null instant fails any bound."""
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= at_utc(start))
    if end is not None:
        cond = cond & (ts < at_utc(end))
    return cond
