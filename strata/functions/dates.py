"""Event-time column expressions.

Feed event times are epoch milliseconds.  The event date divides them by 1000 with truncation
toward zero (so -1 ms is still 1970-01-01 while -1000 ms is 1969-12-31) and takes the UTC calendar
date of those whole seconds.  The expressions use integer arithmetic and ``date_from_unix_date``,
so they never depend on the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_seconds(ms: str | Column) -> Column:
    """Whole seconds of an epoch-millisecond value, truncated toward zero; null stays null.

    A value that is not a number (text in a loosely typed feed) becomes null instead of failing.
    """
    return F.call_function("div", _col(ms).try_cast("bigint"), F.lit(1000))


def epoch_seconds_to_date(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds (floor to whole days); null beyond the range of dates."""
    s = _col(seconds)
    days = F.floor(s / F.lit(_SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def epoch_ms_to_date(ms: str | Column) -> Column:
    """Event date of an epoch-millisecond column, as the load checks and gold devices use it."""
    return epoch_seconds_to_date(epoch_ms_to_seconds(ms))


def date_parts(date: str | Column) -> dict[str, Column]:
    """Calendar year, month and day of month, as int columns (null when the date is null)."""
    d = _col(date)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
    }


def timestamp_to_epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp (instant based, independent of the session zone)."""
    return F.unix_millis(_col(ts))


def utc_date_of(instant: _dt.datetime) -> _dt.date:
    """The UTC calendar date of a Python datetime (naive values are taken as UTC)."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    return instant.astimezone(_dt.timezone.utc).date()
