"""Partition days and clock times as epoch seconds.

The observation day of a ping is its partition day, never the calendar date of
its timestamp.  Clock times are compared as epoch seconds so that no result
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def partition_day(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """``date(year, month, day)`` of the partition values."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def day_start_epoch(date: Column | str = "date") -> Column:
    """Epoch seconds of 00:00 UTC of ``date``."""
    d = F.col(date) if isinstance(date, str) else date
    return F.unix_date(d).cast("long") * SECONDS_PER_DAY


def clock_epoch(date: Column | str, hour: int, tz: str = "UTC") -> Column:
    """Epoch seconds of ``hour``:00 on ``date`` in time zone ``tz``.

    UTC is plain arithmetic; any other zone goes through ``make_timestamp``
    with an explicit zone, which ignores the session time zone.
    """
    d = F.col(date) if isinstance(date, str) else date
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return day_start_epoch(d) + F.lit(hour * 3600).cast("long")
    if hour == 24:
        return clock_epoch(F.date_add(d, 1), 0, tz)
    ts = F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(0), F.lit(0), F.lit(tz)
    )
    return F.unix_seconds(ts)


def hour_of_day(ts: Column | str, date: Column | str = "date") -> Column:
    """Whole hours from ``date`` 00:00 UTC to ``ts``, 0 to 23; null outside that day."""
    t, start = F.col(ts) if isinstance(ts, str) else ts, day_start_epoch(date)
    # The range first: a broken clock may be too far off for any arithmetic.
    return F.when((t >= start) & (t < start + SECONDS_PER_DAY), F.floor((t - start) / 3600).cast("int"))
