"""Calendar keys computed in UTC whatever the session time zone is.

Spark formats timestamps in the session time zone; reports must not change
with it, so these work on epoch seconds and dates, which carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of the UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(_utc_date(c), "yyyy-MM-dd")


def utc_year_minute_day(ts: Column | str) -> Column:
    """Year, minute of the hour and day of the month, as ``yyyy-mm-dd``.

    This is what the lower-case ``mm`` pattern of the original job prints
    where a month was intended: 5 October 2016 18:30 UTC gives ``2016-30-05``.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    d = _utc_date(c)
    minute = F.pmod(F.floor(F.unix_seconds(c) / 60), F.lit(60))
    text = F.format_string("%04d-%02d-%02d", F.year(d), minute.cast("int"), F.dayofmonth(d))
    return F.when(c.isNotNull(), text)


def utc_window_start(day: Column, hour: Column) -> Column:
    """Instant of ``hour`` o'clock UTC on a date."""
    secs = F.unix_date(day).cast("bigint") * 86400 + hour.cast("bigint") * 3600
    return F.timestamp_seconds(secs)
