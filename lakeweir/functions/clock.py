"""UTC time arithmetic on epoch microseconds, so results never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket containing ``timestamp``; negative before 1970."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``bucket_seconds`` since the epoch."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return whole hours since the epoch, used to partition long time series."""
    return time_bucket_index(timestamp, SECONDS_PER_HOUR)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(time_bucket_index(timestamp, SECONDS_PER_DAY))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the month of ``timestamp`` in UTC as ``yyyy-MM``."""
    return F.regexp_replace(utc_date(timestamp).cast("string"), r"-\d\d$", "")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
