"""Date and time helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        value
        if value.tzinfo is None
        else value.astimezone(timezone.utc).replace(tzinfo=None)
    )


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(as_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_array_literal(dates: Sequence[date]) -> Column:
    """Return an `array<date>` literal."""
    return F.lit([day.isoformat() for day in dates]).cast("array<date>")


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the date part of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp_col), "month")


def time_bucket(timestamp_col: str, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, for fixed-width buckets of `interval` starting at 0001-01-01."""
    return F.call_function(
        "div", F.col(timestamp_col) - timestamp_literal(datetime.min), F.lit(interval)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_literal(_EPOCH)
    )
