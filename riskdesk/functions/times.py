"""Timestamp arithmetic. Days and hours are in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def _floor_micros(timestamp: Column | str, unit: timedelta) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(unit // MICROSECOND))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp, timedelta(hours=1)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    day = timedelta(days=1)
    return F.date_from_unix_date(
        (_floor_micros(timestamp, day) / (day // MICROSECOND)).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from start to end; negative if end is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"
