"""Time bucketing in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.numbers import quotient

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(interval: timedelta) -> int:
    return interval // timedelta(microseconds=1)


def to_duration_string(interval: timedelta) -> str:
    """Format the interval as a duration string for Spark triggers, windows and watermarks."""
    return f"{to_micros(interval)} microseconds"


def interval_start(timestamp: Column, interval: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned interval."""
    if interval <= timedelta(0):
        raise ValueError(f"the interval must be positive, not {interval}")
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def interval_number(timestamp: Column, interval: timedelta) -> Column:
    """Return the number of whole intervals between the epoch and ``timestamp``."""
    return quotient(
        F.unix_micros(interval_start(timestamp, interval)), to_micros(interval)
    )


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(interval_number(timestamp, DAY).cast("int"))
