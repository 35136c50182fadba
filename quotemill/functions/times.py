"""Date and time helpers. The warehouse stores timestamps as UTC wall-clock time (``timestamp_ntz``)."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKS_PER_MILLISECOND = {"ms": 1, "us": 1_000, "ns": 1_000_000}

_MILLISECONDS_PER_DAY = 86_400_000
_EPOCH = datetime(1970, 1, 1)
_FIRST_DAY = (date.min - _EPOCH.date()).days
_LAST_DAY = (date.max - _EPOCH.date()).days


def _format_utc(dt: datetime) -> str:
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return dt.isoformat(" ")


def wall_time_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC. Naive datetimes are treated as UTC."""
    return F.lit(_format_utc(dt)).cast("timestamp_ntz")


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp`` literal. Naive datetimes are treated as UTC."""
    return F.lit(f"{_format_utc(dt)}Z").cast("timestamp")


def to_wall_time(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. A plain cast would use the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), wall_time_literal(_EPOCH)
    )


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down. ``/`` casts to double and loses nanosecond precision."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "long"
    )


def epoch_to_date(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    days = floor_divide(epoch_millis, _MILLISECONDS_PER_DAY)
    return F.when(
        days.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(days.try_cast("int"))
    )


def date_to_epoch(day: Column) -> Column:
    """Return the epoch milliseconds at the start of ``day`` in UTC."""
    return F.unix_date(day).cast("long") * _MILLISECONDS_PER_DAY


def round_up_to_day(timestamp: Column) -> Column:
    """Round a ``timestamp_ntz`` up to a date. A value exactly at midnight keeps its date."""
    day = timestamp.cast("date")
    return F.when(day.cast("timestamp_ntz") == timestamp, day).otherwise(
        F.date_add(day, 1)
    )


def round_down_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``minutes`` since midnight."""
    elapsed = F.hour(timestamp) * 60 + F.minute(timestamp)
    return F.timestamp_add(
        "MINUTE",
        elapsed - elapsed % minutes,
        timestamp.cast("date").cast("timestamp_ntz"),
    )


def format_timestamp_millis(timestamp: Column) -> Column:
    """A wall time written like ``2025-01-31 09:05:00.250``, cut to three decimals.

    ``date_format`` would shift times that fall in a daylight saving gap of the session's zone.
    """
    text = timestamp.cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 23, "0"
    )


def is_weekday(day: Column) -> Column:
    """Check whether ``day`` falls on Monday to Friday."""
    return F.weekday(day) < 5
