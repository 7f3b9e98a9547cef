"""Helpers for timezone-naive UTC timestamps, independent of the session and system time zones."""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

TIME_TYPES = (DateType, TimestampNTZType, TimestampType)

_EPOCH = datetime(1970, 1, 1)
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ISO_DATETIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?\z"
_DURATION_PATTERN = re.compile(
    r"(\d+) *(s|m|h|d|w|seconds?|minutes?|hours?|days?|weeks?)"
)
_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days", "w": "weeks"}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``10 minutes`` or ``365d``."""
    match = _DURATION_PATTERN.fullmatch(text.strip().lower())
    if not match:
        raise ValueError(
            f"Expected a duration such as '10 minutes' or '365d', got {text!r}"
        )
    return timedelta(**{_UNITS[match[2][0]]: int(match[1])})


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{micros(duration)} microseconds"


def to_interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to a timestamp."""
    return F.expr(_ONE_MICROSECOND) * micros(duration)


def timestamp(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, converting timezone-aware datetimes to UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with optional fractional seconds. Other formats and invalid dates return null."""
    return F.when(text.rlike(_ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr(_ONE_MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return micros_between(timestamp(_EPOCH), ts)


def from_epoch_micros(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``. Inverse of ``epoch_micros``."""
    return timestamp(_EPOCH) + F.expr(_ONE_MICROSECOND) * microseconds


def to_instant(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to Spark's timezone-aware timestamp type, which watermarks require."""
    return F.timestamp_micros(epoch_micros(ts))


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``. Inverse of ``to_instant``."""
    return from_epoch_micros(F.unix_micros(instant))


def is_after(ts: Column, cutoff: Column | None) -> Column:
    """Return true where ``ts`` is strictly after ``cutoff``, or for all rows if ``cutoff`` is None."""
    return F.lit(True) if cutoff is None else ts > cutoff


def day_of(ts: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return ts.cast("date")


def month_of(ts: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(ts), "month")
