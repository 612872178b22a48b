"""Arithmetic and parsing for ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskscope.functions.numeric import as_column

EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain literal would be converted to the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return seconds_between(start, end) / 60


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / 3600


def add_hours(start: Column, hours: Column) -> Column:
    """Add an integer number of hours to ``start``."""
    return start + F.expr("INTERVAL 1 HOUR") * hours


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(
        as_column(timestamp).cast("date").cast("timestamp_ntz"), F.hour(timestamp)
    )


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5


def parse_timestamp(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` string as a timestamp; return null otherwise."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}( {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )
