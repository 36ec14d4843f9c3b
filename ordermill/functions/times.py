"""Date and time helpers for UTC timestamps stored as ``timestamp_ntz``."""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit(dt)`` would shift the value by the system time zone offset."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def in_last_hours(column: str, hours: int, as_of: datetime) -> Column:
    """Check whether a timestamp is at or after ``as_of`` minus ``hours``. Future timestamps also match."""
    return F.col(column) >= timestamp_literal(as_of - timedelta(hours=hours))


def in_last_days(column: str, days: int, as_of: datetime) -> Column:
    """Check whether a timestamp is at or after midnight ``days`` days before ``as_of``. Future timestamps also match."""
    return F.col(column) >= timestamp_literal(midnight_before(as_of, days))


def midnight_before(as_of: datetime, days: int) -> datetime:
    """Return the start of the UTC day ``days`` days before ``as_of``."""
    return datetime.combine(to_naive_utc(as_of) - timedelta(days=days), time.min)


def days_since(timestamp: Column, as_of: datetime) -> Column:
    """Return the number of calendar days from ``timestamp`` to ``as_of``; negative for future dates."""
    return F.datediff(
        timestamp_literal(as_of).cast("date"), timestamp.cast("date")
    ).cast("bigint")


def date_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def truncate_timestamp(unit: Literal["hour", "minute"], timestamp: Column) -> Column:
    """Truncate a timestamp to the hour or minute. Avoids ``date_trunc``, which depends on the session time zone."""
    origin = timestamp_literal(datetime.min)
    return origin + (timestamp - origin).cast(f"interval day to {unit}")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def format_iso_timestamp(timestamp: Column, zone: str = "Z") -> Column:
    """Format as ISO 8601, such as ``2024-06-30T08:05:09.000000Z``. ``date_format`` would use the session time zone."""
    padded = F.rpad(
        F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T")), 26, "0"
    )
    return F.concat(F.overlay(padded, F.lit("."), 20), F.lit(zone))
