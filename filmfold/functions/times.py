"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def day_of(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def month_of_unix_time(seconds: Column) -> Column:
    """Truncate a Unix timestamp to the first day of its UTC month."""
    return F.trunc(
        F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")), "month"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``."""
    return (end - start).cast("long")


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``duration`` containing a timestamp."""
    day = day_of(timestamp)
    seconds = F.unix_date(day).cast("long") * SECONDS_PER_DAY
    seconds += seconds_between(day.cast("timestamp_ntz"), timestamp)
    return F.floor(seconds / duration.total_seconds())
