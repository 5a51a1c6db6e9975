"""Epoch and display-time conversions that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last second of the year 9999 and its mirror; Spark and Python both hold the times between.
LAST_SECOND = 253_402_300_799
FIRST_SECOND = -62_135_596_800

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(ms: Column) -> Column:
    """Floor epoch milliseconds to whole seconds, toward minus infinity."""
    return F.floor(ms / F.lit(1000)).cast("long")


def event_time(seconds: Column) -> Column:
    """Epoch seconds as a timestamp (an instant); null outside the years 1 to 9999."""
    return F.timestamp_seconds(_in_range(seconds))


def _in_range(seconds: Column) -> Column:
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def wall_clock(seconds: Column, zone: str = "UTC") -> Column:
    """Epoch seconds as the local wall-clock time in ``zone`` (TIMESTAMP_NTZ)."""
    utc = F.timestamp_add("SECOND", _in_range(seconds), F.expr(EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_text(seconds: Column, zone: str = "UTC",
               fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds shown in ``zone`` with a datetime pattern."""
    return F.date_format(wall_clock(seconds, zone), fmt)


def iso_utc_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with milliseconds, such as 2026-03-02T00:01:05.000Z."""
    ms = F.unix_millis(ts)
    ntz = F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))
    return F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def flush_stamp(ts: Column, fmt: str = "yyyyMMdd_HHmmss") -> Column:
    """Label of an archive flush or day from an instant, in UTC."""
    secs = F.unix_seconds(ts)
    return local_text(secs, "UTC", fmt)
