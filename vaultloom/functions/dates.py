"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal. A plain literal would use the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def month_diff(start: Column, end: Column) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``, e.g. 1 from 31 January to 1 February."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def shift_months(timestamp: Column, months: Column) -> Column:
    """Add whole months, preserving the time of day and clamping the day to the end of the target month."""
    return timestamp + F.make_ym_interval(months=months)


def day_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def first_day_of_recent_months(as_of: datetime, months: int) -> date:
    """Return the start date of the last ``months`` calendar months, including the month of ``as_of``."""
    year, month = divmod(as_of.year * 12 + as_of.month - months, 12)
    return date(year, month + 1, 1)


def rebase_timestamp(
    timestamp: Column, *, anchor: datetime, from_year: int, as_of: datetime
) -> Column:
    """Shift an archive's recent timestamps towards ``as_of``.

    Timestamps in or after ``from_year`` are shifted forward so that ``anchor``, the end of the archive, falls
    in the month before ``as_of``. Earlier timestamps are unchanged.
    """
    month_offset = month_diff(timestamp_literal(anchor), timestamp_literal(as_of)) - 1
    return shift_months(
        timestamp, F.when(F.year(timestamp) >= from_year, month_offset).otherwise(0)
    )
