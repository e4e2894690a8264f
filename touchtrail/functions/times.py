"""Helpers for epoch-millisecond timestamps. Dates use UTC regardless of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    substring,
    unix_date,
    weekday,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Date format for requests and CLI arguments: yyyy-mm-dd, years 1000 to 2999.
DATE_PATTERN = "[12][0-9]{3}-[0-9]{2}-[0-9]{2}"

_EPOCH = date(1970, 1, 1)


def midnight_ms(day: date) -> int:
    """Return the start of ``day`` in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_name(day: date) -> str:
    """Return the lowercase English month name for ``day``, regardless of locale."""
    return calendar.Month(day.month).name.lower()


def month_label(day: date) -> str:
    """Format ``day`` as yyyy-mm."""
    return f"{day:%Y-%m}"


def in_time_range(
    start_ms: int | Column, end_ms: int | Column, time_col: str = "hittimestamp"
) -> Column:
    """Return whether ``time_col`` is in ``[start_ms, end_ms)``, or null for a null timestamp."""
    return (col(time_col) >= start_ms) & (col(time_col) < end_ms)


def in_month(day: date, time_col: str = "hittimestamp") -> Column:
    """Return whether ``time_col`` is in the same month as ``day``."""
    return in_time_range(
        midnight_ms(month_start(day)), midnight_ms(month_start(day, 1)), time_col
    )


def time_bucket(width_ms: int, time_col: str = "hittimestamp") -> Column:
    """Return the index of the epoch-aligned bucket of ``width_ms`` that contains ``time_col``."""
    return floor(col(time_col) / width_ms)


def utc_day(time_col: str = "hittimestamp") -> Column:
    """Return the UTC date of ``time_col``."""
    return date_from_unix_date(time_bucket(DAY_MS, time_col).cast("int"))


def week_of(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def month_of(day: Column) -> Column:
    """Format a date column as yyyy-mm."""
    return substring(day.cast("string"), 1, len("yyyy-mm"))


def utc_month(time_col: str = "hittimestamp") -> Column:
    """Return the UTC month of ``time_col`` as yyyy-mm."""
    return month_of(utc_day(time_col))


def parse_midnight_ms(text: Column) -> Column:
    """Parse a date string to midnight UTC in epoch milliseconds, or null if the date is invalid."""
    day = when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))
    return unix_date(day).cast("bigint") * DAY_MS
