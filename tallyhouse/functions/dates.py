"""Date and time expressions that do not depend on the session's time zone or locale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import get, lit, unix_date, weekday

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal with the same wall-clock time as `timestamp`."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def weekday_name(date_col: Column) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(list(WEEKDAYS)), weekday(date_col))


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return year * 12 + month - 1


def date_range_window(
    partition_cols: list[str], date_col: str, start: int, end: int
) -> WindowSpec:
    """Return a range window from `start` to `end` days relative to the current row's date."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date(date_col))
        .rangeBetween(start, end)
    )
