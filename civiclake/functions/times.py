"""Date and timestamp arithmetic that is independent of the session time zone.

Request timestamps are timezone-naive. Functions such as timestampdiff() and date_format() convert
them through the session time zone, which shifts them around DST transitions. These helpers do not.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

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
    """Return a `timestamp_ntz` literal, discarding any time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Return a date literal. lit() fails on years before 1000, which mistyped records can have."""
    return F.expr(f"DATE '{value.isoformat()}'")


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Check whether the date is one of `dates`."""
    return date_col.isin([date_literal(value) for value in dates])


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return seconds_between(start, end).cast("double") / 3600


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the elapsed 24-hour days, rounded down. Negative whenever `end` is before `start`."""
    return F.floor(F.floor(seconds_between(start, end)).cast("bigint") / 86400).cast(
        "int"
    )


def day_name(date_col: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.lit(list(WEEKDAYS))[F.weekday(date_col)]


def is_weekend(date_col: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= WEEKDAYS.index("Saturday")


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date_col, F.weekday(date_col))


def time_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the timestamp's tumbling window, counted from `datetime.min`."""
    return F.call_function(
        "div", timestamp - timestamp_ntz_literal(datetime.min), F.lit(duration)
    )


def seconds_into_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the timestamp's offset in seconds from the start of its `time_slot`."""
    elapsed_seconds = seconds_between(timestamp_ntz_literal(datetime.min), timestamp)
    return (elapsed_seconds % int(duration.total_seconds())).cast("double")
