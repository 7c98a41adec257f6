"""Aggregate measures and rounding helpers shared by the summary tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_DIGITS = 2
RATE_DIGITS = 4
PERCENT_DIGITS = 2


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double to `digits` decimal places by scaling it and rounding half to even.

    This matches NumPy and pandas. Spark's round() and bround() use the double's decimal string
    representation instead, and give different results for values such as 0.545.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def rate(numerator: Column, denominator: Column) -> Column:
    """Return the rounded ratio, or null if the denominator is zero."""
    return round_half_even(F.try_divide(numerator, denominator), RATE_DIGITS)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a rounded percentage, or null if the denominator is zero."""
    return round_half_even(F.try_divide(numerator, denominator) * 100, PERCENT_DIGITS)


def sum_or_zero(counts: Column | str) -> Column:
    """Sum the counts, returning zero instead of null if there are no values."""
    return F.coalesce(F.sum(counts), F.lit(0))


def total_volume() -> Column:
    """Count all requests in a group of Silver rows."""
    return F.count("*").alias("total_volume")


def closed_volume() -> Column:
    """Count the closed requests in a group of Silver rows."""
    return F.count_if("is_closed").alias("closed_volume")


def open_volume() -> Column:
    """Count the requests with any status other than closed in a group of Silver rows."""
    return F.count_if(~F.col("is_closed")).alias("open_volume")


def closure_rate() -> Column:
    """Compute the fraction of requests that are closed in a group of Silver rows."""
    return rate(F.count_if("is_closed"), F.count("*")).alias("closure_rate")


def avg_resolution_hours() -> Column:
    """Average the non-null resolution times in a group of Silver rows, regardless of status."""
    avg_hours = F.avg("resolution_time_hours")
    return round_half_even(avg_hours, HOUR_DIGITS).alias("avg_resolution_hours")
