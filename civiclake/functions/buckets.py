"""Reporting buckets for resolution time and backlog age."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.times import timestamp_ntz_literal, whole_days_between

# Bucket labels and inclusive upper bounds: hours for resolution time, completed days for age.
RESOLUTION_BOUNDS = {"<1h": 1, "1-24h": 24, "1-7d": 168, ">7d": float("inf")}
AGE_BOUNDS = {"<1d": 1, "1-7d": 7, "7-30d": 30, "30-90d": 90, ">90d": float("inf")}

UNRESOLVED = "unresolved"
CREATED_IN_FUTURE = "nan"
RESOLUTION_BUCKETS = (*RESOLUTION_BOUNDS, UNRESOLVED)
AGE_BUCKETS = (*AGE_BOUNDS, CREATED_IN_FUTURE)


def resolution_bucket(hours: Column) -> Column:
    """Return the resolution time bucket. Nulls map to `unresolved` so they are still reported."""
    return _add_bucket_cases(
        F.when(hours.isNull(), UNRESOLVED), hours, RESOLUTION_BOUNDS
    )


def age_bucket(created_at: Column, as_of: datetime) -> Column:
    """Return the request's age bucket. Age is in completed days, so `<1d` spans 48 hours."""
    age_days = whole_days_between(created_at, timestamp_ntz_literal(as_of))
    return _add_bucket_cases(
        F.when(age_days < 0, CREATED_IN_FUTURE), age_days, AGE_BOUNDS
    )


def _add_bucket_cases(
    case_expr: Column, value: Column, bounds: Mapping[str, float]
) -> Column:
    for label, upper_bound in bounds.items():
        case_expr = case_expr.when(value <= upper_bound, label)
    return case_expr
