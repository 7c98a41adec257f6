"""Reports on stale and overdue open requests, and on backlog growth over time."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.times import (
    hours_between,
    timestamp_ntz_literal,
    whole_days_between,
)
from civiclake.gold.tables import drop_null_districts
from civiclake.operators.ranking import top_n
from civiclake.operators.reshaping import explode_variants, fill_missing_days
from civiclake.schemas import DAY, DISTRICT

_DETAIL_COLUMNS = ("agency", "complaint_type", "status", DISTRICT)


def stale_requests(
    silver: DataFrame, as_of: datetime, min_idle_days: int = 30
) -> DataFrame:
    """Return open requests with no activity for at least `min_idle_days` full days."""
    last_activity = F.greatest("created_date", "resolution_action_updated_date")
    return (
        _filter_open(silver)
        .select(
            "unique_key",
            *_DETAIL_COLUMNS,
            "created_date",
            last_activity.alias("last_activity"),
            whole_days_between(last_activity, timestamp_ntz_literal(as_of)).alias(
                "idle_days"
            ),
            F.col("resolution_action_updated_date").isNull().alias("never_updated"),
        )
        .filter(F.col("idle_days") >= min_idle_days)
    )


def oldest_requests(silver: DataFrame, as_of: datetime, limit: int = 100) -> DataFrame:
    """Return the oldest open requests, with their age in full days."""
    sort_cols = ("created_date", "unique_key", *_DETAIL_COLUMNS)
    open_requests = _filter_open(silver).filter(
        F.col("created_date") <= timestamp_ntz_literal(as_of)
    )
    oldest = top_n(
        open_requests.select("unique_key", "created_date", *_DETAIL_COLUMNS),
        [F.asc_nulls_last(name) for name in sort_cols],
        limit,
    )
    age = whole_days_between(F.col("created_date"), timestamp_ntz_literal(as_of))
    return oldest.withColumn("age_days", age)


def overdue_by_agency(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Count open and overdue requests per agency, with the mean and maximum hours overdue."""
    due = F.col("due_date")
    as_of_ts = timestamp_ntz_literal(as_of)
    requests = _filter_open(silver).withColumn(
        "late_by", F.when(due < as_of_ts, hours_between(due, as_of_ts))
    )
    return requests.groupBy("agency", "agency_name").agg(
        F.count("*").alias("open_volume"),
        F.count(due).alias("open_with_due"),
        F.count("late_by").alias("overdue_volume"),
        F.avg("late_by").alias("avg_overdue_hours"),
        F.max("late_by").alias("max_overdue_hours"),
    )


def daily_backlog(silver: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute opened, closed and end-of-day backlog counts per district and day in the range.

    A closed request without a valid `closed_date` is treated as closed on its creation day.
    """
    closed_day = F.when(
        F.col("closed_date") >= F.col("created_date"), F.col("closed_date").cast("date")
    )
    events = explode_variants(
        [
            {"day": F.col(DAY), "is_opening": True},
            {
                "day": F.when(F.col("is_closed"), F.coalesce(closed_day, DAY)),
                "is_opening": False,
            },
        ]
    )
    # Roll all earlier events into the day before the range to form the opening balance.
    opening_balance_date = start_date - timedelta(days=1)
    daily_counts = (
        drop_null_districts(silver)
        .select(DISTRICT, events)
        .filter(F.col("day").isNotNull())
        .groupBy(
            DISTRICT,
            F.greatest("day", F.lit(opening_balance_date)).alias("backlog_date"),
        )
        .agg(
            F.count_if("is_opening").alias("opened_volume"),
            F.count_if(~F.col("is_opening")).alias("closed_volume"),
        )
    )
    cumulative_window = Window.partitionBy(DISTRICT).orderBy("backlog_date")
    return (
        fill_missing_days(
            daily_counts, DISTRICT, "backlog_date", opening_balance_date, end_date
        )
        .withColumn(
            "backlog",
            F.sum(F.col("opened_volume") - F.col("closed_volume")).over(
                cumulative_window
            ),
        )
        .filter(F.col("backlog_date") > opening_balance_date)
    )


def _filter_open(silver: DataFrame) -> DataFrame:
    return silver.filter(~F.col("is_closed"))
