"""Resolution time reports: distributions, survival curves, mix-adjusted means and percentiles."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.buckets import RESOLUTION_BUCKETS
from civiclake.functions.measures import sum_or_zero, total_volume
from civiclake.functions.times import hours_between, timestamp_ntz_literal
from civiclake.gold.tables import drop_null_districts
from civiclake.schemas import DISTRICT

SURVIVAL_HORIZONS = (1, 24, 168, 720)
PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def bucket_mix(silver: DataFrame) -> DataFrame:
    """Compute each resolution bucket's volume and share per complaint type, keeping empty buckets."""
    bucket_col = "resolution_time_bucket"
    count_exprs = [
        F.count_if(F.col(bucket_col) == label).alias(label)
        for label in RESOLUTION_BUCKETS
    ]
    return (
        silver.groupBy("complaint_type")
        .agg(total_volume(), *count_exprs)
        .unpivot(
            ["complaint_type", "total_volume"],
            list(RESOLUTION_BUCKETS),
            bucket_col,
            "volume",
        )
        .withColumn("share", F.col("volume") / F.col("total_volume"))
        .drop("total_volume")
    )


def survival(
    silver: DataFrame, as_of: datetime, horizons: Sequence[int] = SURVIVAL_HORIZONS
) -> DataFrame:
    """Compute the Kaplan-Meier share of unresolved requests per agency and horizon in hours.

    A mean over closed requests is biased toward agencies that leave hard requests open, so open
    requests are treated as right-censored at `as_of`. Durations are rounded up to whole hours, so
    an agency has at most one row per hour up to the last horizon.
    """
    created = F.col("created_date")
    as_of_ts = timestamp_ntz_literal(as_of)
    duration = F.when(F.col("is_closed"), F.col("resolution_time_hours")).when(
        created <= as_of_ts, hours_between(created, as_of_ts)
    )
    hourly_counts = (
        silver.groupBy("agency", F.ceil(duration).alias("hour"))
        .agg(F.count("*").alias("ended"), F.count_if("is_closed").alias("resolved"))
        .filter(F.col("hour").isNotNull())
        .groupBy("agency", F.least("hour", F.lit(max(horizons) + 1)).alias("hour"))
        .agg(F.sum("ended").alias("ended"), F.sum("resolved").alias("resolved"))
    )
    at_risk = F.sum("ended").over(Window.partitionBy("agency").orderBy(F.desc("hour")))
    within_horizon = F.col("hour") <= F.col("horizon_hours")
    return (
        hourly_counts.withColumn("staying", 1 - F.col("resolved") / at_risk)
        .withColumn("horizon_hours", F.explode(F.lit(list(horizons))))
        .groupBy("agency", "horizon_hours")
        .agg(
            F.product(F.when(within_horizon, F.col("staying")).otherwise(1.0)).alias(
                "unresolved_share"
            ),
            sum_or_zero(F.when(within_horizon, F.col("resolved"))).alias(
                "resolved_volume"
            ),
            sum_or_zero(F.when(~within_horizon, F.col("ended"))).alias("at_risk"),
        )
    )


def mix_adjusted_speed(silver: DataFrame) -> DataFrame:
    """Compare each district's mean resolution time with that expected for its complaint mix.

    Raw means are confounded by complaint type: fallen trees take longer to resolve than noise.
    The expected time assigns each resolved request its type's mean across all districts, so a
    `slowness` above 1 means the same complaint types take longer in that district.
    """
    district_type_totals = (
        drop_null_districts(silver)
        .groupBy(DISTRICT, "complaint_type")
        .agg(
            F.count("resolution_time_hours").alias("resolved"),
            F.sum("resolution_time_hours").alias("hours"),
        )
        .filter(F.col("resolved") > 0)
    )
    type_window = Window.partitionBy("complaint_type")
    type_mean = F.sum("hours").over(type_window) / F.sum("resolved").over(type_window)
    return (
        district_type_totals.withColumn("expected", F.col("resolved") * type_mean)
        .groupBy(DISTRICT)
        .agg(
            F.sum("resolved").alias("resolved_volume"),
            (F.sum("hours") / F.sum("resolved")).alias("avg_resolution_hours"),
            (F.sum("expected") / F.sum("resolved")).alias("expected_hours"),
            F.try_divide(F.sum("hours"), F.sum("expected")).alias("slowness"),
        )
    )


def approx_percentiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate resolution time percentiles per complaint type in one pass with mergeable sketches.

    Each estimate's rank error is at most `rank_error` times the type's request count.
    """
    hours_col = "resolution_time_hours"
    estimates = F.percentile_approx(
        hours_col, list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        silver.groupBy("complaint_type")
        .agg(F.count(hours_col).alias("resolved_volume"), estimates.alias("estimates"))
        .filter(F.col("resolved_volume") > 0)
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )
