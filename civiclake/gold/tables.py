"""Builders for the eleven Gold tables, each derived from Silver rows.

All builders pre-aggregate before shuffling, so data skew toward one district or agency adds no
cost. Joins and window functions run only on aggregated rows. Where a builder takes `per`, those
columns are extra grouping keys, giving for example one result per dashboard filter set.

The two tables with a median scan Silver twice, and the others once. The single-scan builders also
accept pre-aggregated input with the required keys and measures, so a full build can share scans.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions import measures
from civiclake.functions.buckets import age_bucket
from civiclake.functions.measures import HOUR_DIGITS, RATE_DIGITS, round_half_even
from civiclake.functions.times import day_name
from civiclake.gold.tallies import COUNT_MEASURES, aggregate_measures, build_agg_exprs
from civiclake.operators.medians import summarise_with_median
from civiclake.operators.ranking import commonest, with_dense_rank
from civiclake.schemas import CHANNEL, DAY, DISTRICT

AGENCY = ("agency", "agency_name")
BOARD = "primary_community_board"

# Measures the tables require from pre-aggregated input, in addition to `total_volume`.
SUMMARY_MEASURES = ("closed_volume", "resolved_volume", "hours")
SLA_MEASURES = ("closed_with_sla", "within_sla_count")
MAP_MEASURES = (
    "located_volume",
    "located_closed",
    "located_resolved",
    "located_hours",
    "latitudes",
    "longitudes",
)

_RESOLUTION_COLUMNS = (
    "total_volume",
    "closed_volume",
    "avg_resolution_hours",
    "median_resolution_hours",
)


def district_performance(silver: DataFrame) -> DataFrame:
    """Compute volume, closures, mean and median resolution time, and primary board per district."""
    return select_district_columns(
        resolution_summary(drop_null_districts(silver), [DISTRICT], with_board=True)
    )


def select_district_columns(summary: DataFrame) -> DataFrame:
    """Select the district table's columns from a `resolution_summary` grouped by district."""
    return summary.select(
        DISTRICT, *_RESOLUTION_COLUMNS, F.col("commonest").alias(BOARD)
    )


def complaint_distribution(silver: DataFrame) -> DataFrame:
    """Compute the citywide volume and highest-volume district for each complaint type."""
    district_volume = F.when(F.col(DISTRICT).isNotNull(), F.col("volume"))
    return (
        count_requests(silver, "complaint_type", DISTRICT)
        .groupBy("complaint_type")
        .agg(
            F.sum("volume").alias("citywide_volume"),
            commonest(DISTRICT).alias("top_district"),
            F.max(district_volume).alias("top_district_volume"),
        )
    )


def agency_efficiency(silver: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute volume, closures, resolution times and closure rate per agency code and name."""
    return select_agency_columns(resolution_summary(silver, [*per, *AGENCY]), per)


def select_agency_columns(summary: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Select the agency table's columns from a `resolution_summary` grouped by agency."""
    return summary.select(
        *per,
        *AGENCY,
        *_RESOLUTION_COLUMNS,
        _closure_rate("closed_volume", "total_volume"),
    )


def temporal_trends(silver: DataFrame) -> DataFrame:
    """Compute volume, closures and mean resolution time per creation day. Supports streaming input.

    Closures are attributed to the request's creation day, so recent days have low closure rates.
    """
    return request_summary(silver, DAY).withColumn("day_of_week", day_name(F.col(DAY)))


def bottleneck_analysis(silver: DataFrame) -> DataFrame:
    """Compute each district's open-to-closed ratio and flag those above the citywide ratio."""
    counts = aggregate_measures(
        drop_null_districts(silver), [DISTRICT, "community_board"], "closed_volume"
    )
    districts = counts.groupBy(DISTRICT).agg(
        F.sum(F.col("total_volume") - F.col("closed_volume")).alias("open_volume"),
        F.sum("closed_volume").alias("closed_volume"),
        commonest("community_board", "total_volume").alias(BOARD),
    )
    flagged = flag_bottlenecks(districts)
    return flagged.select(*[name for name in flagged.columns if name != BOARD], BOARD)


def flag_bottlenecks(districts: DataFrame) -> DataFrame:
    """Add the bottleneck ratios and flag to districts with `open_volume` and `closed_volume`.

    A district with no closed requests has an infinite ratio. The flag compares the district's
    rounded (displayed) ratio with the unrounded ratio across all districts.
    """
    open_volume = F.col("open_volume")
    closed_volume = F.col("closed_volume")
    citywide_ratio = districts.agg(
        F.try_divide(F.sum(open_volume), F.sum(closed_volume))
    ).scalar()
    ratio = F.coalesce(measures.rate(open_volume, closed_volume), F.lit(float("inf")))
    bottleneck_cols = {
        "open_to_closed_ratio": ratio,
        "citywide_ratio": round_half_even(F.col("pooled"), RATE_DIGITS),
        "exceeds_citywide": F.coalesce(ratio > F.col("pooled"), F.lit(False)),
    }
    return (
        districts.withColumn("pooled", citywide_ratio)
        .withColumns(bottleneck_cols)
        .drop("pooled")
    )


def sla_compliance(silver: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute each agency's on-time percentage among closed requests that have a due date."""
    closed_with_sla, within_sla = map(F.col, SLA_MEASURES)
    counts = aggregate_measures(silver, [*per, *AGENCY], *SLA_MEASURES).drop(
        "total_volume"
    )
    return counts.filter(closed_with_sla > 0).withColumn(
        "sla_compliance_pct", measures.percent(within_sla, closed_with_sla)
    )


def hourly_heatmap(silver: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count requests by weekday and hour of creation, for staffing."""
    return count_requests(silver, *per, "created_day_of_week", "created_hour")


def channel_mix_by_district(silver: DataFrame) -> DataFrame:
    """Count requests by district and reporting channel, and add the district's primary board."""
    counts = aggregate_measures(
        drop_null_districts(silver), [DISTRICT, CHANNEL, "community_board"]
    )
    return count_requests(counts, DISTRICT, CHANNEL).join(
        primary_boards(counts), DISTRICT, "left"
    )


def hotspot_zips(silver: DataFrame, ranks: int = 5) -> DataFrame:
    """Return the highest-volume ZIP codes for each complaint type. Ties share a dense rank."""
    counts = count_requests(
        silver.dropna(subset="incident_zip"), "complaint_type", "incident_zip"
    )
    return with_dense_rank(counts, "complaint_type").filter(F.col("rank") <= ranks)


def open_backlog_aging(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Count open requests by their age bucket at `as_of`."""
    return count_requests(silver.filter(~F.col("is_closed")), open_age_bucket(as_of))


def open_age_bucket(as_of: datetime) -> Column:
    """Return the `age_bucket` of an open request, or null for a closed one."""
    return F.when(~F.col("is_closed"), age_bucket(F.col("created_date"), as_of)).alias(
        "age_bucket"
    )


def geo_density(silver: DataFrame) -> DataFrame:
    """Compute each district's centroid and measures for the bubble map.

    The centroid and measures use only rows with coordinates, while the top complaint type and
    primary board use all of the district's rows.
    """
    dimensions = ("complaint_type", "community_board")
    grouped = drop_null_districts(silver).groupingSets(
        [[DISTRICT, dim] for dim in dimensions], DISTRICT, *dimensions
    )
    counts = grouped.agg(
        *build_agg_exprs(silver, *MAP_MEASURES),
        F.grouping(dimensions[0]).alias("by_board"),
    )
    district_totals = counts.groupBy(DISTRICT).agg(
        *[
            F.expr(f"sum({name}) FILTER (WHERE by_board = 1) AS {name}")
            for name in MAP_MEASURES
        ],
        commonest("complaint_type", "total_volume").alias("top_complaint_type"),
        commonest("community_board", "total_volume").alias(BOARD),
    )
    return district_totals.filter("located_volume > 0").select(
        DISTRICT,
        F.col("located_volume").alias("total_volume"),
        F.try_divide("latitudes", "located_volume").alias("avg_latitude"),
        F.try_divide("longitudes", "located_volume").alias("avg_longitude"),
        _mean_hours("located_hours", "located_resolved"),
        F.col("located_closed").alias("closed_volume"),
        "top_complaint_type",
        _closure_rate("located_closed", "located_volume"),
        BOARD,
    )


def primary_boards(silver: DataFrame) -> DataFrame:
    """Return each district's highest-volume community board, used as its chart label."""
    counts = count_requests(drop_null_districts(silver), DISTRICT, "community_board")
    return counts.groupBy(DISTRICT).agg(commonest("community_board").alias(BOARD))


def request_summary(silver: DataFrame, key: Column | str) -> DataFrame:
    """Compute volume, closures, mean resolution time and closure rate, grouped by `key`."""
    derived_cols = _mean_hours("hours", "resolved_volume"), _closure_rate(
        "closed_volume", "total_volume"
    )
    counts = aggregate_measures(silver, [key], *SUMMARY_MEASURES)
    return counts.select("*", *derived_cols).drop("hours", "resolved_volume")


def resolution_summary(
    silver: DataFrame, keys: Sequence[str], *extra_counts: str, with_board: bool = False
) -> DataFrame:
    """Compute volume, closures, any `extra_counts`, and mean and median resolution time by `keys`.
    If `with_board` is set, also return the most frequent community board as `commonest`.
    """
    predicates = {
        name: F.expr(COUNT_MEASURES[name])
        for name in ("total_volume", "closed_volume", *extra_counts)
    }
    mode_col = "community_board" if with_board else None
    return summarise_with_median(
        silver, keys, "resolution_time_hours", predicates, mode_col
    ).withColumns(
        {
            "avg_resolution_hours": round_half_even(F.col("mean"), HOUR_DIGITS),
            "median_resolution_hours": round_half_even(F.col("median"), HOUR_DIGITS),
        }
    )


def count_requests(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count requests as `volume` for each key combination present in the data."""
    return aggregate_measures(df, list(keys)).withColumnRenamed(
        "total_volume", "volume"
    )


def drop_null_districts(silver: DataFrame) -> DataFrame:
    """Drop rows with a null council district, which district-level tables exclude."""
    return silver.filter(F.col(DISTRICT).isNotNull())


def _mean_hours(hours_col: str, count_col: str) -> Column:
    return round_half_even(F.try_divide(hours_col, count_col), HOUR_DIGITS).alias(
        "avg_resolution_hours"
    )


def _closure_rate(closed_col: str, volume_col: str) -> Column:
    return measures.rate(F.col(closed_col), F.col(volume_col)).alias("closure_rate")
