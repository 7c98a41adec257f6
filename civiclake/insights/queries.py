"""Named operational report queries, each run against a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from civiclake.insights import addresses, backlog, demand, resolution
from civiclake.snapshot import (
    AS_OF,
    INGEST_CUTOFF,
    addressed_rows,
    filter_sets,
    silver_rows,
)
from civiclake.sources.scratch import scratch_path


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly volume and closures, with week-over-week growth."""
    return demand.weekly_trends(silver_rows(spark, data_dir))


def peak_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when an agency's volume was at least twice its trailing daily mean."""
    return demand.peak_days(silver_rows(spark, data_dir))


def district_complaint_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's complaint mix with the city's to find overrepresented types."""
    return demand.complaint_lift(silver_rows(spark, data_dir))


def channel_adoption_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's reporting channel usage with citywide usage."""
    return demand.channel_adoption(silver_rows(spark, data_dir))


def stale_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open requests with no activity for at least 30 days."""
    return backlog.stale_requests(silver_rows(spark, data_dir), AS_OF)


def oldest_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 oldest open requests."""
    return backlog.oldest_requests(silver_rows(spark, data_dir), AS_OF)


def overdue_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overdue open requests per agency, with the mean and maximum hours overdue."""
    return backlog.overdue_by_agency(silver_rows(spark, data_dir), AS_OF)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's daily backlog from the ingest cutoff to the last complete day."""
    date_range = INGEST_CUTOFF.date(), AS_OF.date() - timedelta(days=1)
    return backlog.daily_backlog(silver_rows(spark, data_dir), *date_range)


def resolution_bucket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resolution time distribution per complaint type, including unresolved requests."""
    return resolution.bucket_mix(silver_rows(spark, data_dir))


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's share of requests unresolved after an hour, day, week and month."""
    return resolution.survival(silver_rows(spark, data_dir), AS_OF)


def district_adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare district resolution times, adjusted for complaint type mix."""
    return resolution.mix_adjusted_speed(silver_rows(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail resolution times per complaint type."""
    return resolution.approx_percentiles(silver_rows(spark, data_dir))


def repeat_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a complaint recurs at the same address within a week of closure."""
    return addresses.repeats_after_closure(addressed_rows(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct address count for each filter set from stored sketches."""
    requests = addressed_rows(spark, data_dir)
    sketches = addresses.write_address_sketches(requests, scratch_path(spark, "gold"))
    return addresses.estimate_distinct_addresses(sketches, filter_sets(spark, data_dir))


def approx_chronic_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that each account for about 0.1% or more of requests with an address."""
    return addresses.find_frequent_addresses(addressed_rows(spark, data_dir))
