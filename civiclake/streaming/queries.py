"""Named streaming queries: each replays an input table through a job and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.snapshot import AS_OF, silver_rows
from civiclake.sources.scratch import scratch_path
from civiclake.sources.tables import (
    BRONZE_FILES,
    BRONZE_MANIFESTS,
    REQUEST_REFETCHES,
    SERVICE_REQUESTS,
)
from civiclake.streaming.pages import PageArrivals
from civiclake.streaming.refetches import (
    DistrictBottlenecks,
    OverdueAlerts,
    RequestState,
)
from civiclake.streaming.replay import replay
from civiclake.streaming.requests import (
    AddressBursts,
    DailyTrends,
    RollingDemand,
    SilverAppend,
)


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming records and append them to the Silver table exactly once."""
    job = SilverAppend(spark, scratch_path(spark, "stream"), AS_OF)
    return replay(job, data_dir, SERVICE_REQUESTS)


def stream_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily trends incrementally, including late-arriving requests."""
    job = DailyTrends(spark, scratch_path(spark, "stream"), AS_OF)
    return replay(job, data_dir, SERVICE_REQUESTS)


def stream_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling three-hour request volume per agency, for real-time staffing."""
    job = RollingDemand(spark, scratch_path(spark, "stream"), AS_OF)
    return replay(job, data_dir, SERVICE_REQUESTS)


def stream_address_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of the same complaint type at one address in the request stream."""
    job = AddressBursts(spark, scratch_path(spark, "stream"), AS_OF)
    return replay(job, data_dir, SERVICE_REQUESTS)


def stream_page_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incoming Bronze pages and reconcile each run's record count against its manifest."""
    job = PageArrivals(
        spark, scratch_path(spark, "stream"), BRONZE_MANIFESTS.read(spark, data_dir)
    )
    return replay(job, data_dir, BRONZE_FILES)


def stream_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each request from duplicated, out-of-order versions."""
    job = RequestState(spark, scratch_path(spark, "stream"), AS_OF)
    return replay(job, data_dir, REQUEST_REFETCHES)


def stream_district_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the district bottleneck flags as requests are closed, reopened or reassigned."""
    silver = silver_rows(spark, data_dir)
    job = DistrictBottlenecks(spark, scratch_path(spark, "stream"), AS_OF, silver)
    return replay(job, data_dir, REQUEST_REFETCHES)


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a request passes its due date while still open."""
    job = OverdueAlerts(spark, scratch_path(spark, "stream"), AS_OF)
    return replay(job, data_dir, REQUEST_REFETCHES)
