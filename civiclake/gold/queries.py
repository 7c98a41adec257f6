"""Named Gold layer queries. Each runs against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.checks import build_check_report
from civiclake.functions.times import is_in_dates
from civiclake.gold import scorecard, tables
from civiclake.gold.cube import write_cube
from civiclake.gold.registry import GOLD_TABLES
from civiclake.gold.versions import VersionedTable
from civiclake.schemas import DAY
from civiclake.silver.merge import merge_refetches, preview_merge
from civiclake.snapshot import (
    AS_OF,
    refetched_records,
    silver_rows,
    build_scratch_gold,
    build_scratch_silver,
)
from civiclake.sources.scratch import scratch_path


def g1_district_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, closures, and mean and median resolution time per council district."""
    return tables.district_performance(silver_rows(spark, data_dir))


def g2_complaint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute citywide volume and the highest-volume district per complaint type."""
    return tables.complaint_distribution(silver_rows(spark, data_dir))


def g3_agency_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, closure rate, and mean and median resolution time per agency."""
    return tables.agency_efficiency(silver_rows(spark, data_dir))


def g4_temporal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, closures and mean resolution time per creation date."""
    return tables.temporal_trends(silver_rows(spark, data_dir))


def g5_bottleneck_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's open-to-closed request ratio with the citywide ratio."""
    return tables.bottleneck_analysis(silver_rows(spark, data_dir))


def g6_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA compliance per agency: how often requests are closed by their due date."""
    return tables.sla_compliance(silver_rows(spark, data_dir))


def g7_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by weekday and hour of day."""
    return tables.hourly_heatmap(silver_rows(spark, data_dir))


def g8_channel_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by district and reporting channel."""
    return tables.channel_mix_by_district(silver_rows(spark, data_dir))


def g9_hotspot_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP codes with the five highest volumes for each complaint type."""
    return tables.hotspot_zips(silver_rows(spark, data_dir))


def g10_open_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open requests by age bucket."""
    return tables.open_backlog_aging(silver_rows(spark, data_dir), AS_OF)


def g11_geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district map data: centroid, volume, resolution time, closure rate, top complaint."""
    return tables.geo_density(silver_rows(spark, data_dir))


def primary_community_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's primary community board, used as its chart label."""
    return tables.primary_boards(silver_rows(spark, data_dir))


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request measures by district, complaint type and day, including all subtotals."""
    return write_cube(silver_rows(spark, data_dir), scratch_path(spark, "gold"))


def struggling_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts with a high backlog or slow resolution using parameterized SQL on Gold."""
    gold_dir = build_scratch_gold(spark, data_dir).folder
    return scorecard.struggling_districts(
        spark, gold_dir, slow_hours=48, channel="ONLINE"
    )


def gold_versioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish district performance before and after a merge, and return the version history.

    A third version is staged but not committed, so it is not visible to readers.
    """
    silver = silver_rows(spark, data_dir)
    merged_df = preview_merge(silver, refetched_records(spark, data_dir), AS_OF)
    versioned_table = VersionedTable(spark, scratch_path(spark, "district-performance"))
    for source_df in (silver, merged_df):
        versioned_table.publish(tables.district_performance(source_df))
    versioned_table.stage(versioned_table.read())
    return versioned_table.history()
