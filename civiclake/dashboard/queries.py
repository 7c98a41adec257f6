"""Named dashboard queries. Each runs against a data directory and the filter sets it contains."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.dashboard import panels, slices
from civiclake.dashboard.refresh import refresh_dashboard
from civiclake.gold import queries as gold
from civiclake.gold import tables
from civiclake.schemas import DISTRICT
from civiclake.snapshot import AS_OF, filter_sets, silver_rows, build_scratch_gold


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all twelve panels from the stored Gold tables for every filter set."""
    gold_dir = build_scratch_gold(spark, data_dir).folder
    return refresh_dashboard(spark, gold_dir, filter_sets(spark, data_dir))


def dashboard_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: districts, top complaint types by volume and the date range."""
    silver = silver_rows(spark, data_dir)
    return panels.get_filter_options(
        tables.count_requests(silver, DISTRICT),
        tables.complaint_distribution(silver),
        tables.temporal_trends(silver),
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, closure rate, mean resolution time and aged backlog per filter set."""
    silver = silver_rows(spark, data_dir)
    return panels.kpi_summary(
        tables.request_summary(tables.drop_null_districts(silver), DISTRICT),
        tables.open_backlog_aging(silver, AS_OF),
        filter_sets(spark, data_dir),
    )


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 districts by request volume for each filter set."""
    districts_df = gold.g1_district_performance(spark, data_dir)
    return panels.top_districts(districts_df, filter_sets(spark, data_dir))


def top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 complaint types by request volume for each filter set."""
    complaints_df = gold.g2_complaint_distribution(spark, data_dir)
    return panels.top_complaints(complaints_df, filter_sets(spark, data_dir))


def top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 agencies by request volume."""
    return panels.top_agencies(gold.g3_agency_efficiency(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume time series within each filter set's date range."""
    trends_df = gold.g4_temporal_trends(spark, data_dir)
    return panels.daily_series(trends_df, filter_sets(spark, data_dir))


def top_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 districts with the highest open-to-closed ratio for each filter set."""
    bottlenecks_df = gold.g5_bottleneck_analysis(spark, data_dir)
    return panels.top_bottlenecks(bottlenecks_df, filter_sets(spark, data_dir))


def sla_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies by SLA compliance, measured against their own due dates."""
    return panels.sla_ranking(gold.g6_sla_compliance(spark, data_dir))


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each weekday and hour combination that has requests."""
    return panels.heatmap_cells(gold.g7_hourly_heatmap(spark, data_dir))


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense matrix of request volume by weekday and hour."""
    return panels.heatmap_matrix(gold.g7_hourly_heatmap(spark, data_dir))


def channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's reporting channels by descending volume for each filter set."""
    channels_df = gold.g8_channel_mix_by_district(spark, data_dir)
    return panels.channel_rows(channels_df, filter_sets(spark, data_dir))


def channel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense matrix of request volume by district and channel for each filter set."""
    channels_df = gold.g8_channel_mix_by_district(spark, data_dir)
    return panels.channel_matrix(channels_df, filter_sets(spark, data_dir))


def hotspot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 ZIP code hotspots for each filter set."""
    return panels.hotspot_rows(
        gold.g9_hotspot_zips(spark, data_dir), filter_sets(spark, data_dir)
    )


def aging_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open backlog by age bucket, in ascending order of age."""
    return panels.aging_in_order(gold.g10_open_backlog_aging(spark, data_dir))


def district_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district bubble map data for each filter set."""
    geo_density_df = gold.g11_geo_density(spark, data_dir)
    return panels.district_map_rows(geo_density_df, filter_sets(spark, data_dir))


def filtered_agency_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agency volume, closure rate and resolution times for each filter set."""
    silver = silver_rows(spark, data_dir, costly=True)
    return slices.agency_efficiency(silver, filter_sets(spark, data_dir))


def filtered_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA compliance by agency for each filter set."""
    return slices.sla_compliance(
        silver_rows(spark, data_dir), filter_sets(spark, data_dir)
    )


def filtered_hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by weekday and hour for each filter set."""
    return slices.hourly_heatmap(
        silver_rows(spark, data_dir), filter_sets(spark, data_dir)
    )


def filtered_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open requests by age bucket for each filter set."""
    return slices.backlog_aging(
        silver_rows(spark, data_dir), filter_sets(spark, data_dir), AS_OF
    )


def request_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 requests matching each filter set."""
    return slices.get_latest_requests(
        silver_rows(spark, data_dir), filter_sets(spark, data_dir)
    )
