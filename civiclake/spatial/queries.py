"""Named spatial queries that run against a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civiclake.snapshot import silver_rows, build_scratch_silver
from civiclake.spatial import centres, incidents, maps, regions

CITY_CENTRE = maps.Viewport(south=36.4, north=36.6, west=-42.6, east=-42.3)
VIEWED_DAYS = (date(2026, 5, 1), date(2026, 5, 14))


def map_viewport_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read two weeks of individual city centre reports from the persisted Silver table."""
    silver_dir = build_scratch_silver(spark, data_dir).folder
    return maps.viewport_requests(spark, silver_dir, CITY_CENTRE, *VIEWED_DAYS)


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute map density tiles at three zoom levels."""
    return maps.grid_density(silver_rows(spark, data_dir, costly=True))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of up to 200 reports per district."""
    return maps.point_sample(silver_rows(spark, data_dir, costly=True))


def duplicate_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate reports into incidents so they are not counted as separate problems."""
    return incidents.incident_clusters(silver_rows(spark, data_dir, costly=True))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-volume grid cells into regions for each complaint type."""
    return regions.hotspot_regions(silver_rows(spark, data_dir))


def demand_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demand centres with k-means seeded from the district centroids."""
    return centres.demand_centres(silver_rows(spark, data_dir))
