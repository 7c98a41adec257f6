"""Map layers below district level: density tiles, sampled reports and viewport queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions import measures
from civiclake.functions.geo import grid_cell, has_coordinates, on_globe
from civiclake.gold.tables import drop_null_districts
from civiclake.operators.ranking import commonest
from civiclake.operators.reshaping import explode_variants
from civiclake.operators.sampling import sample_per_group
from civiclake.schemas import DAY, DISTRICT
from civiclake.silver.table import SilverTable

ZOOMS = (4, 7, 10)


@dataclass(frozen=True)
class Viewport:
    """A map bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


def viewport_requests(
    spark: SparkSession,
    silver_dir: str,
    viewport: Viewport,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return requests in the viewport and inclusive date range, reading only those partitions."""
    silver_table = SilverTable(spark, silver_dir)
    return (
        silver_table.read(
            [day for day in silver_table.days() if start_date <= day <= end_date]
        )
        .filter(F.col("latitude").between(viewport.south, viewport.north))
        .filter(F.col("longitude").between(viewport.west, viewport.east))
        .select(
            "unique_key",
            "created_date",
            DAY,
            "complaint_type",
            "descriptor",
            "status",
            DISTRICT,
            "latitude",
            "longitude",
            "resolution_time_hours",
        )
    )


def grid_density(silver_df: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Aggregate volume, open volume, centroid and top complaint type per zoom level and grid cell.

    Zoom level z has 2^z cells per degree. Coarser levels are rolled up from the finest one.
    """
    max_zoom = max(zooms)
    sum_columns = ("total_volume", "open_volume", "latitudes", "longitudes")
    cells_df = (
        silver_df.filter(on_globe())
        .groupBy(*grid_cell(2**max_zoom), "complaint_type")
        .agg(
            measures.total_volume(),
            measures.open_volume(),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
        )
    )
    exploded_tiles = explode_variants(
        {
            "zoom": zoom,
            **{
                axis: F.shiftright(axis, max_zoom - zoom)
                for axis in ("cell_y", "cell_x")
            },
        }
        for zoom in zooms
    )
    tile_keys = ("zoom", "cell_y", "cell_x")
    return (
        cells_df.select(exploded_tiles, "complaint_type", *sum_columns)
        .groupBy(*tile_keys, "complaint_type")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .groupBy(*tile_keys)
        .agg(
            F.sum("total_volume").alias("total_volume"),
            F.sum("open_volume").alias("open_volume"),
            (F.sum("latitudes") / F.sum("total_volume")).alias("avg_latitude"),
            (F.sum("longitudes") / F.sum("total_volume")).alias("avg_longitude"),
            commonest("complaint_type", "total_volume").alias("top_complaint_type"),
        )
    )


def point_sample(
    silver_df: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` geolocated reports per district, uniformly and reproducibly.

    `weight` is the number of the district's reports that each sampled row represents.
    """
    output_columns = (
        "unique_key",
        "created_date",
        "complaint_type",
        "is_closed",
        "latitude",
        "longitude",
    )
    geolocated_df = (
        drop_null_districts(silver_df)
        .filter(has_coordinates())
        .select(DISTRICT, *output_columns)
    )
    sample_df = sample_per_group(geolocated_df, DISTRICT, sample_size, seed)
    volume = F.col("district_volume")
    return sample_df.withColumnRenamed("group_size", "district_volume").withColumn(
        "weight", volume / F.least(volume, F.lit(sample_size))
    )
