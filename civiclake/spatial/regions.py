"""Hotspot regions: spatial clusters of a complaint type, regardless of district boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geo import grid_cell, on_globe
from civiclake.gold.tables import count_requests
from civiclake.operators.components import connected_components
from civiclake.operators.grids import adjacent_cell_pairs
from civiclake.sources.scratch import materialize


def hotspot_regions(silver: DataFrame, cells_per_degree: int = 128) -> DataFrame:
    """Return one row per complaint type and connected component of hot cells (8-connectivity).

    A cell is hot if its request count exceeds the mean over that complaint type's non-empty cells.
    A region is identified by its anchor: the southernmost cell, with ties going to the westernmost.
    """
    cells = count_requests(
        silver.filter(on_globe()), "complaint_type", *grid_cell(cells_per_degree)
    )
    mean_volumes = cells.groupBy("complaint_type").agg(F.avg("volume").alias("mean"))
    hot_cells = materialize(
        cells.join(mean_volumes, "complaint_type")
        .filter(F.col("volume") > F.col("mean"))
        .select(*cells.columns, F.monotonically_increasing_id().alias("node"))
    )
    edges = adjacent_cell_pairs(
        hot_cells, "complaint_type", ["cell_y", "cell_x"]
    ).select(
        "scope", F.col("near.node").alias("source"), F.col("far.node").alias("target")
    )
    anchor = F.min(F.struct("cell_y", "cell_x"))
    return (
        hot_cells.join(connected_components(edges), "node", "left")
        .groupBy("complaint_type", F.coalesce("component", "node").alias("region"))
        .agg(
            anchor["cell_y"].alias("anchor_y"),
            anchor["cell_x"].alias("anchor_x"),
            F.count("*").alias("cell_count"),
            F.sum("volume").alias("volume"),
            F.max("volume").alias("peak_volume"),
        )
        .drop("region")
    )
