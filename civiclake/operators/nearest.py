"""Nearest-neighbour search from points to sites, using squared Euclidean distance in degrees."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civiclake.functions.geo import grid_cell
from civiclake.operators.lookups import Lookup
from civiclake.operators.reshaping import explode_literals
from civiclake.sources.scratch import materialize

SCANNED_SITES = 2_000

_COORDINATE_COLUMNS = ["latitude", "longitude"]
# Grid resolutions in cells per degree, from ~100 m cells until adjacent cells span the globe.
_SEARCH_GRIDS = [4.0**power for power in range(5, -6, -1)]


def with_nearest_site(points_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add the nearest `site_id`, breaking ties by lowest ID. Return no rows if there are no sites.

    Both inputs need a valid `latitude` and `longitude`. Up to `SCANNED_SITES` sites are shipped in
    the UDF closure, which avoids shuffling the points. Larger site tables use a spatial grid.
    """
    site_rows = sites_df.select("site_id", *_COORDINATE_COLUMNS).take(SCANNED_SITES + 1)
    if not site_rows:
        return points_df.withColumn("site_id", F.lit(None).cast("bigint")).limit(0)
    if len(site_rows) <= SCANNED_SITES:
        return points_df.withColumn(
            "site_id", _brute_force_nearest_site(sorted(site_rows))
        )
    nearest_df = _search_grids(
        points_df.select(*_COORDINATE_COLUMNS).distinct(), sites_df
    )
    return Lookup(nearest_df, _COORDINATE_COLUMNS).join(points_df)


def _brute_force_nearest_site(sites: Sequence[Row]) -> Column:
    def find_nearest_site(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        ys, xs = latitude.to_numpy(), longitude.to_numpy()
        min_squared_distance = np.full(len(ys), np.inf)
        nearest_ids = np.zeros(len(ys), np.int64)
        for site_id, y, x in sites:
            squared_distance = (ys - y) ** 2 + (xs - x) ** 2
            nearest_ids[squared_distance < min_squared_distance] = site_id
            np.minimum(min_squared_distance, squared_distance, out=min_squared_distance)
        return pa.array(nearest_ids)

    return F.arrow_udf(find_nearest_site, "bigint")(*_COORDINATE_COLUMNS)


def _search_grids(points_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Search the 3x3 cell neighbourhood of each point on progressively coarser grids.

    The closest match within one cell width is guaranteed to be the nearest site, because any site
    outside the neighbourhood is further away.
    """
    sites_df = materialize(
        sites_df.groupBy(*_COORDINATE_COLUMNS).agg(F.min("site_id").alias("site_id"))
    )
    cell_offsets = explode_literals(("step_y", "step_x"), product((-1, 0, 1), repeat=2))
    dy = F.col("latitude") - F.col("site_y")
    dx = F.col("longitude") - F.col("site_x")
    squared_distance = dy * dy + dx * dx
    result_df = sites_df.limit(0)
    for cells_per_degree in _SEARCH_GRIDS:
        points_df = materialize(points_df)
        if points_df.isEmpty():
            break
        candidates_df = sites_df.select(
            "*", *grid_cell(cells_per_degree), cell_offsets
        ).select(
            "site_id",
            F.col("latitude").alias("site_y"),
            F.col("longitude").alias("site_x"),
            (F.col("cell_y") + F.col("step_y")).alias("cell_y"),
            (F.col("cell_x") + F.col("step_x")).alias("cell_x"),
        )
        matched_df = materialize(
            Lookup(candidates_df, ["cell_y", "cell_x"], is_stored=True)
            .join(points_df.select(*_COORDINATE_COLUMNS, *grid_cell(cells_per_degree)))
            .filter(squared_distance < cells_per_degree**-2)
            .groupBy(*_COORDINATE_COLUMNS)
            .agg(
                F.min(F.struct(squared_distance, "site_id"))["site_id"].alias("site_id")
            )
        )
        result_df = result_df.unionByName(matched_df)
        points_df = points_df.join(matched_df, _COORDINATE_COLUMNS, "anti")
    return result_df
