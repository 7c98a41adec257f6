"""Find demand centres (candidate crew bases) with k-means seeded from the district centroids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geo import on_globe
from civiclake.functions.measures import sum_or_zero
from civiclake.gold.tables import count_requests, drop_null_districts
from civiclake.operators.lookups import Lookup
from civiclake.operators.nearest import with_nearest_site
from civiclake.operators.reshaping import union_all
from civiclake.schemas import COORDINATE_FIELDS, DISTRICT
from civiclake.sources.scratch import materialize


def demand_centres(silver_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Cluster request locations with k-means, starting from one centroid per district.

    Each iteration assigns requests with valid coordinates to the nearest centroid and recomputes
    the means; an empty cluster keeps its centroid. `volume` is the cluster's request count in the
    final iteration. Requests are pre-aggregated by location, and each iteration shuffles only
    per-cluster sums.
    """
    points_df = materialize(
        count_requests(silver_df.filter(on_globe()), DISTRICT, *COORDINATE_FIELDS)
    )
    centroids_df = _weighted_centroids(
        drop_null_districts(points_df).withColumnRenamed(DISTRICT, "site_id")
    )
    for _ in range(iterations):
        assigned_df = with_nearest_site(points_df.drop(DISTRICT), centroids_df)
        centroids_df = _weighted_centroids(
            union_all([assigned_df, centroids_df.drop("volume")])
        )
    return centroids_df.withColumnRenamed("site_id", "centre_id")


def _weighted_centroids(points_df: DataFrame) -> DataFrame:
    """Compute each site's weighted centroid, falling back to its previous one (null `volume`)."""
    weighted_means = [
        F.coalesce(
            F.sum(F.col(axis) * F.col("volume")) / F.sum("volume"), F.max(axis)
        ).alias(axis)
        for axis in COORDINATE_FIELDS
    ]
    centroids_df = points_df.groupBy("site_id").agg(
        *weighted_means, sum_or_zero("volume").alias("volume")
    )
    return Lookup(centroids_df, ["site_id"]).table
