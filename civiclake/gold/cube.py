"""Aggregate cube over the dashboard's three filter dimensions, including all subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions import measures
from civiclake.gold.store import GoldStore
from civiclake.schemas import DAY, DISTRICT

TABLE_NAME = "filter_cube"

# Maps each dimension to the flag column that marks subtotals across it.
_DIMENSIONS = {
    DISTRICT: "all_districts",
    "complaint_type": "all_types",
    DAY: "all_days",
}
_COUNTS = ("total_volume", "closed_volume", "overdue_volume", "resolved_volume")


def build_request_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of request counts and mean resolution time by district, complaint type and day.

    Grouping flags distinguish subtotals from groups with a null district. The eight grouping sets
    are rolled up from the finest grain, so each request is aggregated once instead of eight times.
    """
    base_agg_df = silver.groupBy(*_DIMENSIONS).agg(
        measures.total_volume(),
        measures.closed_volume(),
        F.count_if("is_overdue").alias("overdue_volume"),
        F.count("resolution_time_hours").alias("resolved_volume"),
        F.sum("resolution_time_hours").alias("hours"),
    )
    cube_df = base_agg_df.cube(*_DIMENSIONS).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in _DIMENSIONS.items()],
        *[F.sum(name).alias(name) for name in _COUNTS],
        F.try_divide(F.sum("hours"), F.sum("resolved_volume")).alias(
            "avg_resolution_hours"
        ),
    )
    return cube_df.select(
        *_DIMENSIONS.values(), *_DIMENSIONS, *_COUNTS, "avg_resolution_hours"
    )


def write_cube(silver: DataFrame, gold_dir: str) -> DataFrame:
    """Write the cube as a Gold table, replacing the previous version, and read it back."""
    store = GoldStore(silver.sparkSession, gold_dir)
    store.register({TABLE_NAME: store.write(TABLE_NAME, build_request_cube(silver))})
    return store.read(TABLE_NAME)
