"""Dashboard panels computed from Gold tables only.

A Gold table has at most one of the three filter dimensions, so its panel applies only that filter,
if any; see `slices` for panels that apply all three. Filters are applied before any limit. Sorted
results store their order in a `position` column, with ties broken by the table's key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.dashboard.filters import FILTER_ID, FilterSets
from civiclake.functions.buckets import AGE_BUCKETS
from civiclake.functions.measures import percent, sum_or_zero
from civiclake.functions.times import WEEKDAYS
from civiclake.gold.tables import AGENCY, BOARD
from civiclake.operators.ranking import top_n
from civiclake.operators.reshaping import union_all
from civiclake.schemas import CHANNEL, DAY, DISTRICT
from civiclake.sources.tables import local_table

AGED_BUCKETS = ("7-30d", "30-90d", ">90d")

_VOLUME_COLUMNS = ("total_volume", "closed_volume")
_AGE_BUCKET_ORDER = (
    f"array_position(array({', '.join(map(repr, AGE_BUCKETS))}), age_bucket)"
)


@dataclass(frozen=True)
class PanelSortSpec:
    """A panel's ascending SQL sort expressions and default row limit."""

    order: tuple[str, ...]
    limit: int | None = None

    def of(self, df: DataFrame, limit: int | None = None) -> DataFrame:
        """Rank and limit the rows, per filter set if there is a `filter_id` column."""
        partition_columns = [FILTER_ID] if FILTER_ID in df.columns else []
        return top_n(
            df, list(map(F.expr, self.order)), limit or self.limit, partition_columns
        )


PANEL_SORT_SPECS = {
    "top_districts": PanelSortSpec(("-total_volume", DISTRICT), 20),
    "top_complaints": PanelSortSpec(("-citywide_volume", "complaint_type"), 15),
    "top_agencies": PanelSortSpec(("-total_volume", *AGENCY), 15),
    "daily_series": PanelSortSpec((DAY,)),
    "top_bottlenecks": PanelSortSpec(("-open_to_closed_ratio", DISTRICT), 20),
    "sla_ranking": PanelSortSpec(("-sla_compliance_pct", *AGENCY)),
    "heatmap_cells": PanelSortSpec(
        ("created_day_of_week", "created_hour"), len(WEEKDAYS) * 24
    ),
    "channel_rows": PanelSortSpec((DISTRICT, "-volume", CHANNEL)),
    "hotspot_rows": PanelSortSpec(("complaint_type", "rank", "incident_zip"), 50),
    "aging_in_order": PanelSortSpec((_AGE_BUCKET_ORDER,), len(AGE_BUCKETS)),
    "district_map_rows": PanelSortSpec(("-total_volume", DISTRICT)),
}


def get_filter_options(
    districts: DataFrame, complaints: DataFrame, trends: DataFrame, limit: int = 50
) -> DataFrame:
    """Return one row of filter bar options: districts, top complaint types and the date range."""
    top_types = top_n(complaints, [F.desc("citywide_volume"), "complaint_type"], limit)
    sorted_types = F.sort_array(F.collect_list(F.struct("position", "complaint_type")))
    return trends.agg(
        F.min(DAY).alias("date_min"), F.max(DAY).alias("date_max")
    ).select(
        districts.agg(F.sort_array(F.collect_set(DISTRICT)))
        .scalar()
        .alias("districts"),
        top_types.agg(sorted_types["complaint_type"]).scalar().alias("complaint_types"),
        "date_min",
        "date_max",
    )


def kpi_summary(
    districts: DataFrame, aging: DataFrame, filters: FilterSets
) -> DataFrame:
    """Compute the headline KPIs for each filter set, with zeros if it matches no district.

    The KPIs aggregate the district table, so requests without a district are excluded and the
    resolution time is the unweighted mean of the district means. `aged_open_volume`, the number of
    requests open for more than a week, is citywide.
    """
    filtered_df = filters.by_district(
        districts.select(DISTRICT, *_VOLUME_COLUMNS, "avg_resolution_hours")
    )
    # Means of rounded values often hit rounding ties. Whole hundredths sum exactly in any order.
    hundredths = F.rint(F.col("avg_resolution_hours") * 100)
    kpis = (
        union_all([filtered_df, filters.table.select(FILTER_ID)])
        .groupBy(FILTER_ID)
        .agg(
            F.sum("total_volume").alias("total_volume"),
            percent(F.sum("closed_volume"), F.sum("total_volume")).alias(
                "closure_rate"
            ),
            (F.rint(F.avg(hundredths)) / 100).alias("avg_resolution_hours"),
        )
    )
    aged = aging.agg(
        sum_or_zero(F.when(F.col("age_bucket").isin(*AGED_BUCKETS), F.col("volume")))
    )
    return kpis.fillna(0).withColumn("aged_open_volume", aged.scalar())


def top_districts(
    districts: DataFrame, filters: FilterSets, limit: int | None = None
) -> DataFrame:
    """Return the districts with the most requests."""
    filtered_df = filters.by_district(_move_columns_first(districts, DISTRICT, BOARD))
    return PANEL_SORT_SPECS["top_districts"].of(filtered_df, limit)


def top_complaints(
    complaints: DataFrame, filters: FilterSets, limit: int | None = None
) -> DataFrame:
    """Return the most reported complaint types."""
    return PANEL_SORT_SPECS["top_complaints"].of(
        filters.by_complaint_type(complaints), limit
    )


def top_agencies(agencies: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the agencies with the most requests."""
    panel_df = _move_columns_first(agencies, *AGENCY, *_VOLUME_COLUMNS, "closure_rate")
    return PANEL_SORT_SPECS["top_agencies"].of(panel_df, limit)


def daily_series(trends: DataFrame, filters: FilterSets) -> DataFrame:
    """Return the daily trends within the date range, in chronological order."""
    filtered_df = filters.by_day(
        _move_columns_first(trends, DAY, *_VOLUME_COLUMNS, "closure_rate")
    )
    return PANEL_SORT_SPECS["daily_series"].of(filtered_df)


def top_bottlenecks(
    bottlenecks: DataFrame, filters: FilterSets, limit: int | None = None
) -> DataFrame:
    """Return the districts with the highest open-to-closed ratio. Baselines remain citywide."""
    filtered_df = filters.by_district(_move_columns_first(bottlenecks, DISTRICT, BOARD))
    return PANEL_SORT_SPECS["top_bottlenecks"].of(filtered_df, limit)


def sla_ranking(compliance: DataFrame) -> DataFrame:
    """Rank all agencies that have due dates by SLA compliance, highest first."""
    return PANEL_SORT_SPECS["sla_ranking"].of(compliance)


def heatmap_cells(heatmap: DataFrame) -> DataFrame:
    """Return the non-empty heatmap cells, ordered by weekday name and then hour."""
    return PANEL_SORT_SPECS["heatmap_cells"].of(heatmap)


def heatmap_matrix(heatmap: DataFrame) -> DataFrame:
    """Pivot to a dense matrix of weekday rows (Monday first) and hour columns (`h00` to `h23`)."""
    weekdays = local_table(
        heatmap.sparkSession,
        enumerate(WEEKDAYS, start=1),
        "day_number int, day_of_week string",
    )
    cells = heatmap.withColumnRenamed("created_day_of_week", "day_of_week")
    hourly_sums = [
        sum_or_zero(F.when(F.col("created_hour") == hour, F.col("volume"))).alias(
            f"h{hour:02}"
        )
        for hour in range(24)
    ]
    by_day = union_all([weekdays, cells]).groupBy("day_of_week")
    return _move_columns_first(
        by_day.agg(F.max("day_number").alias("day_number"), *hourly_sums), "day_number"
    )


def channel_rows(channels: DataFrame, filters: FilterSets) -> DataFrame:
    """Return the channels used in each district, highest volume first."""
    filtered_df = filters.by_district(_move_columns_first(channels, DISTRICT, BOARD))
    return PANEL_SORT_SPECS["channel_rows"].of(filtered_df)


def channel_matrix(channels: DataFrame, filters: FilterSets) -> DataFrame:
    """Return stacked bar volumes for every pair of filtered district and channel, zero-filled."""
    district_volumes = (
        filters.by_district(channels)
        .groupBy(FILTER_ID, DISTRICT, BOARD)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(CHANNEL, "volume"))).alias(
                "segments"
            )
        )
    )
    channel_lists = F.collect_set(F.map_keys("segments")).over(
        Window.partitionBy(FILTER_ID)
    )
    return (
        district_volumes.withColumn(
            "legend", F.array_distinct(F.flatten(channel_lists))
        )
        .withColumn(CHANNEL, F.explode("legend"))
        .select(
            FILTER_ID,
            DISTRICT,
            CHANNEL,
            F.coalesce(BOARD, F.lit("")).alias(BOARD),
            F.coalesce(F.col("segments")[F.col(CHANNEL)], F.lit(0)).alias("volume"),
        )
    )


def hotspot_rows(
    hotspots: DataFrame, filters: FilterSets, limit: int | None = None
) -> DataFrame:
    """Return the first ZIP code hotspots, sorted alphabetically by complaint type, then by rank."""
    return PANEL_SORT_SPECS["hotspot_rows"].of(
        filters.by_complaint_type(hotspots), limit
    )


def aging_in_order(aging: DataFrame) -> DataFrame:
    """Return the age buckets that have open requests, in ascending order of age."""
    return PANEL_SORT_SPECS["aging_in_order"].of(aging)


def district_map_rows(district_map: DataFrame, filters: FilterSets) -> DataFrame:
    """Return the district rows for the bubble map, highest volume first."""
    panel_df = district_map.select(
        DISTRICT,
        BOARD,
        "avg_latitude",
        "avg_longitude",
        "total_volume",
        "avg_resolution_hours",
        "closure_rate",
        "top_complaint_type",
    )
    return PANEL_SORT_SPECS["district_map_rows"].of(filters.by_district(panel_df))


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *[name for name in df.columns if name not in columns])
