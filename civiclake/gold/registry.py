"""Registry of Gold tables, with the source, builder, sort order and volume columns of each."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.gold import tables
from civiclake.gold.shared import by_place, by_time, speeds
from civiclake.gold.tables import AGENCY
from civiclake.schemas import CHANNEL, DAY, DISTRICT

# Silver columns required by the table builders.
SOURCE_COLUMNS = (
    "created_date",
    "closed_date",
    "due_date",
    DAY,
    "created_hour",
    "created_day_of_week",
    *AGENCY,
    "complaint_type",
    CHANNEL,
    "is_closed",
    "resolution_time_hours",
    DISTRICT,
    "community_board",
    "incident_zip",
    "latitude",
    "longitude",
)


@dataclass(frozen=True)
class GoldTable:
    """Definition of a Gold summary table.

    `builder` builds the table from the shared aggregate `source`, or from Silver if that is None.
    `order` lists the sort columns for the output files, with a `-` prefix for descending order.
    `volumes` lists the columns that sum to each row's request count.
    """

    source: Callable[[DataFrame, datetime], DataFrame] | None
    builder: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    volumes: tuple[str, ...] = ("volume",)

    def build(self, source_df: DataFrame) -> DataFrame:
        """Build, rebalance and sort the table so it is written as one file unless it is large."""
        sort_cols = [
            F.desc(name[1:]) if name.startswith("-") else name for name in self.order
        ]
        return (
            self.builder(source_df).hint("rebalance").sortWithinPartitions(*sort_cols)
        )


GOLD_TABLES = {
    "g1_district_performance": GoldTable(
        speeds,
        lambda agg_df: tables.select_district_columns(agg_df.filter("NOT is_agency")),
        ("-total_volume",),
        ("total_volume",),
    ),
    "g2_complaint_distribution": GoldTable(
        by_place,
        tables.complaint_distribution,
        ("-citywide_volume",),
        ("citywide_volume",),
    ),
    "g3_agency_efficiency": GoldTable(
        speeds,
        lambda agg_df: tables.select_agency_columns(agg_df.filter("is_agency")),
        ("-total_volume",),
        ("total_volume",),
    ),
    "g4_temporal_trends": GoldTable(
        by_time, tables.temporal_trends, (DAY,), ("total_volume",)
    ),
    "g5_bottleneck_analysis": GoldTable(
        by_place,
        tables.bottleneck_analysis,
        ("-open_to_closed_ratio",),
        ("open_volume", "closed_volume"),
    ),
    "g6_sla_compliance": GoldTable(
        speeds,
        lambda agg_df: tables.sla_compliance(agg_df.filter("is_agency")),
        ("-sla_compliance_pct",),
        ("closed_with_sla",),
    ),
    "g7_hourly_heatmap": GoldTable(
        by_time, tables.hourly_heatmap, ("created_day_of_week", "created_hour")
    ),
    "g8_channel_mix_by_district": GoldTable(
        by_place, tables.channel_mix_by_district, (DISTRICT, "-volume")
    ),
    "g9_hotspot_zips": GoldTable(None, tables.hotspot_zips, ("complaint_type", "rank")),
    "g10_open_backlog_aging": GoldTable(
        by_time,
        lambda agg_df: tables.count_requests(
            agg_df.dropna(subset="age_bucket"), "age_bucket"
        ),
        ("age_bucket",),
    ),
    "g11_geo_density": GoldTable(
        by_place, tables.geo_density, ("-total_volume",), ("total_volume",)
    ),
}
