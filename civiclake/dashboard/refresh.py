"""Compute all dashboard panels for every filter set from the stored Gold tables.

All tables are first unioned into a common schema. A single join then matches the rows to the
filter sets, and a single window ranks them within each filter set and panel.

For ad hoc queries, use `gold.serving.query_gold`, which runs SQL with named parameters.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.dashboard.filters import FILTER_ID, FilterSets
from civiclake.dashboard.panels import PANEL_SORT_SPECS
from civiclake.gold.store import GoldStore
from civiclake.gold.tables import AGENCY
from civiclake.operators.reshaping import union_all
from civiclake.schemas import CHANNEL, DAY, DISTRICT
from civiclake.sources.tables import local_table


@dataclass(frozen=True)
class Chart:
    """Panel configuration: the source Gold table and its filter, label and volume columns."""

    table: str
    filtered_by: str | None
    label: tuple[str, ...]
    volume: str = "volume"


_TYPE, _TILES = "complaint_type", "kpi_summary"

CHARTS = {
    _TILES: Chart("g1_district_performance", DISTRICT, (), "total_volume"),
    "top_districts": Chart(
        "g1_district_performance", DISTRICT, (DISTRICT,), "total_volume"
    ),
    "top_complaints": Chart(
        "g2_complaint_distribution", _TYPE, (_TYPE,), "citywide_volume"
    ),
    "top_agencies": Chart("g3_agency_efficiency", None, AGENCY, "total_volume"),
    "daily_series": Chart("g4_temporal_trends", DAY, (DAY,), "total_volume"),
    "top_bottlenecks": Chart(
        "g5_bottleneck_analysis", DISTRICT, (DISTRICT,), "open_volume"
    ),
    "sla_ranking": Chart("g6_sla_compliance", None, AGENCY, "closed_with_sla"),
    "heatmap_cells": Chart(
        "g7_hourly_heatmap", None, ("created_day_of_week", "created_hour")
    ),
    "channel_rows": Chart("g8_channel_mix_by_district", DISTRICT, (DISTRICT, CHANNEL)),
    "hotspot_rows": Chart("g9_hotspot_zips", _TYPE, (_TYPE, "incident_zip")),
    "aging_in_order": Chart("g10_open_backlog_aging", None, ("age_bucket",)),
    "district_map_rows": Chart(
        "g11_geo_density", DISTRICT, (DISTRICT,), "total_volume"
    ),
}


def refresh_dashboard(
    spark: SparkSession, gold_dir: str, filters: FilterSets
) -> DataFrame:
    """Return `position`, `label` and `volume` for each filter set, `panel` and chart mark."""
    gold_tables = GoldStore(spark, gold_dir).read_all()
    # KPI tiles sum over a filter set's districts. This default row yields zero if none match.
    default_kpi_df = local_table(
        spark, [(_TILES, "", 0)], "panel string, label string, volume bigint"
    )
    marks_df = union_all(
        [
            default_kpi_df,
            *[
                _select_chart_marks(name, gold_tables[chart.table])
                for name, chart in CHARTS.items()
            ],
        ]
    )

    panel_window = Window.partitionBy(FILTER_ID, "panel").orderBy(
        *[f"{name}_order" for name in PANEL_SORT_SPECS]
    )
    is_kpi = F.col("panel") == _TILES
    ranked_df = filters.by_own_column(marks_df).select(
        FILTER_ID,
        "panel",
        F.row_number().over(panel_window).alias("position"),
        "label",
        F.when(is_kpi, F.sum("volume").over(panel_window))
        .otherwise(F.col("volume"))
        .alias("volume"),
        F.when(is_kpi, 1).otherwise(F.col("limit")).alias("limit"),
    )
    return ranked_df.filter(F.col("position") <= F.coalesce("limit", "position")).drop(
        "limit"
    )


def _select_chart_marks(panel_name: str, gold_df: DataFrame) -> DataFrame:
    chart = CHARTS[panel_name]
    sort_spec = PANEL_SORT_SPECS.get(panel_name)
    label_args = "".join(f", string({column})" for column in chart.label)
    select_exprs = [
        f"'{panel_name}' AS panel",
        f"concat_ws('|'{label_args}) AS label",
        f"{chart.volume} AS volume",
    ]
    if chart.filtered_by:
        select_exprs += [f"'{chart.filtered_by}' AS filtered_by", chart.filtered_by]
    if sort_spec:
        select_exprs.append(
            f"struct({', '.join(sort_spec.order)}) AS {panel_name}_order"
        )
    if sort_spec and sort_spec.limit:
        select_exprs.append(f"{sort_spec.limit} AS limit")
    return gold_df.selectExpr(*select_exprs)
