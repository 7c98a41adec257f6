"""Panels computed from the Silver rows matching each filter set, with all three filters applied.

The agency, SLA, hourly and backlog aging Gold tables are citywide. These functions recompute them
for all filter sets at once, so the number of scans does not grow with the number of sets. Where
counts suffice, Silver is pre-aggregated before it is joined to the filter sets.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.dashboard.filters import FILTER_ID, FilterSets
from civiclake.gold import tables
from civiclake.gold.tallies import aggregate_measures
from civiclake.operators.lookups import Lookup
from civiclake.operators.ranking import top_n
from civiclake.schemas import DAY, DISTRICT

_FILTER_COLUMNS = (DISTRICT, "complaint_type", DAY)
_LISTED_COLUMNS = ("unique_key", "created_date", "complaint_type", "status", DISTRICT)


def agency_efficiency(silver: DataFrame, filters: FilterSets) -> DataFrame:
    """Compute agency volume, closure rate and resolution times for each filter set."""
    return tables.agency_efficiency(filters.by_all(silver), per=[FILTER_ID])


def sla_compliance(silver: DataFrame, filters: FilterSets) -> DataFrame:
    """Compute SLA compliance by agency for each filter set."""
    agg_df = aggregate_measures(
        silver.filter("is_closed"),
        [*_FILTER_COLUMNS, *tables.AGENCY],
        *tables.SLA_MEASURES
    )
    return tables.sla_compliance(filters.by_all(agg_df), per=[FILTER_ID])


def hourly_heatmap(silver: DataFrame, filters: FilterSets) -> DataFrame:
    """Count requests by weekday and hour for each filter set."""
    agg_df = aggregate_measures(
        silver, [*_FILTER_COLUMNS, "created_day_of_week", "created_hour"]
    )
    return tables.hourly_heatmap(filters.by_all(agg_df), per=[FILTER_ID])


def backlog_aging(silver: DataFrame, filters: FilterSets, as_of: datetime) -> DataFrame:
    """Count open requests by age bucket for each filter set."""
    agg_df = aggregate_measures(
        silver.filter("NOT is_closed"),
        [*_FILTER_COLUMNS, tables.open_age_bucket(as_of)],
    )
    return tables.count_requests(filters.by_all(agg_df), FILTER_ID, "age_bucket")


def get_latest_requests(
    silver: DataFrame, filters: FilterSets, limit: int = 100
) -> DataFrame:
    """Return the latest requests per filter set, with the total match count as `slice_volume`.

    The daily counts also give a cutoff date for each filter set, so only requests created on or
    after that date need to be sorted.
    """
    daily_counts_df = tables.count_requests(filters.by_all(silver), FILTER_ID, DAY)
    date_desc_window = Window.partitionBy(FILTER_ID).orderBy(F.desc(DAY))
    daily_counts_df = daily_counts_df.withColumn(
        "newer", F.sum("volume").over(date_desc_window) - F.col("volume")
    )
    cutoffs_df = daily_counts_df.groupBy(FILTER_ID).agg(
        F.min(F.when(F.col("newer") < limit, F.col(DAY))).alias("date_from"),
        F.sum("volume").alias("slice_volume"),
    )
    cutoff_lookup = Lookup(cutoffs_df, [FILTER_ID])

    recent_df = FilterSets(cutoff_lookup.join(filters.table.drop("date_from"))).by_all(
        silver
    )
    tiebreakers = [
        F.asc_nulls_last(name) for name in _LISTED_COLUMNS if name != "created_date"
    ]
    sort_cols = [F.desc("created_date"), *tiebreakers]
    latest_df = top_n(
        recent_df.select(FILTER_ID, *_LISTED_COLUMNS), sort_cols, limit, per=[FILTER_ID]
    )
    return cutoff_lookup.join(latest_df).drop("date_from")
