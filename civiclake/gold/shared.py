"""Three small Silver pre-aggregations from which most Gold tables are derived in a full build."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.gold import tables
from civiclake.gold.tables import AGENCY, MAP_MEASURES, SLA_MEASURES, SUMMARY_MEASURES
from civiclake.gold.tallies import aggregate_measures
from civiclake.schemas import CHANNEL, DAY, DISTRICT


def by_place(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate requests by district, community board, complaint type and channel."""
    group_keys = [DISTRICT, "community_board", "complaint_type", CHANNEL]
    return aggregate_measures(silver, group_keys, "closed_volume", *MAP_MEASURES)


def by_time(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate requests by creation date and hour, and by age bucket for open requests."""
    group_keys = [
        DAY,
        "created_day_of_week",
        "created_hour",
        tables.open_age_bucket(as_of),
    ]
    return aggregate_measures(silver, group_keys, *SUMMARY_MEASURES)


def speeds(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Compute resolution summaries per agency and per district, distinguished by `is_agency`.

    Each request is exploded into one row per grouping, so the agency and district medians are
    computed in the same two passes.
    """
    is_agency = F.col("is_agency")
    exploded_df = silver.withColumn("is_agency", F.explode(F.lit([True, False])))
    keyed_df = exploded_df.filter(is_agency | F.col(DISTRICT).isNotNull()).withColumns(
        {
            **{name: F.when(is_agency, F.col(name)).otherwise("") for name in AGENCY},
            DISTRICT: F.when(is_agency, 0).otherwise(F.col(DISTRICT)),
            "community_board": F.when(~is_agency, F.col("community_board")),
        }
    )
    group_keys = ["is_agency", DISTRICT, *AGENCY]
    return tables.resolution_summary(
        keyed_df, group_keys, *SLA_MEASURES, with_board=True
    )
