"""Derive change history from refetched versions of requests.

A version is a full record as of one fetch, identified by its `refetch_id`. Versions may arrive out
of order or be delivered twice. Within a key, they are ordered by fetch time, then by refetch ID.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.times import hours_between
from civiclake.operators.ranking import latest_per_key
from civiclake.operators.reshaping import explode_variants
from civiclake.operators.sequences import SkewAwareWindow
from civiclake.schemas import SOURCE_FIELDS, VERSION_SCHEMA
from civiclake.silver.cleaning import clean_requests

VERSION_ORDER = tuple(VERSION_SCHEMA.names)


def clean_versions(refetches: DataFrame, as_of: datetime) -> DataFrame:
    """Clean refetches into Silver rows with fetch time and refetch ID, without deduplicating."""
    return clean_requests(refetches, as_of, keep=VERSION_ORDER)


def latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each key."""
    return latest_per_key(versions_df, "unique_key", VERSION_ORDER)


def version_window(
    versions_df: DataFrame, then_by: Sequence[str] = ()
) -> SkewAwareWindow:
    """Return a skew-aware window partitioned by request and ordered by version."""
    return SkewAwareWindow(versions_df, ["unique_key"], [*VERSION_ORDER, *then_by])


def field_changes(refetches: DataFrame) -> DataFrame:
    """Return one row per version and source field whose raw value differs from the previous one."""
    fields = [name for name in SOURCE_FIELDS if name != "unique_key"]
    keyed_df = refetches.filter(F.col("unique_key").isNotNull())
    versions_df = keyed_df.select(*VERSION_ORDER, *SOURCE_FIELDS)
    # Break ties on all fields so duplicates are adjacent and show no change, even if an ID is reused.
    windowed_df = version_window(keyed_df, then_by=fields).annotate(
        versions_df, fields, copies_matter=False
    )
    comparisons = explode_variants(
        {
            "field_name": name,
            "old_value": F.col("previous")[name],
            "new_value": F.col(name),
        }
        for name in fields
    )
    return (
        windowed_df.filter(F.col("previous").isNotNull())
        .select("unique_key", *VERSION_ORDER, comparisons)
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "refetch_id",
            "field_name",
            "unique_key",
            "fetched_at",
            "old_value",
            "new_value",
        )
    )


def status_history(versions_df: DataFrame) -> DataFrame:
    """Build a gap-free SCD Type 2 history of each request's status and agency.

    A period is a run of consecutive cleaned versions with the same status and agency. It is valid
    from its first fetch time until the next period starts; the current one has a null `valid_to`.
    """
    window = version_window(versions_df)
    state = F.struct("status", "agency")
    states_df = versions_df.select(
        "unique_key", *VERSION_ORDER, "status", "agency"
    ).distinct()
    period_starts_df = (
        window.annotate(states_df, state)
        .filter(~F.col("previous").eqNullSafe(state))
        .select(
            *states_df.columns,
            (F.col("length") - F.col("position") + 1).alias("versions_left")
        )
    )
    periods_df = window.annotate(
        period_starts_df, F.struct("fetched_at", "versions_left")
    )
    later_version_count = F.coalesce("following.versions_left", F.lit(0))
    return periods_df.select(
        "unique_key",
        F.col("position").cast("int").alias("period_number"),
        "status",
        "agency",
        F.col("fetched_at").alias("valid_from"),
        F.col("following.fetched_at").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
        (F.col("versions_left") - later_version_count).alias("version_count"),
    )


def agency_handoffs(versions_df: DataFrame) -> DataFrame:
    """Return handoff counts and the average request age at handoff for each pair of agencies.

    Frequent handoffs for one pair suggest that requests are misrouted at intake. Agency codes are
    uppercased and versions without an agency are skipped, so dirty data causes no false handoffs.
    """
    agency = F.upper("agency").alias("agency")
    assigned_df = versions_df.select(
        "unique_key", *VERSION_ORDER, "created_date", agency
    )
    assigned_df = assigned_df.filter(~F.col("agency").isin("", "UNKNOWN"))
    windowed_df = version_window(assigned_df).annotate(
        assigned_df.distinct(), F.col("agency")
    )
    age_hours = hours_between(F.col("created_date"), F.col("fetched_at"))
    return (
        windowed_df.filter(F.col("previous") != F.col("agency"))
        .groupBy(
            F.col("previous").alias("from_agency"), F.col("agency").alias("to_agency")
        )
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct("unique_key").alias("requests"),
            F.avg(age_hours).alias("avg_age_hours"),
        )
    )
