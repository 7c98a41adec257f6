"""Deduplicate Silver requests and upsert refetched records into the stored table."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.times import is_in_dates
from civiclake.operators.lookups import Lookup
from civiclake.operators.ranking import latest_per_key
from civiclake.operators.reshaping import union_all
from civiclake.schemas import DAY
from civiclake.silver.cleaning import accepted_records, enrich_requests
from civiclake.silver.table import SilverTable
from civiclake.silver.versions import VERSION_ORDER, latest_versions
from civiclake.sources.scratch import materialize

MAX_PUSHDOWN_KEYS = 1_000

_KEY = "unique_key"


@dataclass(frozen=True)
class MergeOutcome:
    """Result of a merge: the rewritten day partitions and the `merge_action` of each merged key."""

    days: list[date]
    actions: DataFrame

    def label(self, silver_df: DataFrame) -> DataFrame:
        """Add `merge_action` to Silver rows: `inserted`, `updated` or `kept`."""
        labelled_df = Lookup(self.actions, [_KEY], is_stored=True).join(
            silver_df, "left"
        )
        return labelled_df.fillna({"merge_action": "kept"})


def deduplicate(requests_df: DataFrame) -> DataFrame:
    """Return the most recently updated row per key, with the key's input row count as `copies`.

    The input may be Silver rows or, for a smaller shuffle, accepted records before enrichment.
    """
    copy_count = F.count("*").alias("copies")
    return latest_per_key(
        requests_df, _KEY, ["resolution_action_updated_date"], copy_count
    )


def preview_merge(
    silver_df: DataFrame, refetches: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the Silver rows an initial `merge_refetches` would produce, without modifying Silver."""
    latest_df = _latest_silver_rows(refetches, as_of)
    return union_all(
        [_key_lookup(latest_df).join(silver_df, "anti"), latest_df.drop(*VERSION_ORDER)]
    )


def merge_refetches(
    refetches: DataFrame, silver_dir: str, as_of: datetime
) -> MergeOutcome:
    """Upsert the latest version of each key in the batch, replacing all stored rows for that key.

    Merged rows store their version and are never overwritten by an older one, so batches may arrive
    out of order. Only partitions with added, removed or replaced rows are rewritten; for the rest,
    at most the keys are read. The merge is idempotent, even when retried after an interruption.
    """
    silver = SilverTable(refetches.sparkSession, silver_dir)
    silver.recover()
    target_df = silver.read(with_versions=True)
    latest_df = _latest_silver_rows(refetches, as_of)

    merge_columns = [_KEY, DAY, F.struct(*VERSION_ORDER).alias("version")]
    matched_df = _key_lookup(latest_df).join(
        _push_down_key_filter(target_df, latest_df).select(*merge_columns), "semi"
    )
    is_existing = F.col("is_old")
    actions_df = materialize(
        union_all(
            [
                matched_df.withColumn("is_old", F.lit(True)),
                latest_df.select(*merge_columns),
            ]
        )
        .groupBy(_KEY)
        .agg(
            F.when(F.bool_or(is_existing), "updated")
            .otherwise("inserted")
            .alias("merge_action"),
            F.collect_set(DAY).alias("days"),
            (
                F.max(F.when(is_existing.isNull(), F.col("version")))
                == F.max("version")
            ).alias("wins"),
        )
        .filter("wins")
    )
    affected_days = sorted(
        day for (day,) in actions_df.select(F.explode("days")).distinct().collect()
    )
    upsert_keys = _key_lookup(actions_df)
    unchanged_df = upsert_keys.join(
        target_df.filter(is_in_dates(F.col(DAY), affected_days)), "anti"
    )
    if affected_days:
        silver.replace_days(
            affected_days,
            union_all([unchanged_df, upsert_keys.join(latest_df, "semi")]),
        )
    return MergeOutcome(affected_days, actions_df.select(_KEY, "merge_action"))


def _latest_silver_rows(refetches: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version of each key as a Silver row, with its fetch time and refetch ID."""
    latest_df = latest_versions(accepted_records(refetches))
    return materialize(enrich_requests(latest_df, as_of, keep=VERSION_ORDER))


def _key_lookup(materialized_df: DataFrame) -> Lookup:
    return Lookup(materialized_df.select(_KEY), [_KEY], is_stored=True)


def _push_down_key_filter(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Push a small batch's keys down to the scan so it can skip files by min/max key range."""
    keys = [key for (key,) in batch_df.select(_KEY).take(MAX_PUSHDOWN_KEYS + 1)]
    return (
        target_df
        if len(keys) > MAX_PUSHDOWN_KEYS
        else target_df.filter(F.col(_KEY).isin(keys))
    )
