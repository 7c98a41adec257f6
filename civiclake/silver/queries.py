"""Named queries for the Silver layer, each run against a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.codes import LabelEncoder
from civiclake.schemas import CHANNEL, DAY, LABEL_FIELDS, SILVER_COLUMNS, SOURCE_FIELDS
from civiclake.silver import build, cleaning, merge, versions
from civiclake.silver.table import SilverTable
from civiclake.snapshot import AS_OF, refetched_records, build_scratch_silver
from civiclake.sources.manifests import write_manifest
from civiclake.sources.page_files import restore_page_files
from civiclake.sources.scratch import scratch_path
from civiclake.sources.tables import (
    BRONZE_FILES,
    REQUEST_REFETCHES,
    SERVICE_REQUESTS,
    local_table,
)

# The last full week before the snapshot, reprocessed as of two weeks after the snapshot.
BACKFILL_DAYS = (date(2026, 7, 6), date(2026, 7, 12))
BACKFILL_AS_OF = datetime(2026, 7, 27, 8, 0)

# Low-cardinality fields that, as strings, account for half of a request's shuffle size.
CODED_FIELDS = (*LABEL_FIELDS, "borough", "community_board", CHANNEL)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw requests, write the typed Silver table partitioned by day and read it back."""
    return build_scratch_silver(spark, data_dir, allow_empty=False).read()


def silver_from_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived Bronze page files and build Silver from their records."""
    pages_dir = scratch_path(spark, "bronze")
    silver_dir = scratch_path(spark, "silver")
    restore_page_files(BRONZE_FILES.read(spark, data_dir), pages_dir)
    build.build_silver_from_page_files(
        spark, pages_dir, silver_dir, AS_OF, allow_empty=True
    )
    return SilverTable(spark, silver_dir).read()


def silver_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, output, dropped, flagged, closed and overdue rows, and write the manifest."""
    audit_df = build.audit_counts(SERVICE_REQUESTS.read(spark, data_dir), AS_OF)
    counts = audit_df.first()
    write_manifest(spark, scratch_path(spark, "silver"), "silver", counts.asDict())
    return local_table(spark, [counts], audit_df.schema)


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records with their rejection reason so that they can be repaired."""
    raw = SERVICE_REQUESTS.read_as_stored(spark, data_dir)
    return build.quarantine_rejected(raw, scratch_path(spark, "quarantine")).select(
        "unique_key", "created_date", "agency", "complaint_type", "status", "reason"
    )


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated Silver row for each request."""
    raw = SERVICE_REQUESTS.read(spark, data_dir, costly=True)
    accepted_df = cleaning.accepted_records(raw)
    encoder = LabelEncoder(raw, CODED_FIELDS)
    deduplicated_df = encoder.decode(
        merge.deduplicate(encoder.encode(accepted_df.select(*SOURCE_FIELDS)))
    )
    return cleaning.enrich_requests(deduplicated_df, AS_OF, ["copies"]).select(
        *SILVER_COLUMNS, "copies"
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the refetched records into Silver and return each row with its `merge_action`."""
    silver = build_scratch_silver(spark, data_dir)
    outcome = merge.merge_refetches(
        refetched_records(spark, data_dir), silver.folder, AS_OF
    )
    return outcome.label(silver.read())


def silver_backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one week of Silver as of a later time and return row counts for every day."""
    silver = build_scratch_silver(spark, data_dir)
    raw = SERVICE_REQUESTS.read(spark, data_dir)
    build.backfill_days(raw, silver.folder, *BACKFILL_DAYS, BACKFILL_AS_OF)
    is_rebuilt = F.col(DAY).between(*BACKFILL_DAYS).alias("rebuilt")
    aggregates = F.count("*").alias("row_count"), F.count_if("is_overdue").alias(
        "overdue_count"
    )
    return silver.read().groupBy(DAY, is_rebuilt).agg(*aggregates)


def refetch_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between consecutive fetched versions of each request."""
    return versions.field_changes(REQUEST_REFETCHES.read(spark, data_dir))


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and agency history of each refetched request as validity periods."""
    refetches = REQUEST_REFETCHES.read(spark, data_dir)
    return versions.status_history(versions.clean_versions(refetches, AS_OF))


def agency_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request handoffs between agencies, an indicator of misrouting at intake."""
    refetches = REQUEST_REFETCHES.read(spark, data_dir)
    return versions.agency_handoffs(versions.clean_versions(refetches, AS_OF))
