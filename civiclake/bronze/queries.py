"""Named queries for the Bronze layer. Each runs against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.bronze import audits
from civiclake.bronze.ingest import ingest_feed
from civiclake.bronze.table import BronzeTable
from civiclake.functions.parsing import parse_time
from civiclake.snapshot import INGEST_CUTOFF, request_feed
from civiclake.sources.scratch import scratch_path
from civiclake.sources.tables import BRONZE_FILES, BRONZE_MANIFESTS


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests created at or after the cutoff and return each one's page and position."""
    bronze = BronzeTable(spark, scratch_path(spark, "bronze"))
    ingest_feed(spark, request_feed(spark, data_dir), bronze.folder, INGEST_CUTOFF)
    created_at = parse_time(F.col("created_date")).alias("created_at")
    return bronze.read_with_positions().select(
        "page", "position", "unique_key", created_at
    )


def bronze_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pages of every archived ingestion run against its manifest."""
    return audits.validate_runs(
        BRONZE_FILES.read(spark, data_dir), BRONZE_MANIFESTS.read(spark, data_dir)
    )


def bronze_page_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and the first and last creation times of every archived page."""
    return audits.page_profile(BRONZE_FILES.read(spark, data_dir))


def bronze_page_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests duplicated across pages of the same run."""
    return audits.page_overlaps(BRONZE_FILES.read(spark, data_dir))


def bronze_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per run: fields that are missing, unexpected or only on some pages."""
    return audits.field_drift(BRONZE_FILES.read(spark, data_dir))
