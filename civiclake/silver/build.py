"""Build the Silver table from raw records, as a full refresh or a date range backfill."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.json_pages import parse_page_records
from civiclake.functions.parsing import parse_time
from civiclake.schemas import DAY, SILVER_COLUMNS, SOURCE_FIELDS
from civiclake.silver import cleaning
from civiclake.silver.table import SilverTable, cluster_by_day, manifest_aggregates
from civiclake.sources import files
from civiclake.sources.manifests import Manifest, write_manifest
from civiclake.sources.page_files import PageFolder
from civiclake.sources.scratch import materialize

UNREADABLE_PAGES_PATH = "_reports/unreadable_pages"

log = logging.getLogger(__name__)


def build_silver(
    raw: DataFrame,
    silver_dir: str,
    as_of: datetime,
    lineage_columns: Sequence[str] = (),
    allow_empty: bool = False,
) -> Manifest:
    """Clean the raw records, overwrite the table in `silver_dir` and write its manifest.

    `lineage_columns` are stored alongside the Silver columns. An input with no valid records
    usually indicates a broken delivery, so unless `allow_empty` is set it raises `ValueError`
    before the existing table is modified.

    The input is read once. Counts are observed during the write, after the shuffle, so retried
    tasks are not double-counted.
    """
    silver = SilverTable(raw.sparkSession, silver_dir)
    parsed_df = cleaning.parse_fields(raw).select(*lineage_columns, *SOURCE_FIELDS)
    if not allow_empty and not parsed_df.filter(cleaning.is_accepted()).select().take(
        1
    ):
        raise ValueError(
            "the input has no record with a key and a readable creation time"
        )

    input_observation = Observation()
    output_observation = Observation()
    non_null_counts = [F.count(name).alias(name) for name in SOURCE_FIELDS]
    clustered_df = cluster_by_day(parsed_df).observe(
        input_observation, F.count("*").alias("records"), *non_null_counts
    )
    silver_df = cleaning.enrich_requests(
        clustered_df.filter(cleaning.is_accepted()), as_of, keep=lineage_columns
    )
    silver.replace_all(silver_df.observe(output_observation, *manifest_aggregates()))

    input_counts = input_observation.get
    output_counts = output_observation.get
    if all_null_fields := [name for name in SOURCE_FIELDS if not input_counts[name]]:
        log.warning(
            "fields absent from the input, taken as null: %s",
            ", ".join(all_null_fields),
        )
    return silver.write_manifest(
        {
            **output_counts,
            "rows_dropped_null_critical_fields": input_counts["records"]
            - output_counts["output_record_count"],
            "fields_without_values": all_null_fields,
            "lineage_fields": [
                raw.schema[name].jsonValue() for name in lineage_columns
            ],
        }
    )


def append_batch(
    raw: DataFrame, batch_id: int, silver_dir: str, as_of: datetime
) -> None:
    """Clean a streaming micro-batch of raw records and append it to the table exactly once."""
    input_observation = Observation()
    parsed_df = cleaning.parse_fields(raw).select(*SOURCE_FIELDS)
    clustered_df = cluster_by_day(parsed_df).observe(
        input_observation, F.count("*").alias("records")
    )
    silver_df = cleaning.enrich_requests(
        clustered_df.filter(cleaning.is_accepted()), as_of
    )
    SilverTable(raw.sparkSession, silver_dir).append(
        silver_df, batch_id, lambda: input_observation.get["records"]
    )


def build_silver_from_page_files(
    spark: SparkSession,
    pages_dir: str,
    silver_dir: str,
    as_of: datetime,
    allow_empty: bool = False,
) -> Manifest:
    """Build Silver from directories of page files, with `run_id` and `file_name` as lineage.

    Pages may have different fields. Unreadable pages are skipped and reported by run and file name,
    as JSON lines, under `UNREADABLE_PAGES_PATH` in the Silver directory.
    """
    lineage_columns = ["run_id", "file_name"]
    page_folder = PageFolder(spark, pages_dir)
    pages_df = page_folder.read().withColumn(
        "records", parse_page_records(F.col("body"), SOURCE_FIELDS)
    )
    page_record_count = F.array_size("records").alias("on_page")
    records_df = pages_df.select(
        *lineage_columns, page_record_count, F.inline_outer("records")
    )
    # Parsing dominates the cost, so materialize the result for both the table and the report.
    records_df = materialize(records_df.hint("rebalance"))
    raw = records_df.filter(F.col("on_page") > 0)
    manifest = build_silver(raw, silver_dir, as_of, lineage_columns, allow_empty)

    unreadable_df = records_df.filter(F.col("on_page").isNull()).select(
        *lineage_columns
    )
    report_path = f"{silver_dir}/{UNREADABLE_PAGES_PATH}"
    unreadable_df.union(page_folder.empty_files().select(*lineage_columns)).write.json(
        report_path
    )
    if skipped_count := spark.read.text(report_path).count():
        log.warning(
            "skipped %d unreadable pages, listed in %s", skipped_count, report_path
        )
    return write_manifest(
        spark, silver_dir, "silver", {**manifest, "unreadable_pages": skipped_count}
    )


def backfill_days(
    raw: DataFrame, silver_dir: str, first_day: date, last_day: date, as_of: datetime
) -> Manifest:
    """Rebuild only the partitions in an inclusive range of creation days from raw records.

    For records outside the range, only the creation time is parsed.
    """
    silver = SilverTable(raw.sparkSession, silver_dir)
    silver.recover()
    created_day = parse_time(F.col("created_date")).cast("date")
    in_range_df = cleaning.with_source_fields(raw).filter(
        created_day.between(first_day, last_day)
    )
    existing_days = [day for day in silver.days() if first_day <= day <= last_day]
    silver.replace_days(existing_days, cleaning.clean_requests(in_range_df, as_of))
    return silver.manifest()


def audit_counts(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the manifest counts a build would produce, without writing anything."""
    counts_df = cleaning.clean_requests(raw, as_of).agg(
        *manifest_aggregates(), F.count_distinct(DAY).alias("partition_count")
    )
    input_count = F.col("source_bronze_record_count")
    counts_df = counts_df.withColumn(
        "source_bronze_record_count", raw.agg(F.count("*")).scalar()
    )
    return counts_df.select(
        input_count,
        "output_record_count",
        F.lit(len(SILVER_COLUMNS)).alias("output_column_count"),
        F.lit(DAY).alias("partition_column"),
        "partition_count",
        (input_count - F.col("output_record_count")).alias(
            "rows_dropped_null_critical_fields"
        ),
        "rows_flagged_data_quality_issue",
        "rows_closed",
        "rows_overdue_open",
    )


def quarantine_rejected(raw: DataFrame, quarantine_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the records that cleaning rejects and read it back."""
    files.require_only_table_entries(raw.sparkSession, quarantine_dir, "part-")
    rejected_df = cleaning.rejected_records(raw)
    rejected_df.hint("rebalance").write.mode("overwrite").parquet(quarantine_dir)
    return raw.sparkSession.read.schema(rejected_df.schema).parquet(quarantine_dir)
