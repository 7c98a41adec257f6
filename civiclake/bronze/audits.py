"""Audit the Bronze files of multiple ingestion runs at once.

Each audit takes a DataFrame of files (`file_id`, `run_id`, `file_name`, `body`): an archive, or the
result of `PageFolder.read` or `BronzeTable.as_page_files`. A page is readable if its body is a
single JSON array of objects. An unreadable page is reported without raising an error, and yields
no records, including any that precede the malformed part.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions import json_pages
from civiclake.functions.measures import sum_or_zero
from civiclake.operators.reshaping import union_all
from civiclake.schemas import SOURCE_FIELDS


def page_profile(files: DataFrame) -> DataFrame:
    """Return each page's record count and the raw `created_date` of its first and last records."""
    records = json_pages.parse_page_records(F.col("body"), ("created_date",))
    pages = page_files(files).withColumn("records", records)
    return pages.withColumns(
        {
            "readable": F.col("records").isNotNull(),
            "record_count": F.array_size("records").cast("bigint"),
            "first_created_date": F.try_element_at("records", F.lit(1))["created_date"],
            "last_created_date": F.try_element_at("records", F.lit(-1))["created_date"],
        }
    ).drop("body", "records")


def page_overlaps(files: DataFrame) -> DataFrame:
    """Find keys duplicated across a run's pages, which indicate shifted offsets or a stale page."""
    records = json_pages.parse_page_records(F.col("body"), ("unique_key",))
    return (
        page_files(files)
        .select("run_id", "file_id", "file_name", F.inline(records))
        .filter(F.col("unique_key").isNotNull())
        .groupBy("run_id", "unique_key", "file_id", "file_name")
        .agg(F.count("*").alias("records"))
        .groupBy("run_id", "unique_key")
        .agg(
            F.count("*").alias("page_count"),
            F.sum("records").alias("record_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .filter(F.col("page_count") > 1)
    )


def field_drift(files: DataFrame) -> DataFrame:
    """Report schema drift by counting the non-empty pages and records with each field, per run.

    A source field is `complete`, `partial` or `missing`; any other field is `extra`.
    """
    field_names = json_pages.parse_page_field_names(F.col("body"))
    records = page_files(files).select(
        "run_id", "file_id", F.posexplode(field_names).alias("record_index", "names")
    )
    # Append the source fields to each page's first record so that missing fields still get a row.
    expected = F.when(F.col("record_index") == 0, F.lit(list(SOURCE_FIELDS))).otherwise(
        F.array()
    )
    field_occurrences = records.select(
        "run_id",
        "file_id",
        F.size("names").alias("own_names"),
        F.posexplode(F.concat("names", expected)).alias("name_index", "field_name"),
    )
    field_counts = (
        field_occurrences.groupBy("run_id", "field_name", "file_id")
        .agg(F.count_if(F.col("name_index") < F.col("own_names")).alias("records"))
        .groupBy("run_id", "field_name")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("records") > 0).alias("pages_with_field"),
            F.sum("records").alias("records_with_field"),
        )
    )
    state = (
        F.when(~F.col("field_name").isin(*SOURCE_FIELDS), "extra")
        .when(F.col("pages_with_field") == 0, "missing")
        .when(F.col("pages_with_field") == F.col("pages"), "complete")
        .otherwise("partial")
    )
    return field_counts.select(
        "run_id",
        "field_name",
        F.max("pages").over(Window.partitionBy("run_id")).alias("run_pages"),
        "pages_with_field",
        "records_with_field",
        state.alias("state"),
    )


def validate_runs(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Reconcile stored files against the manifest for every run in either input.

    A run passes if it has a manifest, all its pages are readable and its record count matches the
    manifest. Pages that are listed but missing, or stored but unlisted, are counted as diagnostics.
    """
    is_page = json_pages.is_page_file(F.col("file_name"))
    stored_pages = files.select(
        "run_id",
        F.when(is_page, F.col("file_name")).alias("file_name"),
        is_page.alias("is_stored"),
        F.when(is_page, json_pages.page_record_count(F.col("body"))).alias("records"),
    )
    manifest_pages = manifests.select(
        "run_id",
        F.explode_outer("page_files").alias("file_name"),
        "total_records",
        "total_pages",
    ).withColumn("is_listed", F.col("file_name").isNotNull())
    page_stats = (
        union_all([stored_pages, manifest_pages])
        .groupBy("run_id", "file_name")
        .agg(
            F.count_if("is_stored").alias("copies"),
            F.count("records").alias("readable_copies"),
            F.sum("records").alias("records"),
            (F.count_if("is_listed") > 0).alias("is_listed"),
            F.max("total_records").alias("total_records"),
            F.max("total_pages").alias("total_pages"),
        )
    )
    run_stats = page_stats.groupBy("run_id").agg(
        F.max("total_records").alias("manifest_records"),
        sum_or_zero("records").alias("stored_records"),
        F.max("total_pages").alias("manifest_pages"),
        sum_or_zero("copies").alias("stored_pages"),
        sum_or_zero(F.col("copies") - F.col("readable_copies")).alias(
            "unreadable_pages"
        ),
        F.count_if(F.col("is_listed") & (F.col("copies") == 0)).alias("missing_pages"),
        sum_or_zero(F.when(~F.col("is_listed"), F.col("copies"))).alias(
            "unlisted_pages"
        ),
    )
    counts_match = F.col("stored_records").eqNullSafe(F.col("manifest_records"))
    return run_stats.withColumn(
        "passed", counts_match & (F.col("unreadable_pages") == 0)
    )


def page_files(files: DataFrame) -> DataFrame:
    """Return the files whose names match the page file pattern."""
    return files.filter(json_pages.is_page_file(F.col("file_name")))
