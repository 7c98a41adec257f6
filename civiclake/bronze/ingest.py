"""Ingest a feed into a Bronze directory, optionally resuming an interrupted run."""

import logging
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from civiclake.bronze.table import BronzeTable
from civiclake.operators.lookups import Lookup
from civiclake.sources import files
from civiclake.sources.feeds import Feed, PageRequest
from civiclake.sources.manifests import Manifest, write_manifest

PAGE_SIZE = 50_000

_RUN_MARKER_FILE = "_ingest.json"

log = logging.getLogger(__name__)


def ingest_feed(
    spark: SparkSession,
    feed: Feed,
    bronze_dir: str,
    cutoff: datetime,
    page_size: int = PAGE_SIZE,
    resume: bool = False,
    dataset: str | None = None,
    dataset_id: str | None = None,
) -> Manifest:
    """Store every record created at or after `cutoff`, unchanged, and then write the manifest.

    Overwrites all pages from earlier runs. With `resume`, an unfinished run with the same source,
    cutoff and page size is continued instead, without refetching or rewriting its completed pages.
    The manifest is written last, so its presence marks the ingest as complete.
    `dataset` and `dataset_id` are the feed's title and ID, which are recorded in the manifest.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    bronze = BronzeTable(spark, bronze_dir)
    settings = {
        "source": feed.source,
        "cutoff_date": cutoff.isoformat(),
        "page_size": page_size,
    }
    start_time = _get_unfinished_run_start(bronze, settings) if resume else None
    has_started = start_time is not None
    start_time = start_time or datetime.now(UTC)

    completed_pages = _get_completed_pages(bronze, page_size) if has_started else None
    record_count = completed_pages.table.count() * page_size if completed_pages else 0
    for batch in feed.pages(spark, PageRequest(cutoff, page_size, completed_pages)):
        record_count += bronze.write_pages(batch, keep_other_pages=has_started)
        if not has_started:
            run_marker = {
                "settings": settings,
                "start_time_utc": start_time.isoformat(),
            }
            files.write_json(spark, f"{bronze_dir}/{_RUN_MARKER_FILE}", run_marker)
            has_started = True
        log.info("%d records have landed in %s", record_count, bronze_dir)

    end_time = datetime.now(UTC)
    page_names = bronze.page_names()
    run_metadata = {
        "dataset": dataset,
        "dataset_id": dataset_id,
        **settings,
        "start_time_utc": start_time.isoformat(),
        "end_time_utc": end_time.isoformat(),
        "duration_seconds": round((end_time - start_time).total_seconds(), 1),
        "total_pages": len(page_names),
        "total_records": record_count,
        "page_files": page_names,
    }
    return write_manifest(spark, bronze_dir, "bronze", run_metadata)


def _get_unfinished_run_start(
    bronze: BronzeTable, settings: Manifest
) -> datetime | None:
    run_marker = files.read_json(bronze.spark, f"{bronze.folder}/{_RUN_MARKER_FILE}")
    if run_marker is None or run_marker["settings"] != settings or bronze.is_complete():
        return None
    return datetime.fromisoformat(run_marker["start_time_utc"])


def _get_completed_pages(bronze: BronzeTable, page_size: int) -> Lookup:
    """Return full, uncorrupted pages. A partial page may be truncated or have grown upstream."""
    is_full = (F.col("records") == page_size) & (F.col("damaged_lines") == 0)
    return Lookup(bronze.page_sizes().filter(is_full).select("page"), ["page"])
