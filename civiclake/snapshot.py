"""Load named query inputs from a data directory: one snapshot of the feed, and later refetches.

Named queries report as of the snapshot time so that their results are reproducible. The underlying
jobs take that timestamp, like every other date, as an argument.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.dashboard.filters import FilterSets
from civiclake.gold.build import store_gold
from civiclake.gold.registry import SOURCE_COLUMNS
from civiclake.gold.store import GoldStore
from civiclake.silver.build import build_silver
from civiclake.silver.cleaning import clean_requests_with_address, clean_requests
from civiclake.silver.table import SilverTable
from civiclake.sources.feeds import TableFeed
from civiclake.sources.scratch import materialize, scratch_path
from civiclake.sources.tables import (
    DASHBOARD_FILTERS,
    REQUEST_REFETCHES,
    SERVICE_REQUESTS,
)

AS_OF = datetime(2026, 7, 13, 8, 0)
INGEST_CUTOFF = datetime(2026, 4, 1)


def silver_rows(spark: SparkSession, data_dir: str, costly: bool = False) -> DataFrame:
    """Clean the snapshot's requests on the fly. Set `costly` if expensive per-row work follows."""
    return clean_requests(SERVICE_REQUESTS.read(spark, data_dir, costly), AS_OF)


def addressed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's cleaned requests that have a street address."""
    return clean_requests_with_address(SERVICE_REQUESTS.read(spark, data_dir), AS_OF)


def refetched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw versions fetched after the snapshot, for jobs that use all their fields."""
    return REQUEST_REFETCHES.read(spark, data_dir, costly=True)


def filter_sets(spark: SparkSession, data_dir: str) -> FilterSets:
    """Load the filter sets selected by dashboard users."""
    return FilterSets(DASHBOARD_FILTERS.read(spark, data_dir))


def request_feed(spark: SparkSession, data_dir: str) -> TableFeed:
    """Return a feed backed by the snapshot's raw records."""
    raw = SERVICE_REQUESTS.read_as_stored(spark, data_dir)
    return TableFeed(raw, source=SERVICE_REQUESTS.path(data_dir))


def build_scratch_silver(
    spark: SparkSession, data_dir: str, allow_empty: bool = True
) -> SilverTable:
    """Build the snapshot's Silver table in a new scratch directory."""
    silver = SilverTable(spark, scratch_path(spark, "silver"))
    raw = SERVICE_REQUESTS.read_as_stored(spark, data_dir, costly=True)
    build_silver(raw, silver.folder, AS_OF, allow_empty=allow_empty)
    return silver


def build_scratch_gold(spark: SparkSession, data_dir: str) -> GoldStore:
    """Build the snapshot's Gold tables in a new scratch directory, cleaning requests only once."""
    gold = GoldStore(spark, scratch_path(spark, "gold"))
    silver_df = materialize(
        silver_rows(spark, data_dir, costly=True).select(*SOURCE_COLUMNS)
    )
    store_gold(silver_df, gold.folder, AS_OF)
    return gold
