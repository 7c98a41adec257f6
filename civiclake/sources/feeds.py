"""Paginated feed sources that return raw records ordered by creation time, then by key."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.measures import sum_or_zero
from civiclake.functions.parsing import parse_time
from civiclake.functions.times import time_slot, timestamp_ntz_literal
from civiclake.operators.lookups import Lookup
from civiclake.operators.sequences import count_buckets, with_row_index
from civiclake.session import SHUFFLE_PARTITIONS_KEY, overridden, shuffle_partitions

# A task's records take about ten times their compressed input size in memory.
TASK_SCAN_BYTES = 16 * 2**20
PARTITION_RECORDS = 50_000
# Per-minute counts are only worth keeping for time slots with more records than this.
HOT_SLOT_RECORDS = 1_000

_NUMBERING_SLOT = timedelta(minutes=30)
_MINUTE = timedelta(minutes=1)
_SLOT_MINUTES = _NUMBERING_SLOT // _MINUTE


@dataclass(frozen=True)
class PageRequest:
    """The pages to ingest: everything from the cutoff onward, excluding finished pages."""

    cutoff: datetime
    page_size: int
    finished_pages: Lookup | None = None

    def wanted(self, rows: DataFrame) -> DataFrame:
        """Filter out rows whose `page` has already been ingested."""
        return (
            rows
            if self.finished_pages is None
            else self.finished_pages.join(rows, "anti")
        )

    def wanted_spans(
        self, ranges_df: DataFrame, first_index: Column, last_index: Column
    ) -> DataFrame:
        """Return the inclusive record index ranges that overlap a pending page."""
        if self.finished_pages is None:
            return ranges_df
        return (
            self.on_wanted_pages(ranges_df, first_index, last_index)
            .drop("page")
            .distinct()
        )

    def on_wanted_pages(
        self, rows: DataFrame, first_index: Column, last_index: Column
    ) -> DataFrame:
        """Explode each row into one row per pending `page` that its index range overlaps."""
        page = F.explode(
            F.sequence(self.page_of(first_index), self.page_of(last_index))
        )
        return self.wanted(rows.withColumn("page", page))

    def page_of(self, index: Column) -> Column:
        """Return the 1-based page number for a 0-based record index."""
        return (F.call_function("div", index, F.lit(self.page_size)) + 1).cast("int")


class Feed(Protocol):
    """Interface for a paginated ingestion source."""

    source: str

    def pages(self, spark: SparkSession, request: PageRequest) -> Iterator[DataFrame]:
        """Yield at least one batch of whole pages, ending with the first short or empty page.

        Each row has a 1-based `page`, a 1-based `position` within that page, and the `record` as
        either a struct or a single-line JSON string.
        """


@dataclass(frozen=True)
class TableFeed:
    """A feed backed by a table, such as a bulk export, that Spark paginates in a single batch."""

    records: DataFrame
    source: str

    def records_since(self, cutoff: datetime) -> DataFrame:
        """Return records with a parseable creation timestamp at or after the cutoff."""
        return self.records.filter(
            parse_time(F.col("created_date")) >= timestamp_ntz_literal(cutoff)
        )

    def pages(self, spark: SparkSession, request: PageRequest) -> Iterator[DataFrame]:
        """Yield all pending pages as one batch, already partitioned by page.

        A record's page is derived from per-slot counts, so it is shuffled only once, directly to
        the task that sorts and writes that page. Only slots larger than a page are indexed first.

        The number of tasks scales with the input to keep task size bounded. The config overrides
        that ensure this remain in effect until the iterator is exhausted or closed.
        """
        fields = [F.col("record")[name] for name in self.records.columns]
        created_at = parse_time(F.col("record.created_date"))
        key = F.col("record.unique_key")
        # Break ties by content hash so that a resumed ingest gets the same page boundaries.
        sort_keys = {
            "created_at": created_at,
            "lacks_key": key.isNull(),
            "key": key,
            "content": F.xxhash64(*fields, *[field.isNull() for field in fields]),
        }
        records = (
            self.records_since(request.cutoff)
            .select(F.struct("*").alias("record"))
            .withColumns(sort_keys)
            .withColumn("slot", time_slot(F.col("created_at"), _NUMBERING_SLOT))
            .withColumn(
                "minute", time_slot(F.col("created_at"), _MINUTE) % _SLOT_MINUTES
            )
        )
        slot_counts = _pending_slot_counts(records, request)
        is_oversized = F.col("_rows") > request.page_size
        record_count, has_oversized = slot_counts.table.agg(
            sum_or_zero("_rows"), F.bool_or(is_oversized)
        ).first()

        def filter_oversized_slots(
            ranges_df: DataFrame, first_index: Column, last_index: Column
        ) -> DataFrame:
            return request.wanted_spans(
                ranges_df.filter(is_oversized), first_index, last_index
            )

        bounded_df = (
            slot_counts.join(records)
            .filter(~is_oversized)
            .select("record", *sort_keys, *_index_bounds())
        )
        if has_oversized:
            indexed_df = with_row_index(
                records, "slot", list(sort_keys), filter_oversized_slots
            )
            bounded_df = bounded_df.union(
                indexed_df.select("record", *sort_keys, "row_index", "row_index")
            )
        num_partitions = max(
            shuffle_partitions(spark), record_count // PARTITION_RECORDS
        )
        with (
            overridden(spark, SHUFFLE_PARTITIONS_KEY, num_partitions),
            overridden(spark, "spark.sql.files.maxPartitionBytes", TASK_SCAN_BYTES),
        ):
            yield _assign_pages(bounded_df, list(sort_keys), request)


def _pending_slot_counts(records: DataFrame, request: PageRequest) -> Lookup:
    """Return record counts for the time slots that overlap a pending page.

    Hot slots that span a page boundary also get `_ahead`: the slot's cumulative record count at
    the start of each minute and at the end of the slot.
    """
    cumulative_counts = [
        F.count_if(F.col("minute") < minute) for minute in range(_SLOT_MINUTES + 1)
    ]
    slots_df = count_buckets(
        records, "slot", F.array(*cumulative_counts).alias("_ahead")
    )
    first_index = F.col("_start")
    last_index = F.col("_start") + F.col("_rows") - 1
    is_hot = F.col("_rows") > HOT_SLOT_RECORDS
    spans_pages = request.page_of(first_index) < request.page_of(last_index)
    slots_df = slots_df.withColumn(
        "_ahead", F.when(is_hot & spans_pages, F.col("_ahead"))
    )
    return Lookup(request.wanted_spans(slots_df, first_index, last_index), ["slot"])


def _index_bounds() -> list[Column]:
    """Return a record's `first` and `last` possible row index, based on its slot's counts."""
    start = F.col("_start")
    cumulative_counts = F.col("_ahead")
    minute = F.col("minute").cast("int")
    return [
        (start + F.coalesce(cumulative_counts[minute], F.lit(0))).alias("first"),
        (start + F.coalesce(cumulative_counts[minute + 1], F.col("_rows")) - 1).alias(
            "last"
        ),
    ]


def _assign_pages(
    bounded_df: DataFrame, sort_keys: Sequence[str], request: PageRequest
) -> DataFrame:
    """Shuffle each record to its one or two candidate pages, then keep it only on the correct one.

    Each page receives a contiguous range of the sort order, so a local sort gives exact indexes.
    """
    candidates_df = request.on_wanted_pages(bounded_df, F.col("first"), F.col("last"))
    # Records sent to two pages must sort identically in both, even if their hashes collide.
    page_window = Window.partitionBy("page").orderBy("first", *sort_keys, "record")
    start = F.first("first").over(page_window.rowsBetween(Window.unboundedPreceding, 0))
    indexed_df = candidates_df.withColumn(
        "row_index", start + F.row_number().over(page_window) - 1
    )
    index = F.col("row_index")
    return indexed_df.filter(request.page_of(index) == F.col("page")).select(
        "page", (index % request.page_size + 1).cast("int").alias("position"), "record"
    )
