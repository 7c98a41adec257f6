"""Row numbering and lag/lead without sorting an entire table or key in a single task.

The rows of a hot key are range-partitioned. Each partition is sorted by its own task, and a summary
row per partition propagates counts and boundary values to the others. The partitions are
materialized before use, because range boundaries can change between evaluations.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civiclake.operators.lookups import Lookup, find_weighted_hot_keys, find_hot_keys
from civiclake.session import shuffle_partitions
from civiclake.sources.scratch import materialize

_ColumnLike = Column | int | list[str]


def with_row_index(
    rows: DataFrame,
    bucket_col: str,
    order_by: Sequence[str],
    bucket_filter: Callable[[DataFrame, Column, Column], DataFrame] | None = None,
) -> DataFrame:
    """Add a global, contiguous, 0-based `row_index`, ordered by `bucket_col` and `order_by`.

    `bucket_col` is a coarse, non-null, low-cardinality form of the sort key, such as the time slot
    of a timestamp. Bucket counts give each bucket's starting offset and identify hot buckets. The
    input is therefore scanned twice, or three times if any bucket is hot.

    `bucket_filter` filters the bucket table, given each bucket's first and last index. Rows in
    excluded buckets still count towards the index, but are dropped before the shuffle.
    """
    buckets_df = count_buckets(rows, bucket_col)
    if bucket_filter:
        buckets_df = bucket_filter(
            buckets_df, F.col("_start"), F.col("_start") + F.col("_rows") - 1
        )
    offset_lookup = Lookup(buckets_df, [bucket_col])
    filtered_df = offset_lookup.join(rows, "semi") if bucket_filter else rows
    numbered_df = SkewAwareWindow(
        offset_lookup.table, [bucket_col], order_by, counted_in="_rows"
    ).annotate(filtered_df)
    index = F.col("_start") + F.col("position") - 1
    return offset_lookup.join(numbered_df).select(
        *rows.columns, index.alias("row_index")
    )


def count_buckets(rows: DataFrame, bucket_col: str, *measures: Column) -> DataFrame:
    """Return each bucket's row count (`_rows`), starting offset (`_start`) and any `measures`."""
    counts_df = rows.groupBy(bucket_col).agg(F.count("*").alias("_rows"), *measures)
    start_offset = F.sum("_rows").over(Window.orderBy(bucket_col)) - F.col("_rows")
    return counts_df.withColumn("_start", start_offset)


class SkewAwareWindow:
    """Window functions partitioned by key, for tables whose keys may be heavily skewed.

    Hot keys detected in `rows` are range-partitioned; all other keys use a regular window. An
    instance can be reused for any DataFrame derived from `rows`. The order of ties is undefined.

    If per-key counts already exist, pass them as `rows` and name the count column in `counted_in`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        counted_in: str | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot = (
            find_weighted_hot_keys(rows, keys, counted_in)
            if counted_in
            else find_hot_keys(rows, keys)
        )

    def annotate(
        self, rows: DataFrame, value: _ColumnLike = 0, copies_matter: bool = True
    ) -> DataFrame:
        """Add the row number and row count per key, and the lag, lead and running max of `value`.

        The new columns are `position` (1-based), `length`, `previous`, `following` and
        `running_max`. Spark prunes any that the caller does not use.

        A list of column names as `value` is treated as a struct, without shuffling those columns
        twice. If `copies_matter` is false, hot keys are deduplicated, which collapses heavily
        repeated rows map-side. Other keys keep their duplicates to avoid an extra shuffle.
        """
        if self._hot is None:
            return self._within(rows, self._keys, value)
        hot_keys_df = F.broadcast(self._hot)
        regular_df = self._within(
            rows.join(hot_keys_df, self._keys, "anti"), self._keys, value
        )
        skewed_df = rows.join(hot_keys_df, self._keys, "semi")
        materialized_df = materialize(
            skewed_df if copies_matter else skewed_df.distinct()
        )
        return regular_df.unionByName(
            self._across_pieces(materialized_df, value).select(regular_df.columns)
        )

    def _within(
        self, rows: DataFrame, partition_by: Sequence[str], value: _ColumnLike
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self._order)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "length": F.count("*").over(full_window),
                "previous": _shifted_value(F.lag, value, window),
                "following": _shifted_value(F.lead, value, window),
                "running_max": F.max(_as_column(value)).over(running_window),
            }
        )

    def _across_pieces(self, rows: DataFrame, value: _ColumnLike) -> DataFrame:
        partition_by = [*self._keys, "_piece"]
        # The source partition ID is the last range key, so long runs of ties can be split too.
        repartitioned_df = rows.withColumn(
            "_piece", F.spark_partition_id()
        ).repartitionByRange(
            shuffle_partitions(rows.sparkSession), *self._keys, *self._order, "_piece"
        )
        materialized_df = materialize(
            repartitioned_df.withColumn("_piece", F.spark_partition_id())
        )
        partition_stats_df = materialized_df.groupBy(*partition_by).agg(
            F.count("*").alias("_rows"),
            F.min_by(_as_column(value), F.struct(*self._order)).alias("_first"),
            F.max_by(_as_column(value), F.struct(*self._order)).alias("_last"),
            F.max(_as_column(value)).alias("_max"),
        )
        window = Window.partitionBy(*self._keys).orderBy("_piece")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        boundaries_df = partition_stats_df.select(
            *partition_by,
            "_rows",
            F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)).alias(
                "_rows_before"
            ),
            F.sum("_rows").over(Window.partitionBy(*self._keys)).alias("_length"),
            F.lag("_last").over(window).alias("_previous"),
            F.lead("_first").over(window).alias("_following"),
            F.max("_max").over(preceding_window).alias("_max_before"),
        )
        is_first = F.col("position") == 1
        is_last = F.col("position") == F.col("_rows")
        merged_cols = {
            "position": F.col("_rows_before") + F.col("position"),
            "length": F.col("_length"),
            "previous": F.when(is_first, F.col("_previous")).otherwise(
                F.col("previous")
            ),
            "following": F.when(is_last, F.col("_following")).otherwise(
                F.col("following")
            ),
            "running_max": F.greatest("_max_before", "running_max"),
        }
        return (
            self._within(materialized_df, partition_by, value)
            .join(boundaries_df, partition_by)
            .withColumns(merged_cols)
        )


def _as_column(value: _ColumnLike) -> Column:
    return F.struct(*value) if isinstance(value, list) else F.lit(value)


def _shifted_value(
    shift_fn: Callable[[Column], Column], value: _ColumnLike, window: WindowSpec
) -> Column:
    """Return the `lag` or `lead` of `value`, or null if the offset row does not exist."""
    if not isinstance(value, list):
        return shift_fn(F.lit(value)).over(window)
    # Spark evaluates window function arguments before the shuffle, so build the struct afterwards.
    fields = [shift_fn(F.col(name)).over(window).alias(name) for name in value]
    return F.when(shift_fn(F.lit(True)).over(window), F.struct(*fields))
