"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civiclake.functions.measures import sum_or_zero
from civiclake.operators.components import connected_components
from civiclake.operators.lookups import Lookup
from civiclake.session import shuffle_partitions
from civiclake.sources.scratch import materialize


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the row with the greatest `order_by` values for each non-null key. Nulls sort lowest.

    Keys are counted first so that only rows with duplicate keys are aggregated.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = Lookup(
        df.groupBy(key).count().filter("count > 1").select(key), [key]
    )
    if duplicate_keys.table.isEmpty():
        return df
    packed = df.select(
        key, F.struct("*").alias("row"), F.struct(*order_by).alias("content")
    )
    duplicate_groups = duplicate_keys.join(packed, "semi").groupBy(key)
    deduplicated = duplicate_groups.agg(F.max_by("row", "content").alias("row"))
    return (
        duplicate_keys.join(packed, "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def estimate_text_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count for a target size in bytes, with at least one per core."""
    total_bytes = docs.agg(
        sum_or_zero(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    ).first()[0]
    return max(
        math.ceil(total_bytes / partition_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def smallest_reachable(edges: DataFrame) -> Lookup:
    """Map each `node` in the (`source`, `target`) edges to the minimum node of its component."""
    components = materialize(connected_components(edges.withColumn("scope", F.lit(0))))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    labelled_nodes = (
        Lookup(component_ids, ["component"]).join(components).drop("component")
    )
    return Lookup(labelled_nodes, ["node"], is_stored=True)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `before`, the sum of `value_col` over all preceding rows. `order_by` must have no ties.

    Each task sums one range partition. The partitions are materialized before their totals are
    computed, because range boundaries can change between evaluations.
    """
    partitioned = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order_by)
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    totals = partitioned.groupBy("_range").agg(F.sum(value_col).alias(value_col))

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value_col)

    offsets = totals.select(
        "_range", sum_preceding(Window.orderBy("_range")).alias("_start")
    )
    prefix_sum = F.col("_start") + sum_preceding(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, prefix_sum.alias("before")
    )
