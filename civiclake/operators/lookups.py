"""Joins against lookup tables that are usually, but not always, small enough to broadcast."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import sum_or_zero
from civiclake.session import shuffle_partitions
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import local_table

BROADCAST_BYTES = 32 * 2**20
# Tables with up to this many rows are inlined in the query plan instead of being materialized.
INLINE_ROWS = 10_000

# A key is hot if it exceeds both this row count and this fraction of the average rows per task.
HOT_KEY_ROWS = 5_000
HOT_KEY_TASK_SHARE = 0.5
MAX_HOT_KEYS = 1_000
PROBE_FRACTION = 0.01

_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


class Lookup:
    """A lookup table that is computed once and picks a join strategy from its estimated size.

    A small table is broadcast to avoid a shuffle. On its own, Spark only detects that an aggregate
    of a large table is small after it has already shuffled the other side. A large table falls
    back to a shuffle join, with the input's hot keys salted.

    Set `is_stored` if the table is already materialized and only needs a size estimate.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], is_stored: bool = False
    ):
        self.keys = list(keys)
        self.table, size_bytes = (
            (lookup_df, None) if is_stored else _collect_or_materialize(lookup_df)
        )
        if size_bytes is None:
            size_bytes = self.table.agg(
                sum_or_zero(_estimate_row_bytes(self.table))
            ).first()[0]
        self.is_small = size_bytes <= BROADCAST_BYTES

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the lookup table with an `inner`, `left`, `semi` or `anti` join."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        hot_keys_df = find_hot_keys(rows, self.keys)
        if hot_keys_df is None:
            return rows.join(self.table, self.keys, how)

        salt_counts_df = F.broadcast(
            hot_keys_df.withColumn(
                "_ways", F.lit(shuffle_partitions(rows.sparkSession))
            )
        )
        num_salts = F.coalesce("_ways", F.lit(1))
        # Unlike a random salt, the partition ID is stable across task retries.
        salted_df = rows.withColumn("_salt", F.spark_partition_id()).join(
            salt_counts_df, self.keys, "left"
        )
        salted_df = salted_df.withColumn("_salt", F.col("_salt") % num_salts).drop(
            "_ways"
        )
        replicated_df = self.table.join(salt_counts_df, self.keys, "left")
        replicated_df = replicated_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("_ways")
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return up to `MAX_HOT_KEYS` keys with too many rows for one task, or None if there are none.

    Counts are estimated from a sample. The estimate only affects how work is distributed, never
    the results. A hot key excluded by the limit accounts for at most 0.1% of the rows.
    """
    sample_df = rows.select(*keys).sample(PROBE_FRACTION, seed=0)
    return find_weighted_hot_keys(sample_df, keys, F.lit(1 / PROBE_FRACTION))


def find_weighted_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: Column | str
) -> DataFrame | None:
    """Like `find_hot_keys`, but each row represents `weight` rows, e.g. pre-aggregated counts."""
    spark = rows.sparkSession
    counts_df = rows.groupingSets([keys, []], *keys).agg(
        F.sum(weight).alias("_weight"), (F.grouping_id() > 0).alias("_is_total")
    )
    top_rows = counts_df.orderBy(F.desc("_is_total"), F.desc("_weight")).take(
        MAX_HOT_KEYS + 1
    )
    rows_per_task = (
        top_rows[0]["_weight"] / shuffle_partitions(spark) if top_rows else 0
    )
    threshold = max(HOT_KEY_ROWS, HOT_KEY_TASK_SHARE * rows_per_task)
    hot_keys = [row[: len(keys)] for row in top_rows[1:] if row["_weight"] > threshold]
    return local_table(spark, hot_keys, rows.select(*keys).schema) if hot_keys else None


def _collect_or_materialize(df: DataFrame) -> tuple[DataFrame, int | None]:
    """Return (inlined table, size in bytes) if small and narrow, else (materialized table, None).

    Oversized rows are nulled out, so no more than `BROADCAST_BYTES` are ever collected. The input
    is cached on the executors during the check, so a large table is not recomputed.
    """
    is_narrow = _estimate_row_bytes(df) <= BROADCAST_BYTES // (INLINE_ROWS + 1)
    cached_df = df.withColumn("_is_narrow", is_narrow).persist(StorageLevel.DISK_ONLY)
    try:
        masked_exprs = [
            f"if(_is_narrow, `{name}`, NULL) AS `{name}`" for name in cached_df.columns
        ]
        head = cached_df.selectExpr(*masked_exprs).limit(INLINE_ROWS + 1).toArrow()
        if len(head) > INLINE_ROWS or head["_is_narrow"].null_count:
            return materialize(cached_df.drop("_is_narrow")), None
        arrow_table = head.drop_columns("_is_narrow")
        return (
            df.sparkSession.createDataFrame(arrow_table, df.schema),
            arrow_table.nbytes,
        )
    finally:
        cached_df.unpersist()


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as 8 bytes per field plus any text. Compressed file sizes understate it."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    text = F.concat_ws(
        "", *[F.col(name).cast("string") for name in variable_width_cols]
    )
    return F.octet_length(text) + 8 * (len(df.columns) + 1)
