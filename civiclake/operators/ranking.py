"""Ranking operators: mode, latest row per key, dense rank and top N."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def commonest(
    value_col: str, count_col: Column | str = "volume", over: WindowSpec | None = None
) -> Column:
    """Aggregate value counts to the most frequent non-null value, choosing the smallest on ties."""
    sort_key = F.struct(F.negative(count_col), F.col(value_col).alias("member"))
    top_entry = F.min(F.when(F.col(value_col).isNotNull(), sort_key))
    return (top_entry if over is None else top_entry.over(over))["member"]


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key in `order_by` order (nulls first), plus any extra aggregates.

    Uses an aggregate rather than a window, so each task shuffles only one row per key. The
    remaining columns break ties, which makes the result independent of the input order.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    latest_df = df.groupBy(key).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    agg_cols = latest_df.columns[2:]
    return latest_df.select(key, "_row.*", *agg_cols).select(*df.columns, *agg_cols)


def with_dense_rank(
    counts_df: DataFrame, group_col: str, measure: str = "volume"
) -> DataFrame:
    """Add `rank`, the dense rank within each group by descending `measure`."""
    window = Window.partitionBy(group_col).orderBy(F.desc(measure))
    return counts_df.withColumn("rank", F.dense_rank().over(window))


def top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first `limit` rows, overall or per group, with a 1-based `position`.

    With a limit, each task shuffles only its local top rows. Without one, each group is numbered
    in a single task, which suits summary tables; use `with_row_index` for tables of any size.
    """
    if limit is not None and not per:
        df = df.orderBy(*order_by).limit(limit)
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in per]
    ranked_df = df.select(*per, position.alias("position"), *other_cols)
    return (
        ranked_df
        if limit is None or not per
        else ranked_df.filter(F.col("position") <= limit)
    )
