"""Operators for exploding rows, filling date gaps and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_variants(variants: Iterable[Mapping[str, Column | object]]) -> Column:
    """Build a generator expression that emits one row per mapping of column names to values."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def explode_literals(
    column_names: Sequence[str], values: Iterable[Sequence[object]]
) -> Column:
    """Build a generator expression that emits one row per tuple of literals."""
    return explode_variants(dict(zip(column_names, row, strict=True)) for row in values)


def fill_missing_days(
    counts_df: DataFrame, group_col: str, date_col: str, start: date, end: date
) -> DataFrame:
    """Expand daily counts to one row per group and day from `start` to `end`, inclusive.

    Missing days are zero-filled, even for groups whose counts all fall outside the range.
    """
    measures = [name for name in counts_df.columns if name not in (group_col, date_col)]
    entry = F.when(
        F.col(date_col).between(start, end), F.struct(date_col, F.struct(*measures))
    )
    grouped_df = counts_df.groupBy(group_col).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_days")
    )
    date_spine_df = grouped_df.withColumn(
        date_col, F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    day_counts = F.col("_days")[F.col(date_col)]
    return date_spine_df.select(
        group_col,
        date_col,
        *[F.coalesce(day_counts[m], F.lit(0)).alias(m) for m in measures]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
