"""Column profiling and partition skew analysis for the Silver table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import sum_or_zero
from civiclake.operators.reshaping import union_all
from civiclake.schemas import DAY
from civiclake.session import SHUFFLE_PARTITIONS_KEY, overridden, shuffle_partitions
from civiclake.sources.tables import local_table

PARTITION_CANDIDATES = (DAY, "borough", "complaint_type")

# A task keeps all its distinct values in memory, which takes many times its compressed input size.
TASK_SCAN_BYTES = 16 * 2**20
TASK_SHUFFLE_BYTES = 8 * 2**20
PARTITION_VALUES = 1_000_000

_NUMBER_TYPES = ("int", "bigint", "double")
_TIME_TYPES = ("date", "timestamp_ntz")


def column_profile(silver_df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and, where applicable, min and max.

    Columns of the same type are unpivoted and counted by value, so only narrow rows are shuffled.
    A distinct count per column would replicate every full-width row once per column.

    Task count scales with the input so that task size stays bounded. The config overrides for this
    only apply during the call, so the profile (one row per column) is computed eagerly.
    """
    spark = silver_df.sparkSession
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in silver_df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    value_count_dfs = [
        _typed_value_counts(silver_df, columns, dtype)
        for dtype, columns in columns_by_type.items()
    ]
    column_names_df = local_table(spark, zip(silver_df.columns), "column_name string")
    profile_df = (
        union_all([*value_count_dfs, column_names_df])
        .groupBy("column_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(F.when(F.col("is_null"), F.col("rows"))).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )
    max_unpivoted_rows = silver_df.count() * max(map(len, columns_by_type.values()))
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(max_unpivoted_rows / PARTITION_VALUES)
    )
    with (
        overridden(spark, SHUFFLE_PARTITIONS_KEY, num_partitions),
        overridden(spark, "spark.sql.files.maxPartitionBytes", TASK_SCAN_BYTES),
        overridden(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_SHUFFLE_BYTES
        ),
    ):
        return spark.createDataFrame(profile_df.toArrow(), profile_df.schema)


def partition_balance(
    silver_df: DataFrame, candidate_cols: tuple[str, ...] = PARTITION_CANDIDATES
) -> DataFrame:
    """Return the partition count and size distribution for each candidate partition column."""
    string_cols = [F.col(name).cast("string").alias(name) for name in candidate_cols]
    unpivoted_df = silver_df.unpivot([], string_cols, "partition_column", "value")
    sizes_df = unpivoted_df.groupBy("partition_column", "value").agg(
        F.count("*").alias("rows")
    )
    # median() buffers one entry per distinct size, and n rows yield fewer than sqrt(2n) of those.
    return sizes_df.groupBy("partition_column").agg(
        F.count("*").alias("partition_count"),
        F.min("rows").alias("min_rows"),
        F.median("rows").alias("median_rows"),
        F.max("rows").alias("max_rows"),
        (F.max("rows") / F.sum("rows")).alias("largest_share"),
    )


def _typed_value_counts(
    silver_df: DataFrame, columns: list[str], dtype: str
) -> DataFrame:
    value = F.col("value")
    unpivoted_df = silver_df.unpivot([], columns, "column_name", "value")
    counts_df = unpivoted_df.groupBy("column_name", value).agg(
        F.count("*").alias("rows")
    )
    return counts_df.select(
        "column_name",
        "rows",
        value.isNull().alias("is_null"),
        (value if dtype in _NUMBER_TYPES else F.lit(None))
        .cast("double")
        .alias("number"),
        (value if dtype in _TIME_TYPES else F.lit(None))
        .cast("timestamp_ntz")
        .alias("time"),
    )
