"""Deterministic uniform sampling with a fixed sample size per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.ranking import top_n


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` rows per group without replacement, and add `group_size`.

    Each row gets an exponential arrival time from its content hash and the earliest are selected,
    so the sample is independent of input order and partitioning. Duplicate rows would all get the
    same time, so they are counted and their earliest times are generated in order instead: the
    gap to the first of n exponential arrivals is itself exponential, with rate n.
    """
    columns = df.columns
    distinct_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    candidates_df = distinct_df.withColumn(
        "_hash", F.xxhash64(F.lit(seed), *columns)
    ).withColumn(
        "_copy",
        F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(sample_size)) - 1)),
    )

    def add_interarrival_time(acc: Column, copy_index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("_hash", copy_index), 12) + 0.5
        ) / 2.0**52
        return acc - F.log(uniform) / (F.col("_copies") - copy_index)

    arrival_time = F.aggregate(
        F.sequence(F.lit(0), "_copy"), F.lit(0.0), add_interarrival_time
    )
    sample_df = top_n(
        candidates_df.withColumn("_wait", arrival_time),
        ["_wait", "_hash"],
        sample_size,
        per=[group_col],
    )
    group_sizes_df = distinct_df.groupBy(group_col).agg(
        F.sum("_copies").alias("group_size")
    )
    return sample_df.join(group_sizes_df, group_col).select(*columns, "group_size")
