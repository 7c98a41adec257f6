"""Split pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.lookups import Lookup

TILE_COLUMNS = ("low_block", "high_block")


def into_tiles(
    members: DataFrame, group_cols: Sequence[str], block_weight: int
) -> DataFrame:
    """Hash each group into blocks and replicate members to the tiles (block pairs) that need them.

    Members have a `node`, a `weight` and a nullable `clique`. Members of the same clique are
    already known to match, so a group's largest clique gets dedicated blocks that are never paired
    with each other. This avoids quadratic cost for a large group of duplicates. Any other two
    members share the tile of their two blocks. The result adds `block` and the `TILE_COLUMNS`.
    """
    clique_stats = members.groupBy(*group_cols, "clique").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("members")
    )
    group_stats = clique_stats.groupBy(*group_cols).agg(
        F.sum("weight").alias("weight"),
        F.sum("members").alias("members"),
        F.max(F.when(F.col("clique").isNotNull(), F.struct("weight", "clique"))).alias(
            "largest"
        ),
    )
    largest_weight = F.coalesce("largest.weight", F.lit(0))
    remaining_weight = F.col("weight") - largest_weight
    is_split = F.col("weight") > block_weight
    block_plans = group_stats.filter(
        (remaining_weight > 0) & (F.col("members") > 1)
    ).select(
        *group_cols,
        F.when(is_split, F.col("largest.clique")).alias("_largest"),
        F.ceil(remaining_weight / block_weight).alias("_outer"),
        F.when(is_split, F.ceil(largest_weight / block_weight))
        .otherwise(0)
        .alias("_inner"),
    )

    in_largest = F.col("clique") == F.col("_largest")
    node_hash = F.xxhash64("node")
    clique_block = F.col("_outer") + F.pmod(node_hash, F.greatest("_inner", F.lit(1)))
    num_partners = F.col("_outer") + F.when(in_largest, 0).otherwise(F.col("_inner"))
    replicated = (
        Lookup(block_plans, group_cols)
        .join(members)
        .withColumn(
            "block",
            F.when(in_largest, clique_block).otherwise(F.pmod(node_hash, "_outer")),
        )
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
    )
    return replicated.select(
        *members.columns,
        "block",
        F.least("block", "_partner").alias(TILE_COLUMNS[0]),
        F.greatest("block", "_partner").alias(TILE_COLUMNS[1]),
    )
