"""Find adjacent cells in a sparse grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks are four cells wide.
_BLOCK_BITS = 2


def adjacent_cell_pairs(
    cells: DataFrame, scope_col: str, axes: Sequence[str]
) -> DataFrame:
    """Return each unordered pair of cells in the same scope that differ by at most 1 on every axis.

    `cells` has one row per scope and cell. The result has `scope` and the two rows as the structs
    `near` and `far`. A cell is replicated only to its own block and those it borders, which gives
    about three copies in three dimensions, compared with thirteen for one copy per direction.
    """
    block_cols = [f"_block_{axis}" for axis in axes]
    bucketed = cells.select(
        scope_col,
        F.struct("*").alias("near"),
        *[
            F.shiftright(axis, _BLOCK_BITS).alias(block_col)
            for axis, block_col in zip(axes, block_cols)
        ],
    )
    replicated = cells.select(scope_col, F.struct("*").alias("far"))
    near_coords, far_coords = (
        [F.col(side)[axis] for axis in axes] for side in ("near", "far")
    )
    for coord, block_col in zip(far_coords, block_cols):
        candidate_blocks = F.sequence(
            *[F.shiftright(coord + offset, _BLOCK_BITS) for offset in (-1, 1)]
        )
        replicated = replicated.withColumn(block_col, F.explode(candidate_blocks))

    chebyshev_distance = F.greatest(
        *[F.abs(a - b) for a, b in zip(near_coords, far_coords)]
    )
    return (
        bucketed.hint("merge")
        .join(replicated, [scope_col, *block_cols])
        .filter(
            (chebyshev_distance == 1) & (F.array(*near_coords) < F.array(*far_coords))
        )
        .select(F.col(scope_col).alias("scope"), "near", "far")
    )
