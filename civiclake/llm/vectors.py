"""Validation and NumPy helpers for embedding tables."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(
    df: DataFrame, dimensions: int | None = None
) -> tuple[DataFrame, int]:
    """Return the rows with a valid `embedding`, and their count.

    A vector is invalid if it is null, empty or all zeros, has a null or non-finite component, or
    its length is not `dimensions`. The default is the most frequent length, the largest on ties.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = df.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    size = F.size("embedding").alias("size")
    size_counts = (
        (df.filter(size == dimensions) if dimensions else df).groupBy(size).count()
    )
    dimensions, count = size_counts.orderBy(
        F.desc("count"), F.desc("size")
    ).first() or (-1, 0)
    return df.filter(size == dimensions), count


def to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert a non-empty batch of valid embeddings to a float64 matrix."""
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors, scaling them first so that squaring cannot overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of up to `k` top scores per row, in descending score order."""
    k = min(k, scores.shape[1])
    top_indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    order = np.argsort(
        -np.take_along_axis(scores, top_indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(top_indices, order, axis=1)


def row_blocks(num_rows: int, num_columns: int, max_cells: int = 2**21) -> list[slice]:
    """Split rows into slices that bound the size of a score matrix with `num_columns` columns."""
    block_size = max(max_cells // max(num_columns, 1), 1)
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]
