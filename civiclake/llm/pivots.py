"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector is represented by an ordered list of its nearest pivots (fixed reference points) and
added to the posting lists of the first few. Two vectors are a candidate pair if they share a
posting list and enough pivots overall. Each pair is verified by cosine similarity in only one of
its shared lists. See Amato, Gennaro and Savino, "MI-File", Multimedia Tools and Applications 71,
2014.

By the triangle inequality, vectors within half the threshold angle of the same pivot form a clique.
Its links are counted without pairwise comparison, so a large group of duplicates has linear cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import sum_or_zero
from civiclake.llm.rows import deduplicate_by_key, smallest_reachable
from civiclake.llm.samples import sample_uniform
from civiclake.llm.tiles import TILE_COLUMNS, into_tiles
from civiclake.llm.vectors import (
    normalize_vectors,
    to_matrix,
    row_blocks,
    top_k_indices,
    filter_valid_vectors,
)
from civiclake.operators.components import connected_components_in_memory
from civiclake.operators.lookups import Lookup
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import local_table

BLOCK_VECTORS = 1_024

_EDGE_SCHEMA = "node bigint, n_links bigint, target bigint"


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. Raising `listed` or lowering `min_shared` improves recall at a higher cost.

    The number of sampled pivots is twice the square root of the row count, capped at `max_pivots`.
    """

    described: int = 16
    listed: int = 8
    min_shared: int = 3
    max_pivots: int = 16_384


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link vectors that have the same `label` and a cosine similarity of at least `threshold`.

    For each `vec_id`, returns `n_links`, `component_id` (the minimum id in its connected component)
    and `kept` (whether the vector has that id).

    Vectors with a null label or rejected by `filter_valid_vectors` have no links. Identical vectors
    are linked. Rows with a null `vec_id` are dropped, and the rest are deduplicated by `vec_id`,
    keeping the greatest vector. Other columns are ignored. Empty input returns an empty result.
    """
    prepared = _prepare_labelled_vectors(embeddings)
    vectors, count = filter_valid_vectors(prepared.filter(F.col("label").isNotNull()))
    links = local_table(prepared.sparkSession, [], _EDGE_SCHEMA)
    if count:
        sample = sample_uniform(
            vectors, "node", min(2 * math.isqrt(count), index.max_pivots), count
        )
        pivots = _merge_close_pivots(
            normalize_vectors(to_matrix(sample.toArrow())), threshold
        )
        links = materialize(_build_edges(vectors, pivots, threshold, index))

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    edges = links.select(F.col("node").alias("source"), "target").filter(
        "source != target"
    )
    nodes = Lookup(degrees, ["node"]).join(prepared.select("node"), "left")
    component = F.coalesce("component_id", "node")
    return (
        smallest_reachable(edges.distinct())
        .join(nodes, "left")
        .select(
            F.col("node").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("node")).alias("kept"),
        )
    )


def measure_link_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = 0.93,
    sample_size: int = 1_000,
) -> float:
    """Estimate link recall by comparing a sample of vectors with all others by brute force."""
    vectors, count = filter_valid_vectors(
        _prepare_labelled_vectors(embeddings).filter("label IS NOT NULL")
    )
    sample = sample_uniform(vectors, "node", sample_size, count)
    queries = sample.toArrow()

    def count_exact_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[block]
            for batch in batches
            for block in row_blocks(len(batch), sample_size)
        ):
            is_link = (
                normalize_vectors(to_matrix(rows))
                @ normalize_vectors(to_matrix(queries)).T
                >= threshold
            )
            is_link &= np.equal.outer(
                np.array(rows["label"]), np.array(queries["label"])
            )
            is_link &= np.not_equal.outer(
                np.array(rows["node"]), np.array(queries["node"])
            )
            yield pa.record_batch({"n_links": [is_link.sum()]})

    n_true_links = (
        vectors.mapInArrow(count_exact_links, "n_links bigint")
        .agg(sum_or_zero("n_links"))
        .first()[0]
    )
    results = results.join(
        F.broadcast(sample.select(F.col("node").alias("vec_id"))), "vec_id"
    )
    return (
        results.agg(sum_or_zero("n_links")).first()[0] / n_true_links
        if n_true_links
        else 1.0
    )


def _prepare_labelled_vectors(embeddings: DataFrame) -> DataFrame:
    node = F.col("vec_id").cast("bigint")
    label = F.col("label").cast("string")
    vectors = embeddings.select(node.alias("node"), "embedding", label.alias("label"))
    return deduplicate_by_key(vectors, "node", "embedding", "label")


def _merge_close_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Average near-duplicate samples so that a large cluster has a single pivot at its centroid."""
    blocks = row_blocks(len(sample), len(sample))
    representatives = np.concatenate(
        [(sample[block] @ sample.T >= threshold).argmax(1) for block in blocks]
    )
    sums = np.zeros_like(sample)
    np.add.at(sums, representatives[representatives], sample)
    return normalize_vectors(sums[sums.any(axis=1)] if sums.any() else sample)


def _build_edges(
    vectors: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return partial link counts per node, each with a `target` in the same connected component."""
    assign_pivots = partial(
        _assign_nearest_pivots,
        pivots,
        index.described,
        math.sqrt((1 + threshold) / 2) + 1e-9,
    )
    schema = f"{vectors.schema.toDDL()}, pivots array<int>, clique bigint"
    indexed = materialize(vectors.mapInArrow(assign_pivots, schema))

    posting_pivot = F.explode(F.slice("pivots", 1, index.listed))
    postings = indexed.select(
        "*", posting_pivot.alias("pivot"), F.lit(1).alias("weight")
    )
    tiles = into_tiles(postings, ["label", "pivot"], BLOCK_VECTORS).groupBy(
        "label", "pivot", *TILE_COLUMNS
    )
    verified_edges = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, threshold, index), _EDGE_SCHEMA
    )

    clique_members = indexed.filter(F.col("clique").isNotNull()).select(
        "node", "label", "clique"
    )
    cliques = clique_members.groupBy("label", "clique").agg(
        (F.count("*") - 1).alias("n_links"), F.min("node").alias("target")
    )
    clique_edges = Lookup(cliques.filter("n_links > 0"), ["label", "clique"]).join(
        clique_members
    )
    return verified_edges.union(clique_edges.select(verified_edges.columns))


def _assign_nearest_pivots(
    pivots: np.ndarray,
    count: int,
    core_cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[block]
        for batch in batches
        for block in row_blocks(len(batch), len(pivots))
    ):
        similarities = normalize_vectors(to_matrix(rows)) @ pivots.T
        nearest_pivots = top_k_indices(similarities, count)
        clique_ids = pa.array(
            nearest_pivots[:, 0], mask=similarities.max(axis=1) < core_cosine
        )
        permutations = pa.array(list(nearest_pivots.astype(np.int32)))
        yield rows.append_column("pivots", permutations).append_column(
            "clique", clique_ids
        )


def _verify_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    """Verify candidate pairs between two blocks of a posting list, or within a single block.

    Returns each linked node's degree and component representative within the tile.
    """
    blocks = tile["block"].to_numpy()
    nodes = tile["node"].to_numpy()
    left_block, right_block = (tile[name][0].as_py() for name in TILE_COLUMNS)
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    nearest_pivots = pc.list_flatten(tile["pivots"]).to_numpy().reshape(len(tile), -1)
    clique_ids = tile["clique"].fill_null(-1).to_numpy()

    is_candidate = _count_shared_pivots(nearest_pivots, left, right) >= min(
        index.min_shared, nearest_pivots.shape[1]
    )
    # Verify each pair only in its lowest-numbered shared posting list to avoid double counting.
    posting_pivots = nearest_pivots[:, : index.listed]
    is_candidate &= (
        _count_shared_pivots(
            posting_pivots, left, right, below=tile["pivot"][0].as_py()
        )
        == 0
    )
    is_candidate &= (clique_ids[left, None] != clique_ids[right]) | (
        clique_ids[right] < 0
    )
    if left_block == right_block:
        is_candidate &= left[:, None] < right

    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    vectors = normalize_vectors(to_matrix(tile))
    is_similar = vectors[left] @ vectors[right].T >= threshold
    left_matches, right_matches = np.nonzero(
        is_similar & is_candidate[row_mask][:, column_mask]
    )
    edges = np.stack([left[left_matches], right[right_matches]])
    degrees = np.bincount(edges.ravel(), minlength=len(tile))
    targets = nodes[connected_components_in_memory(edges, len(tile))]
    return pa.table({"node": nodes, "n_links": degrees, "target": targets}).filter(
        degrees > 0
    )


def _count_shared_pivots(
    nearest_pivots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    below: float = math.inf,
) -> np.ndarray:
    """Count the shared pivots with an id less than `below` for each (left, right) vector pair."""
    pivots, pivot_indices = np.unique(nearest_pivots, return_inverse=True)
    pivot_indices = pivot_indices.reshape(nearest_pivots.shape)
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[pivot_indices[right], np.arange(len(right))[:, None]] = (
        nearest_pivots[right] < below
    )
    return sum(membership[column] for column in pivot_indices[left].T)
