"""Connected components by randomised contraction.

In each step every node merges into the member of its neighbourhood with the smallest hash, which
shrinks the graph by a constant factor whatever its shape. A chain of any length therefore needs
only a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Once few edges remain, they are partitioned by scope and solved in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.lookups import Lookup
from civiclake.session import shuffle_partitions
from civiclake.sources.scratch import materialize

IN_MEMORY_EDGES = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, a representative node id.

    Edges have a bigint `source` and `target`, and a `scope` of any type that is the same for all
    edges of a component. Nodes without edges are not in the result.
    """
    edges = materialize(edges.select("scope", "source", "target"))
    contractions: list[Lookup] = []
    while edges.count() > IN_MEMORY_EDGES:
        merges = _node_lookup(_choose_merges(edges, seed=len(contractions)))
        contracted_edges = _relabel(_relabel(edges, "source", merges), "target", merges)
        edges = materialize(_normalize_edges(contracted_edges))
        contractions.append(merges)

    partitioned_edges = edges.repartition(
        shuffle_partitions(edges.sparkSession), "scope"
    ).drop("scope")
    labels = partitioned_edges.mapInArrow(
        _label_components_by_scope, "node bigint, component bigint"
    )
    for merges in reversed(contractions):
        labels = _relabel(merges.table, "component", _node_lookup(labels))
    return labels


def connected_components_in_memory(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component, given 2 x N edges with 0-based ids.

    Each tree is hooked under its smallest neighbouring root and path-compressed, until no edge
    connects two trees.
    """
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _node_lookup(labels: DataFrame) -> Lookup:
    return Lookup(labels, ["node"])


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("id")
        )
        for column in ("source", "target")
    ]
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.id", "offer.hash").alias("component")
    )


def _relabel(rows: DataFrame, column: str, merges: Lookup) -> DataFrame:
    """Replace each node id in `column` with the id of the node it merges into."""
    packed = rows.select(F.col(column).alias("node"), F.struct("*").alias("row"))
    relabelled_row = F.col("row").withField(column, F.coalesce("component", "node"))
    return (
        merges.join(packed, "left").select(relabelled_row.alias("row")).select("row.*")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            "scope",
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _label_components_by_scope(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = connected_components_in_memory(endpoint_indices.reshape(2, -1), len(nodes))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
