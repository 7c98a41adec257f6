"""Approximate nearest neighbour search by inner product, using learned index partitions.

Each vector is assigned to the partition (`part`) with the highest router score. A query probes its
top-scoring partitions, and their vectors are reranked exactly. The number of probes needed depends
on how clustered the data is, so it is calibrated against brute-force search.

Partitions are laid out contiguously and split into equal-sized shards: small partitions share a
shard, and a large one spans many. Each task scores one shard against a bounded block of the
queries that probe it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    pack_binary_column,
    distinct,
    unpack_binary_column,
    lengths_to_offsets,
    concat_ranges,
    ranks_in_runs,
    run_start_mask,
)
from civiclake.llm.partitioning import Router, fit_router
from civiclake.llm.rows import deduplicate_by_key
from civiclake.llm.samples import sample_uniform
from civiclake.llm.vectors import to_matrix, row_blocks, filter_valid_vectors
from civiclake.operators.lookups import Lookup
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import local_table

# Approximate upper bound on the number of vector components in a shard or a query block.
BLOCK_VALUES = 2**19

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double, part bigint"


@dataclass(frozen=True)
class ProbeCalibration:
    """The number of partitions to probe per query, and the recall measured against brute force."""

    parts: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """An index holding the vectors with their `part`, the router, and the size of each partition.

    Indexed rows and queries need a `vec_id` and an `embedding`; other columns are ignored. Vectors
    rejected by `filter_valid_vectors` and rows with a null id are dropped. Rows are deduplicated by
    id, keeping the greatest vector. An empty index or query set returns no neighbours.
    """

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(cls, embeddings: DataFrame, sample_size: int = 8_192) -> "NeighbourIndex":
        """Learn the partitions from at most `sample_size` vectors, then index all vectors.

        The partition count is the square root of the row count, capped at one partition per 32
        sampled vectors.
        """
        vectors, count = filter_valid_vectors(_deduplicate_vectors(embeddings))
        router = Router(np.zeros((1, 1)), np.zeros(1))
        if count:
            sample = to_matrix(
                sample_uniform(vectors, "vec_id", sample_size, count).toArrow()
            )
            router = fit_router(sample, min(math.isqrt(count), len(sample) // 32) or 1)
        schema = f"{vectors.schema.toDDL()}, part bigint"
        rows = materialize(vectors.mapInArrow(partial(_assign_parts, router), schema))
        counts = dict(rows.groupBy("part").count().collect())
        sizes = np.array([counts.get(part, 0) for part in range(len(router.bias))])
        return cls(rows, router, sizes)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, trials: int = 500
    ) -> ProbeCalibration:
        """Find the minimum number of partitions to probe to reach the target `recall`, using
        brute-force search over a sample of `trials` queries as the ground truth.
        """
        queries, count = self._usable(queries)
        sample = materialize(sample_uniform(queries, "vec_id", trials, count))
        ground_truth = (
            self._search(sample, k, len(self.sizes))
            .select("query_id", "part")
            .toArrow()
        )
        if not len(ground_truth):
            return ProbeCalibration(len(self.sizes), 1.0)
        sample = sample.toArrow().sort_by("vec_id")
        part_ranks = np.argsort(_rank_parts(self.router, sample), axis=1)
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        required_probes = (
            np.sort(part_ranks[query_idx, ground_truth["part"].to_numpy()]) + 1
        )
        num_probes = int(required_probes[math.ceil(recall * len(required_probes)) - 1])
        return ProbeCalibration(
            num_probes, float(np.mean(required_probes <= num_probes))
        )

    def search(self, queries: DataFrame, k: int, parts: int) -> DataFrame:
        """Return each query's top `k` by inner product as `query_id`, `rank`, `vec_id` and `score`.
        Probes the `parts` highest-scoring partitions, or more if they contain too few vectors.

        The row with the query's own id is excluded. Ties are broken by ascending `vec_id`.
        """
        neighbours = self._search(self._usable(queries)[0], k, parts)
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _usable(self, queries: DataFrame) -> tuple[DataFrame, int]:
        return filter_valid_vectors(
            _deduplicate_vectors(queries), len(self.router.weights)
        )

    def _search(self, queries: DataFrame, k: int, parts: int) -> DataFrame:
        block_rows = max(BLOCK_VALUES // len(self.router.weights), 1)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        shard_rows = min(block_rows, int(self.sizes.sum()) // parallelism + 1)
        route = partial(
            _route_queries, self.router, self.sizes, shard_rows, parts, k + 1
        )
        schema = f"{queries.schema.toDDL()}, probes binary, shards array<bigint>"
        routed = materialize(queries.mapInArrow(route, schema))
        shard_queries = routed.select(
            "vec_id", "embedding", "probes", F.explode("shards").alias("shard")
        )
        block_counts = shard_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
        block_counts = Lookup(block_counts, ["shard"])
        query_block = F.pmod(F.xxhash64("vec_id"), "blocks")
        shard_queries = (
            block_counts.join(shard_queries)
            .withColumn("block", query_block)
            .drop("blocks")
        )

        layout = zip(
            range(len(self.sizes)),
            lengths_to_offsets(self.sizes)[:-1],
            self.sizes,
            strict=True,
        )
        layout = local_table(
            queries.sparkSession, layout, "part bigint, start bigint, size bigint"
        )
        position = F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")
        shards = self.rows.join(F.broadcast(layout), "part").select(
            *self.rows.columns, F.floor(position / shard_rows).alias("shard")
        )
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        shards = (
            block_counts.join(shards).withColumn("block", all_blocks).drop("blocks")
        )

        cogrouped = shard_queries.groupBy("shard", "block").cogroup(
            shards.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            lambda block, rows: _rerank(block, rows, k), _NEIGHBOUR_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    return deduplicate_by_key(rows, "vec_id", "embedding")


def _assign_parts(
    router: Router, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (
            batch[block] for block in row_blocks(len(batch), len(router.bias))
        ):
            yield rows.append_column(
                "part", pa.array(router.scores(to_matrix(rows)).argmax(axis=1))
            )


def _rank_parts(router: Router, queries: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.argsort(-router.scores(to_matrix(queries)), axis=1, kind="stable")


def _route_queries(
    router: Router,
    sizes: np.ndarray,
    shard_rows: int,
    parts: int,
    min_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append each query's bitmask of probed partitions and the shards that contain them."""
    offsets = lengths_to_offsets(sizes)
    first_shard = offsets[:-1] // shard_rows
    shard_count = np.where(
        sizes > 0, (offsets[1:] - 1) // shard_rows - first_shard + 1, 0
    )
    for batch in batches:
        for queries in (batch[block] for block in row_blocks(len(batch), len(sizes))):
            order = _rank_parts(router, queries)
            rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            probes = np.zeros(order.shape, bool)
            is_probed = (np.arange(len(sizes)) < parts) | (rows_before < min_rows)
            np.put_along_axis(probes, order, is_probed, axis=1)
            shards = [
                distinct(concat_ranges(first_shard[mask], shard_count[mask]))
                for mask in probes
            ]
            yield queries.append_column(
                "probes", _pack_binary_rows(np.packbits(probes, axis=1))
            ).append_column("shards", pa.array(shards, pa.list_(pa.int64())))


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return a shard's top `k` rows for each query, restricted to the query's probed partitions."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(rows):
        rows = _limit_duplicate_vectors(rows.sort_by("vec_id"), k + 1).sort_by("part")
        vectors = to_matrix(rows)
        ids = rows["vec_id"].to_numpy()
        parts = rows["part"].to_numpy()
        for block in row_blocks(len(queries), len(rows)):
            query_idx, row_idx, scores = _top_k_pairs(
                queries[block], vectors, ids, parts, k
            )
            results.append((block.start + query_idx, row_idx, scores))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": rows["vec_id"].take(row_idx),
            "score": scores,
            "part": rows["part"].take(row_idx),
        }
    )


def _top_k_pairs(
    queries: pa.Table, vectors: np.ndarray, ids: np.ndarray, parts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_vectors = to_matrix(queries)
    probes = np.unpackbits(
        unpack_binary_column(queries["probes"], np.uint8)[0]
    ).reshape(len(query_vectors), -1)
    scores = np.full((len(query_vectors), len(vectors)), -np.inf)
    for start, end in pairwise([*np.flatnonzero(run_start_mask(parts)), len(parts)]):
        probing_queries = np.flatnonzero(probes[:, parts[start]])
        scores[probing_queries, start:end] = (
            query_vectors[probing_queries] @ vectors[start:end].T
        )
    scores[queries["vec_id"].to_numpy()[:, None] == ids] = -np.inf

    # Rounding error in a matrix product varies between cells, which would break ties arbitrarily.
    # Recompute every score within tolerance of the top k, summing one component at a time.
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    cutoff = max(len(vectors) - k, 0)
    min_scores = np.partition(scores, cutoff, axis=1)[:, cutoff] - tolerance
    query_idx, row_idx = np.nonzero(
        (scores >= min_scores[:, None]) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(
        query_vectors.T, vectors.T, strict=True
    ):
        exact_scores += query_component[query_idx] * vector_component[row_idx]
    order = np.lexsort((ids[row_idx], -exact_scores, query_idx))
    top_k = order[ranks_in_runs(query_idx[order]) < k]
    return query_idx[top_k], row_idx[top_k], exact_scores[top_k]


def _limit_duplicate_vectors(rows: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first `max_copies` rows per distinct vector; later copies cannot reach the top k."""
    group_ids = (
        _pack_binary_rows(to_matrix(rows)).dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(group_ids, kind="stable")
    return rows.take(order[ranks_in_runs(group_ids[order]) < max_copies])


def _pack_binary_rows(values: np.ndarray) -> pa.Array:
    return pack_binary_column(values, np.arange(len(values) + 1) * values.shape[1])
