"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are represented by the one with the smallest ID.
2. Each representative is indexed under every (coordinate, value) pair of its signature, and the
   posting list lengths are looked up. Two signatures with enough matches must share one of the few
   shortest lists of each (its prefix). Most documents share none of those and are filtered out.
3. The most central member of each prefix list is its head. Lists with the same head form a group.
4. Within a group, a document's prefix lists are merged to count collisions. Its long lists are
   skipped and probed only for the resulting candidates. Pairs at or above the match threshold are
   verified against their full shingle sets, unless they are already connected.

A group too large for one task is first partitioned by its members' rarest shingles, which separates
true duplicates from documents that only share a template. A subgroup that is still too large is
joined in blocks that each include its head, and any documents left unconnected are compared with
the whole subgroup, tile by tile. None of these steps can lose a connection.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import sum_or_zero
from civiclake.llm.arrays import (
    lengths_to_offsets,
    map_texts,
    owners,
    concat_ranges,
    ranks_in_runs,
)
from civiclake.llm.exchange import apply_with_key_counts
from civiclake.llm.rows import (
    select_id_and_text,
    deduplicate_by_key,
    smallest_reachable,
)
from civiclake.llm.shingles import SKETCH_SCHEMA, ShingleSets, SimilarityConfig
from civiclake.llm.tiles import TILE_COLUMNS, into_tiles
from civiclake.operators.lookups import Lookup
from civiclake.sources.scratch import materialize

CHUNK_POSTINGS = 500_000
# Approximate number of shingles and signature values in each block of a group.
BLOCK_VALUES = 250_000

# Slices of this size stay in the CPU cache while all signature coordinates are computed.
_SKETCH_BYTES = 2**18

_MEMBER_SCHEMA = "node bigint, n_shingles bigint, centrality double"
_CANDIDATE_SCHEMA = f"{_MEMBER_SCHEMA}, signature array<bigint>, prefix array<int>"
_POSTING_SCHEMA = f"{_MEMBER_SCHEMA}, list bigint, largest_partner bigint"


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest `doc_id` in the document's connected component of near
    duplicates, and `kept` is true only for the document with that ID.

    Shingles are word n-grams with A to Z lower-cased, taken from the full text regardless of
    length. A text with too few words is a single shingle; a null, empty or blank text has none and
    matches nothing. Rows with a null `doc_id` are dropped, and rows that share one are deduplicated
    by keeping the greatest text. Other columns are ignored. Empty input produces empty output.
    """
    return _find_components(
        deduplicate_by_key(select_id_and_text(docs), "doc_id", "text"), config
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, for each document that `near_duplicate_groups` keeps."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates_df = (
        _find_components(select_id_and_text(docs), config)
        .filter("NOT kept")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return Lookup(duplicates_df, ["doc_id"]).join(rows, "anti").select("row.*")


def _find_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch = map_texts(docs, config.sketch, SKETCH_SCHEMA, _SKETCH_BYTES)
    sketches_df = materialize(
        docs.withColumn("sketch", sketch).select("doc_id", "sketch.*")
    )
    exact_duplicates_df = (
        sketches_df.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    nodes_df = Lookup(exact_duplicates_df, ["fingerprint"]).join(sketches_df, "left")
    nodes_df = nodes_df.withColumn("node", F.coalesce("node", "doc_id"))

    representatives_df = nodes_df.filter("doc_id = node AND n_shingles > 0")
    candidates_df = materialize(
        _find_candidates(representatives_df, sketches_df.count(), config)
    )
    texts_df = docs.withColumnRenamed("doc_id", "node")
    texts_df = Lookup(candidates_df.select("node"), ["node"], is_stored=True).join(
        texts_df, "semi"
    )
    edges_df = _build_edges(candidates_df, materialize(texts_df), config)

    component = F.coalesce("component_id", "node")
    return (
        smallest_reachable(edges_df)
        .join(nodes_df, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _find_candidates(
    nodes_df: DataFrame, max_nodes: int, config: SimilarityConfig
) -> DataFrame:
    """Return documents that share a prefix posting list, with the coordinates of those lists."""
    num_chunks = math.ceil(max_nodes * config.coordinates / CHUNK_POSTINGS)
    compute_prefixes = partial(
        _compute_prefixes, config.coordinates - config.min_matches + 1
    )
    rows = nodes_df.select("node", "n_shingles", "signature")
    return apply_with_key_counts(
        rows,
        "node",
        num_chunks,
        _to_signature_matrix,
        compute_prefixes,
        _CANDIDATE_SCHEMA,
    )


def _build_edges(
    candidates_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough (`source`, `target`) edges to connect all near duplicates."""

    def lookup_details(subset_df: DataFrame) -> DataFrame:
        lookup = Lookup(subset_df.select("node").distinct(), ["node"])
        return lookup.join(candidates_df, "semi").join(
            lookup.join(texts_df, "semi"), "node"
        )

    list_keys = F.transform("prefix", lambda coordinate: F.get("signature", coordinate))
    postings_df = candidates_df.withColumn("list", F.explode(list_keys))
    members_df = _group_postings(
        postings_df.withColumn("largest_partner", F.col("n_shingles"))
    )
    members_df = _with_block_counts(members_df, config)
    if not (oversized_df := members_df.filter("blocks > 1")).isEmpty():
        subgroups_df = _group_postings(
            _build_shingle_postings(lookup_details(oversized_df), config)
        )
        members_df = (
            members_df.filter("blocks = 1")
            .select(subgroups_df.columns)
            .union(subgroups_df)
        )
        members_df = _with_block_counts(members_df, config)

    def assign_clusters(tile: pa.Table) -> pa.Table:
        clusters = _merge_cliques(tile, config)
        return tile.select(["head", "blocks", "node", "weight"]).append_column(
            "clique", [clusters]
        )

    schema = "head bigint, blocks bigint, node bigint, weight bigint, clique bigint"
    block_ids = F.when(
        F.col("node") == F.col("head"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    block_ids = block_ids.otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks")))
    blocks_df = candidates_df.join(texts_df, "node").join(
        members_df.drop("n_shingles"), "node"
    )
    blocks_df = blocks_df.withColumn("clique", F.col("node")).withColumn(
        "block", F.explode(block_ids)
    )
    clusters_df = materialize(
        blocks_df.groupBy("head", "block").applyInArrow(assign_clusters, schema)
    )
    if not (multi_block_df := clusters_df.filter("blocks > 1")).isEmpty():
        tiles_df = into_tiles(multi_block_df.distinct(), ["head"], BLOCK_VALUES).join(
            lookup_details(multi_block_df), "node"
        )
        clusters_df = clusters_df.union(
            tiles_df.groupBy("head", *TILE_COLUMNS).applyInArrow(
                assign_clusters, schema
            )
        )
    edges_df = clusters_df.select(
        F.col("node").alias("source"), F.col("clique").alias("target")
    )
    return edges_df.filter("source != target").distinct()


def _group_postings(postings_df: DataFrame) -> DataFrame:
    """Return each posting list's `head` paired with the members that could have a match in it.

    The smaller document of a matching pair could also match a document of its own size. A member
    is therefore pruned if even the smallest such document in the list is too large for it.
    """
    may_be_smaller = F.col("largest_partner") >= F.col("n_shingles")
    posting_lists = postings_df.groupBy("list").agg(
        F.max_by("node", F.when(may_be_smaller, F.struct("centrality", "node"))).alias(
            "head"
        ),
        F.min(F.when(may_be_smaller, F.col("n_shingles"))).alias("smallest"),
        F.count("*").alias("members"),
    )
    posting_lists = Lookup(
        posting_lists.filter("members > 1 AND head IS NOT NULL").drop("members"),
        ["list"],
    )
    eligible_df = posting_lists.join(postings_df).filter("largest_partner >= smallest")
    return eligible_df.select("head", "node", "n_shingles")


def _with_block_counts(members_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Deduplicate members, then add their `weight` and the number of `blocks` their group needs."""
    weight = F.least(F.col("n_shingles") + config.coordinates, F.lit(BLOCK_VALUES // 2))
    members_df = materialize(members_df.distinct()).withColumn("weight", weight)
    sizes_df = members_df.groupBy("head").agg(
        F.ceil(F.sum("weight") / BLOCK_VALUES).alias("blocks")
    )
    return (
        Lookup(sizes_df.filter("blocks > 1"), ["head"])
        .join(members_df, "left")
        .fillna({"blocks": 1})
    )


def _build_shingle_postings(
    members_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Index documents under each shingle that could be the rarest one shared with a match."""
    members_df = materialize(members_df.drop("signature", "prefix"))
    num_chunks = math.ceil(
        members_df.agg(sum_or_zero("n_shingles")).first()[0] / CHUNK_POSTINGS
    )

    def extract_shingles(rows: pa.Table) -> np.ndarray:
        return config.shingles(rows["text"])[0]

    def build_postings(
        rows: pa.Table, hashes: np.ndarray, doc_freqs: np.ndarray
    ) -> pa.Table:
        sizes = rows["n_shingles"].to_numpy()
        row_ids = owners(lengths_to_offsets(sizes))
        rarest_first = np.lexsort((doc_freqs, row_ids))
        max_sizes = config.largest_partner(
            sizes[row_ids], sizes[row_ids] - concat_ranges(0, sizes)
        )
        is_eligible = (doc_freqs[rarest_first] > 1) & (
            max_sizes + 1 > config.threshold * sizes[row_ids]
        )
        postings = rows.select(["node", "n_shingles", "centrality"]).take(
            row_ids[is_eligible]
        )
        list_keys = hashes[rarest_first[is_eligible]].view(np.int64)
        postings = postings.append_column("list", [list_keys])
        return postings.append_column("largest_partner", [max_sizes[is_eligible]])

    return materialize(
        apply_with_key_counts(
            members_df,
            "node",
            num_chunks,
            extract_shingles,
            build_postings,
            _POSTING_SCHEMA,
        )
    )


def _to_signature_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["signature"])
        .to_numpy()
        .view(np.uint64)
        .reshape(len(rows), -1)
    )


def _compute_prefixes(
    size: int, rows: pa.Table, _: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    shortest = np.argsort(lengths, axis=1, kind="stable")[:, :size]
    is_shared = np.take_along_axis(lengths, shortest, axis=1) > 1
    offsets = lengths_to_offsets(is_shared.sum(axis=1)).astype(np.int32)
    return pa.table(
        {
            "node": rows["node"],
            "n_shingles": rows["n_shingles"],
            "centrality": np.log(lengths).sum(axis=1),
            "signature": rows["signature"],
            "prefix": pa.ListArray.from_arrays(
                offsets, shortest[is_shared].astype(np.int32)
            ),
        }
    ).filter(is_shared.any(axis=1))


def _merge_cliques(tile: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Merge clusters connected by a verified match and return each document's `clique` label."""
    signatures = _to_signature_matrix(tile)
    coordinates = np.arange(config.coordinates)
    # `postings` is the concatenation of all posting lists, each in row order.
    order = np.argsort(signatures, axis=None, kind="stable")
    postings = order // len(coordinates)
    positions = np.argsort(order).reshape(signatures.shape)
    ranks = ranks_in_runs(signatures.ravel()[order])

    shingle_sets = ShingleSets(tile["text"], config)
    clusters = tile["clique"].to_numpy().copy()
    block_ids = tile["block"].to_numpy()
    is_single_block = block_ids.min() == block_ids.max()
    for row, prefix in enumerate(tile["prefix"].to_numpy()):
        indices = positions[row, prefix]
        collisions = np.bincount(
            postings[concat_ranges(indices - ranks[indices], ranks[indices])]
        )
        candidates = np.flatnonzero(collisions)
        is_eligible = is_single_block | (block_ids[candidates] != block_ids[row])
        candidates = candidates[is_eligible & (clusters[candidates] != clusters[row])]
        if not len(candidates):
            continue
        skipped_coords = np.delete(coordinates, prefix)
        probed_matches = (signatures[candidates] == signatures[row])[
            :, skipped_coords
        ].sum(axis=1)
        matches = collisions[candidates] + probed_matches
        candidates = candidates[
            np.argsort(-matches)[: np.sum(matches >= config.min_matches)]
        ]
        # Verify the best match first: among duplicates, it makes the other comparisons redundant.
        for batch in (candidates[:1], candidates[1:]):
            verified = shingle_sets.confirm(
                row, batch[clusters[batch] != clusters[row]]
            )
            if len(verified):
                clusters[np.isin(clusters, clusters[verified])] = clusters[row]

    head = tile["head"][0].as_py()
    in_head_cluster = np.isin(clusters, clusters[tile["node"].to_numpy() == head])
    return np.where(in_head_cluster, head, clusters)
