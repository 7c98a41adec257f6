"""Test embedding near-duplicate detection and nearest-neighbour search against brute force."""

import numpy as np
import pytest

from civiclake.llm import neighbours, partitioning, pivots
from civiclake.llm.neighbours import NeighbourIndex
from civiclake.llm.pivots import measure_link_recall, near_duplicate_vectors
from civiclake.llm.vectors import normalize_vectors
from tests.llm.corpus import (
    embeddings,
    brute_force_component_ids,
    invalid_vectors,
    with_conflicting_columns,
)
from tests.support import values


def vectors_at_cosine(vectors, cosines, rng):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit_vectors = normalize_vectors(vectors)
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return unit_vectors * cosines[:, None] + orthogonal * np.sqrt(
        1 - cosines[:, None] ** 2
    )


def brute_force_links(vectors, labels):
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    is_link = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(is_link, False)
    return is_link


def brute_force_neighbours(vectors, every, k):
    vectors, results = vectors.astype(np.float64), []
    for query_id in range(0, len(vectors), every):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return results


def test_links_and_components_match_brute_force_on_skewed_data(
    spark, monkeypatch, either_scale
):
    monkeypatch.setattr(pivots, "BLOCK_VECTORS", 60)
    rng = np.random.default_rng(5)
    originals = rng.normal(size=(300, 32))
    near_duplicates = vectors_at_cosine(
        originals[:100], rng.uniform(0.9, 0.99, 100), rng
    )
    dense_cluster = vectors_at_cosine(
        np.tile(originals[0], (200, 1)), 1 - rng.exponential(0.012, 200), rng
    )
    vectors = np.vstack(
        [originals, near_duplicates, 5 * dense_cluster, np.tile(originals[1], (20, 1))]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 10 == 3).astype(int)
    rows = list(zip(range(len(vectors)), vectors, labels.tolist(), strict=True))
    edge_cases = [(vector, 0) for vector in invalid_vectors(32) * 2] + [
        (vectors[0], None)
    ] * 2
    rows += [(1_000 + i, *row) for i, row in enumerate(edge_cases)]

    actual = values(
        near_duplicate_vectors(with_conflicting_columns(embeddings(spark, rows)))
    )

    is_link = brute_force_links(vectors, labels)
    degrees = dict(enumerate(is_link.sum(axis=1)))
    component_ids = brute_force_component_ids(
        [vec_id for vec_id, *_ in rows], np.argwhere(np.triu(is_link)).tolist()
    )
    assert actual == [
        (vec_id, degrees.get(vec_id, 0), min_id, vec_id == min_id)
        for vec_id, min_id in component_ids.items()
    ]


def test_recall_is_high_for_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(6)
    originals = rng.normal(size=(4_000, 64))
    vectors = np.vstack(
        [originals, vectors_at_cosine(originals, np.full(4_000, 0.931), rng)]
    )
    df = embeddings(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    )
    result_df = near_duplicate_vectors(df)
    degrees = values(result_df, "n_links")
    assert max(degrees) == 1 and np.mean(degrees) > 0.99
    assert measure_link_recall(df, result_df) > 0.99
    assert measure_link_recall(df, result_df.filter("vec_id % 2 = 0")) == pytest.approx(
        0.5, abs=0.06
    )


def test_vector_links_handle_null_ids_duplicate_ids_and_empty_input(spark):
    df = embeddings(
        spark, [(None, [1, 0], 1), (1, [1, 0], 1), (1, [1, 0], 1), (2, [2, 0], 1)]
    )
    assert values(near_duplicate_vectors(df)) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert near_duplicate_vectors(df.limit(0)).isEmpty()


def test_graph_partition_is_balanced_and_cuts_few_edges():
    rng = np.random.default_rng(7)
    points = normalize_vectors(rng.normal(size=(2_000, 4))).astype(np.float32)
    graph = partitioning.build_neighbour_graph(points)
    partition_ids = partitioning.partition_graph(graph, points, parts=10)
    assert np.bincount(partition_ids).max() <= np.ceil(partitioning.IMBALANCE * 200)
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.2


@pytest.mark.parametrize("clusters", [0, 30])
def test_calibrated_search_reaches_target_recall(spark, clusters):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3_000, 24)) * rng.uniform(0.7, 1.3, (3_000, 1))
    if clusters:
        vectors += (
            3 * rng.normal(size=(clusters, 24))[rng.integers(clusters, size=3_000)]
        )
    vectors = vectors.astype(np.float32)
    df = embeddings(
        spark, [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    )
    index = NeighbourIndex.build(df, sample_size=2_000)
    queries_df = df.filter("vec_id % 5 = 0")
    calibration = index.calibrate(queries_df, k=10, trials=200)

    actual = set(
        values(
            index.search(queries_df, 10, calibration.parts),
            "query_id",
            "vec_id",
            "score",
        )
    )

    ground_truth = brute_force_neighbours(vectors, every=5, k=10)
    recall = np.mean(
        [
            (query_id, vec_id, score) in actual
            for query_id, _, vec_id, score in ground_truth
        ]
    )
    assert index.sizes.sum() == 3_000 and len(actual) == len(ground_truth)
    assert recall > 0.92 and recall == pytest.approx(calibration.recall, abs=0.03)
    assert calibration.parts <= len(index.sizes) * (0.1 if clusters else 0.6)


def test_probing_all_partitions_is_exact_with_ties_and_skew(
    spark, monkeypatch, either_scale
):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 8 * 50)
    vectors = np.random.default_rng(9).normal(size=(450, 8)).astype(np.float32)
    vectors[::3] = 2 * vectors[1]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate([*vectors, *invalid_vectors(8) * 4])
    ]
    df = with_conflicting_columns(embeddings(spark, rows))
    index = NeighbourIndex.build(df)
    actual = values(
        index.search(df.filter("vec_id % 4 = 0"), 5, parts=len(index.sizes))
    )
    assert actual == brute_force_neighbours(vectors, every=4, k=5)


def test_search_handles_few_candidates_null_or_duplicate_ids_and_empty_input(spark):
    df = embeddings(
        spark, [(None, [9, 9], 1), (1, [1, 0], 1), (1, [1, 0], 1), (2, [-2, 1], 1)]
    )
    index = NeighbourIndex.build(df)
    empty_index = NeighbourIndex.build(df.limit(0))
    assert values(index.search(df, 20, parts=1)) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert index.calibrate(df.limit(0), 20).recall == 1
    assert empty_index.search(df, 20, empty_index.calibrate(df, 20).parts).isEmpty()
