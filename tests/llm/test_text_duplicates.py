"""Tests for near-duplicate grouping and passage deduplication against brute-force references."""

import random
import string
from itertools import combinations

import pytest

from civiclake.llm import exchange, minhash, substrings
from civiclake.llm.minhash import drop_near_duplicates, near_duplicate_groups
from civiclake.llm.shingles import SimilarityConfig
from civiclake.llm.substrings import remove_repeated_passages
from civiclake.llm.tiles import TILE_COLUMNS, into_tiles
from civiclake.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    brute_force_component_ids,
    split_words,
    with_conflicting_columns,
    words,
)
from tests.support import executed_plan, values

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(rows):
    shingles = {}
    for key, text in rows:
        tokens = split_words((text or "").translate(LOWER_CASE))
        shingles[key] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    group_ids = brute_force_component_ids(shingles, edges)
    return sorted(
        (key, len(shingles[key]), group_ids[key], group_ids[key] == key)
        for key in shingles
    )


def brute_force_span_dedup(rows, window):
    seen, result = set(), []
    for key, text in sorted(rows):
        tokens = split_words(text)
        windows = [
            tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]
        removed = {
            i + j
            for i, passage in enumerate(windows)
            if passage in seen
            for j in range(window)
        }
        seen.update(windows)
        result.append(
            (
                key,
                [w for i, w in enumerate(tokens) if i not in removed],
                len(tokens),
                len(removed),
            )
        )
    return result


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


def with_random_ids(texts, seed=0):
    return list(
        zip(
            random.Random(seed).sample(range(-50, 5_000), len(texts)),
            texts,
            strict=True,
        )
    )


def test_groups_match_brute_force_around_similarity_threshold(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ttwo",
        "É",
        "é",
        "go " * 9,
        "go " * 99,
    ]
    for seed in range(60):
        original = words(120, seed)
        texts += [
            " ".join(apply_random_edits(original, num_edits, rng))
            for num_edits in (0, rng.randint(2, 5))
        ]
    # 30 of 40 shingles is exactly the threshold, and 29 of 39 is just below it.
    for length in (44, 43):
        texts += [
            " ".join(words(length, -length)[:prefix_len])
            for prefix_len in (length, length - 10)
        ]
    chain_words = words(600, "chain")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 10)]
    rows = with_random_ids(texts)
    assert values(
        near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    ) == brute_force_groups(rows)


def test_group_split_across_tasks_loses_no_edges(spark, monkeypatch, either_scale):
    monkeypatch.setattr(minhash, "BLOCK_VALUES", 5_000)
    monkeypatch.setattr(minhash, "CHUNK_POSTINGS", 3_000)
    rng = random.Random(4)
    original = words(100, "hot")
    variants = [
        apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(200)
    ]
    variants += [apply_random_edits(variant, 1, rng) for variant in variants[:60]]
    variants += [variant[: rng.randint(60, 99)] for variant in variants[:60]]
    rows = with_random_ids(
        [" ".join(variant) for variant in variants + variants[:1] * 80]
    )
    expected = brute_force_groups(rows)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert values(near_duplicate_groups(documents(spark, rows))) == expected


def test_documents_that_only_share_a_template_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_VALUES", 5_000)
    monkeypatch.setattr(
        minhash, "into_tiles", lambda *_: pytest.fail("a group was tiled")
    )
    template = words(60, "template")
    texts = [
        template + [f"{key}-{i}" for i in range(11 + key % 20)] for key in range(400)
    ]
    rows = with_random_ids([" ".join(text) for text in [*texts, texts[19][:-3]]])
    assert values(near_duplicate_groups(documents(spark, rows))) == brute_force_groups(
        rows
    )


def test_drop_near_duplicates_preserves_columns_and_deduplicates_ids(spark):
    text = random_text(80, "copy")
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, text + " end"),
        (5, "a"),
        (5, "b"),
        (6, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text") == [(3, text), (5, "b"), (6, None)]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_min_matches_is_derived_from_allowed_false_negative_rate():
    assert SimilarityConfig().min_matches == 71
    assert SimilarityConfig(threshold=1).min_matches == 128
    with pytest.raises(ValueError, match="enough coordinates"):
        SimilarityConfig(coordinates=4)


def test_tiles_cover_all_pairs_except_within_largest_clique(spark):
    cliques = {
        node: 0 if node < 150 else 1 if node < 160 else None for node in range(190)
    }
    rows = [("g", node, 1, clique) for node, clique in cliques.items()]
    members_df = local_table(
        spark, rows, "group string, node bigint, weight int, clique bigint"
    )
    tiles = {}
    for *tile, node in values(
        into_tiles(members_df, ["group"], 20), *TILE_COLUMNS, "node"
    ):
        tiles.setdefault(tuple(tile), []).append(node)
    covered_pairs = {
        pair for nodes in tiles.values() for pair in combinations(nodes, 2)
    }
    assert covered_pairs >= {
        (left, right) for left, right in combinations(cliques, 2) if right >= 150
    }
    assert len(tiles) == 3 + 2 * 8 and max(map(len, tiles.values())) < 60


@pytest.mark.parametrize(("window", "first_length"), [(50, 13), (7, 1), (8, 2), (6, 9)])
def test_passage_removal_matches_brute_force(spark, monkeypatch, window, first_length):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 20_000)
    rng = random.Random(window)
    source = words(3 * window, "source")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["la " * count for count in range(window - 1, window + 2)],
    ]
    for seed in range(150):
        start = rng.randrange(2 * window)
        length = window + rng.choice([-1, 0, 1, window])
        tokens = words(rng.randrange(30), seed) + source[start : start + length] * (
            seed % 3
        )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in tokens)
        )
    rows = with_random_ids(
        [*texts, *[random_text(5_000, "long")] * 2, random_text(5_000, "long").upper()]
    )
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window, first_length
    )
    actual = [
        (key, split_words(text), *counts) for key, text, *counts in values(deduped_df)
    ]
    assert actual == brute_force_span_dedup(rows, window)


def test_passages_and_groups_match_brute_force_with_relayed_exchange(
    spark, monkeypatch
):
    monkeypatch.setattr(exchange, "DIRECT_BUCKETS", 1)
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 8_000)
    rng = random.Random(5)
    variants = [
        apply_random_edits(words(130, key % 9), key % 4, rng) for key in range(90)
    ]
    rows = with_random_ids([*EDGE_CASE_TEXTS, *map(" ".join, variants)])
    docs = documents(spark, rows)
    deduped_rows = values(remove_repeated_passages(docs))
    actual = [(key, split_words(text), *counts) for key, text, *counts in deduped_rows]
    assert actual == brute_force_span_dedup(rows, 50)
    assert values(near_duplicate_groups(docs)) == brute_force_groups(rows)


def test_passage_removal_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a b c"), (None, "x y z"), (1, "a b c"), (1, "a b c"), (3, None)]
    docs = documents(spark, [*rows, (2, " x y z\n\na  b\tc d\n")])
    assert values(remove_repeated_passages(docs, window=3, first_length=2)) == [
        (1, "a b c", 3, 0),
        (1, "a b c", 3, 0),
        (2, " x y z\n\nd\n", 7, 3),
        (3, None, 0, 0),
        (None, "a b c", 3, 0),
        (None, "x y z", 3, 0),
    ]
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("direct", [exchange.DIRECT_BUCKETS, 1])
def test_all_levels_reuse_one_text_shuffle(spark, data_dirs, monkeypatch, direct):
    monkeypatch.setattr(exchange, "DIRECT_BUCKETS", direct)
    docs = spark.read.parquet(f"{data_dirs['small']}/documents.parquet")
    assert executed_plan(remove_repeated_passages(docs)).count("FileScan") == 1
