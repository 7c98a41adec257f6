"""Test relational operators against plain Python on their default and large-data code paths."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from civiclake.operators import codes, components, lookups, nearest
from civiclake.operators.grids import adjacent_cell_pairs
from civiclake.operators.ranking import latest_per_key
from civiclake.operators.sampling import sample_per_group
from civiclake.operators.sequences import SkewAwareWindow, with_row_index
from civiclake.sources.tables import local_table
from tests.support import (
    assert_same_rows,
    brute_force_components,
    executed_plan,
    values,
)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_dataframe_join(spark, either_scale, how):
    keys = [1] * 40 + [2, 3, 3, None] + [4] * 20
    df = local_table(spark, zip(keys, range(len(keys))), "key int, number int")
    lookup_df = local_table(
        spark, [(1, "a"), (1, "b"), (3, "c"), (9, "d")], "key int, label string"
    )
    assert_same_rows(
        lookups.Lookup(lookup_df, ["key"]).join(df, how), df.join(lookup_df, "key", how)
    )


def test_large_lookup_salts_hot_keys(spark, at_scale):
    df = spark.range(100).select((F.col("id") % 3 > 0).cast("int").alias("key"))
    lookup = lookups.Lookup(df.distinct(), ["key"])
    assert not lookup.is_small
    assert "_salt" in executed_plan(lookup.join(df))


def test_lookup_size_estimate_includes_string_bytes(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 10_000)
    narrow_df = spark.range(10)
    assert lookups.Lookup(narrow_df, ["id"]).is_small
    assert not lookups.Lookup(
        narrow_df.withColumn("text", F.lit("x" * 2_000)), ["id"]
    ).is_small


@pytest.mark.parametrize(("rows", "width"), [(30, 1), (300, 1), (30, 2**19)])
def test_lookup_table_is_evaluated_once_and_collected_only_if_small(
    spark, monkeypatch, rows, width
):
    monkeypatch.setattr(lookups, "INLINE_ROWS", 100)
    udf_calls = spark.sparkContext.accumulator(0)
    text_udf = F.udf(lambda _: udf_calls.add(1) or "x" * width).asNondeterministic()
    lookup = lookups.Lookup(
        spark.range(rows).withColumn("text", text_udf("id")), ["id"]
    )
    assert lookup.table.count() == udf_calls.value == rows
    assert bool(lookup.table.inputFiles()) == (rows > 100 or width > 1)


def test_latest_per_key_keeps_entire_row_and_treats_null_as_earliest(spark):
    rows = [("a", None, "z"), ("a", 2, None), ("a", 1, "y"), ("b", None, "x")]
    df = local_table(spark, rows, "key string, time int, note string")
    latest_df = latest_per_key(df, "key", ["time"], F.count("*").alias("copies"))
    assert values(latest_df) == [("a", 2, None, 3), ("b", None, "x", 1)]


def test_label_encoder_preserves_sort_order_and_round_trips(spark):
    # Synthetic edge-case labels; the last one is invalid UTF-8.
    labels = ["", " a", "B", "a", "a\0", "é", "\uff5e", "\U0001f6a7"]
    ordered = list(enumerate([None, *map(str.encode, labels), b"\xff"]))
    df = local_table(spark, ordered[::-1], "rank int, label binary")
    df = df.withColumn("label", F.col("label").cast("string"))
    encoder = codes.LabelEncoder(df, ["label"])
    encoded_df = encoder.encode(df)
    assert values(encoded_df) == [(rank, rank) for rank, _ in ordered]
    assert (
        values(encoder.decode(encoded_df).select("rank", F.col("label").cast("binary")))
        == ordered
    )


def test_label_encoder_skips_high_cardinality_and_oversized_columns(spark):
    df = spark.range(50_000).select(
        (F.col("id") % 3).cast("string").alias("few"),
        F.col("id").cast("string").alias("many"),
        F.when(F.col("id") == 0, "x" * codes.MAX_VOCABULARY_BYTES).alias("long"),
    )
    encoder = codes.LabelEncoder(df, df.columns)
    encoded_df = encoder.encode(df)
    assert encoded_df.dtypes == [("few", "int"), ("many", "string"), ("long", "string")]
    assert values(encoder.decode(encoded_df)) == values(df)


def test_label_encoder_skips_columns_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    df = local_table(spark, [("a",), ("b",)], "label string")
    assert values(codes.LabelEncoder(df, ["label"]).encode(df), "label") == ["a", "b"]


def test_label_encoder_raises_on_unseen_label(spark):
    df = local_table(spark, [("listed",), ("late",)], "label string")
    encoder = codes.LabelEncoder(df.filter("label = 'listed'"), ["label"])
    with pytest.raises(SparkRuntimeException, match="lacked when labels were listed"):
        encoder.decode(encoder.encode(df)).collect()


def test_skew_aware_window_spans_hot_key_splits(spark, either_scale):
    rng = random.Random(1)
    group_sizes = {"hot": 200, "warm": 9, "pair": 2, "single": 1}
    rows, expected = [], []
    for key, size in group_sizes.items():
        series = [rng.choice([None, step + rng.randrange(80)]) for step in range(size)]
        running_max = accumulate(
            series, lambda acc, x: max(acc, x, key=lambda v: -1 if v is None else v)
        )
        for step, window_values in enumerate(
            zip([None, *series], [*series[1:], None], running_max)
        ):
            rows.append((key, step, series[step]))
            expected.append((*rows[-1], step + 1, size, *window_values))
    rng.shuffle(rows)
    df = local_table(spark, rows, "key string, step int, mark int")
    annotated_df = SkewAwareWindow(df, ["key"], ["step"]).annotate(df, F.col("mark"))
    assert values(annotated_df) == sorted(expected)


def test_skew_aware_window_treats_column_list_as_struct(spark, either_scale):
    payloads = [(None, None), (1, None), (None, "a"), (2, "b")]
    rows = [("hot", step, *payloads[step % 4]) for step in range(50)]
    rows += [
        (key, step, *payloads[step]) for key in ("pair", None) for step in range(2)
    ]
    df = local_table(spark, rows, "key string, step int, mark int, note string")
    window = SkewAwareWindow(df, ["key"], ["step"])
    annotated_df = window.annotate(df, ["mark", "note"])
    assert values(annotated_df) == values(window.annotate(df, F.struct("mark", "note")))


def test_row_index_is_contiguous_with_ties(spark, either_scale):
    numbers = [55] * 100 + random.Random(1).choices(range(1000), k=200)
    df = local_table(spark, [(n // 50, n) for n in numbers], "bucket int, number int")
    indexed_df = with_row_index(df, "bucket", ["number"])
    assert values(indexed_df, "row_index", "number") == list(enumerate(sorted(numbers)))


@pytest.mark.parametrize("in_memory_edges", [10_000, 20])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, in_memory_edges
):
    monkeypatch.setattr(components, "IN_MEMORY_EDGES", in_memory_edges)
    rng = random.Random(1)
    chain = rng.sample(range(150), 150)
    edges = [("chain", *pair) for pair in zip(chain, chain[1:])]
    edges += [("star", 1000, leaf) for leaf in range(1000, 1100)]
    edges += [("dust", rng.randrange(-99, 0), rng.randrange(-99, 0)) for _ in range(50)]
    edges_df = local_table(spark, edges, "scope string, source bigint, target bigint")
    nodes_by_component = defaultdict(list)
    for node, component in values(components.connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == brute_force_components(
        edge[1:] for edge in edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_adjacent_cell_pairs_returns_each_pair_once(spark):
    rng = random.Random(1)
    cells = {(rng.choice("ab"), *rng.choices(range(-5, 5), k=3)) for _ in range(300)}
    cells_df = local_table(spark, cells, "kind string, x bigint, y bigint, z bigint")
    pairs = adjacent_cell_pairs(cells_df, "kind", ["x", "y", "z"]).collect()
    assert sorted((tuple(pair.near), tuple(pair.far)) for pair in pairs) == [
        (a, b)
        for a, b in combinations(sorted(cells), 2)
        if a[0] == b[0] and all(abs(p - q) <= 1 for p, q in zip(a[1:], b[1:]))
    ]


@pytest.mark.parametrize("scanned_sites", [100, 2])
def test_nearest_site_with_ties_and_outliers(spark, monkeypatch, scanned_sites):
    monkeypatch.setattr(nearest, "SCANNED_SITES", scanned_sites)
    rng = random.Random(1)
    locations = [(rng.randrange(40) / 64, rng.randrange(40) / 64) for _ in range(130)]
    sites = list(enumerate(locations[:30] + locations[:3]))
    points = locations + [(-90.0, 180.0)] * 2

    def find_nearest_site(y, x):
        return min(((y - sy) ** 2 + (x - sx) ** 2, site) for site, (sy, sx) in sites)[1]

    coord_schema = "latitude double, longitude double"
    result_df = nearest.with_nearest_site(
        local_table(spark, points, coord_schema),
        local_table(
            spark,
            [(site, *coords) for site, coords in sites],
            f"site_id bigint, {coord_schema}",
        ),
    )
    assert values(result_df) == sorted(
        (*point, find_nearest_site(*point)) for point in points
    )


def test_sampling_is_unbiased_for_duplicates_and_order_independent(spark):
    rows = [(group, max(n, 300)) for group in range(30) for n in range(1, 901)] + [
        (99, 1)
    ] * 3
    df = local_table(spark, rows, "group int, number int")
    sample = values(sample_per_group(df, "group", 60))
    assert sample == values(sample_per_group(df.repartition(5), "group", 60))
    assert Counter((group, size) for group, _, size in sample) == {
        **{(group, 900): 60 for group in range(30)},
        (99, 3): 3,
    }
    assert sum(number == 300 for _, number, _ in sample) / 1800 == pytest.approx(
        1 / 3, abs=0.04
    )
    assert max(count for row, count in Counter(sample).items() if row[1] > 300) == 1
