"""Bounded, deterministic sampling for training small models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.lookups import Lookup
from civiclake.sources.scratch import materialize
from civiclake.sources.tables import local_table


def sample_uniform(
    df: DataFrame, key: str, size: int, row_count: int | None = None
) -> DataFrame:
    """Uniformly sample at most `size` of the `row_count` input rows. Keys must be unique."""
    row_count = df.count() if row_count is None else row_count
    return (
        df.filter(_passes_sample_prefilter(key, size, row_count))
        .orderBy(_hash_to_uniform(key), key)
        .limit(size)
    )


def sample_round_robin(
    df: DataFrame, group_cols: Sequence[str], key: str, per_group: int, size: int
) -> DataFrame:
    """Return at most `size` distinct rows in sampling order, with at most `per_group` per group.

    Groups are sampled round-robin so that rare groups are represented.
    """
    df = materialize(df.distinct())
    with_counts = Lookup(df.groupBy(*group_cols).count(), group_cols).join(df)
    rank_in_group = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(_hash_to_uniform(key))
    )
    return (
        with_counts.filter(_passes_sample_prefilter(key, per_group, F.col("count")))
        .withColumn("turn", rank_in_group)
        .filter(F.col("turn") <= per_group)
        .orderBy("turn", *group_cols)
        .limit(size)
    )


def sample_training_examples(
    examples: DataFrame, max_rows: int, max_bytes: int, per_label: int | None = None
) -> DataFrame:
    """Sample distinct (`text`, `label`) pairs within both limits, adding their hash as `draw`.

    The sample depends only on row content. Texts that exceed the remaining byte budget are skipped,
    never truncated. If `per_label` is set, labels are sampled round-robin with at most that many
    rows each.
    """
    text_bytes = F.octet_length("text")
    examples = examples.filter((text_bytes > 0) & F.col("label").isNotNull()).select(
        "text", "label", F.xxhash64("text", "label").alias("draw")
    )
    candidates = examples.select("label", "draw", text_bytes.alias("size"))
    if per_label:
        candidates = sample_round_robin(
            candidates, ["label"], "draw", per_label, max_rows
        )
    else:
        candidates = candidates.distinct().orderBy("draw").limit(max_rows)
    selected = []
    for candidate in candidates.collect():
        if candidate.size <= max_bytes:
            max_bytes -= candidate.size
            selected.append([candidate.draw])
    selected_hashes = local_table(examples.sparkSession, selected, "draw bigint")
    return examples.join(F.broadcast(selected_hashes), "draw", "semi").distinct()


def _hash_to_uniform(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53


def _passes_sample_prefilter(key: str, size: int, row_count: Column | int) -> Column:
    """Return a map-side filter that limits how many rows reach the final sampling task."""
    return _hash_to_uniform(key) * row_count < 1.5 * size + 100
