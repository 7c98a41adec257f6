"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.words import WORD_PATTERN
from civiclake.sources.tables import local_table
from tests.support import brute_force_components

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po de wa".split(),
    "bb": "schö ung ber tz ich en kä st lo ne".split(),
    "cc": "да ве ли ко му ры жа ту сё на".split(),
}

# Edge-case texts that the operators must accept.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b \U0001f600 \x00",
    "x" * 70_000,
    "12 34",
]


def words(num_words: int, seed: object, language: str = "aa") -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(num_words: int, seed: object, language: str = "aa") -> str:
    """Generate a text of random words, grouped into sentences and lines."""
    tokens = words(num_words, seed, language)
    sentences = [
        " ".join(tokens[i : i + 7]).capitalize() + "." for i in range(0, num_words, 7)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def split_words(text: str | None) -> list[str]:
    """Split a text into words using `WORD_PATTERN`."""
    return re.findall(WORD_PATTERN, text or "")


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` rows."""
    padded = [[*row, None, None][:4] for row in rows]
    df = local_table(
        spark, padded, "doc_id bigint, text string, lang string, source string"
    )
    return df.repartition(partitions).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create an embeddings DataFrame from `(vec_id, vector, label)` rows."""
    rows = [
        (key, None if vector is None else list(vector), label)
        for key, vector, label in rows
    ]
    df = local_table(spark, rows, "vec_id bigint, embedding array<float>, label int")
    return df.repartition(3)


def invalid_vectors(dimensions: int) -> list:
    """Return one example of each kind of vector that is invalid for similarity comparison."""
    ones = [1.0] * (dimensions - 1)
    return [
        None,
        [],
        [0.0] * dimensions,
        [None, *ones],
        [np.nan, *ones],
        [-np.inf, *ones],
        ones,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        "score spans kept probability lang_pred line_scores component_id n_links ids start offset "
        "row cell chunk node draw count part shard block before sketch size tokens target_shares"
    )
    conflicting_columns = {
        name: F.create_map(F.lit(name), F.lit(1)) for name in names.split()
    }
    return df.withColumns(conflicting_columns | {"dotted.name": F.lit(1)})


def brute_force_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, by brute force."""
    component_ids = {
        node: nodes[0] for nodes in brute_force_components(edges) for node in nodes
    }
    return {node_id: component_ids.get(node_id, node_id) for node_id in ids}
