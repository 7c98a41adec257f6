"""Tests for raking to multiple margins and sampling with the calibrated probabilities."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.llm import mixing
from civiclake.llm.mixing import Margin, lexical_topic, mix_documents, word_count
from civiclake.sources.tables import local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import executed_plan, values

SOURCES = ["web", "books", None]
LANGUAGES = ["aa", "bb"]
MARGINS = [
    Margin("source", {"web": 5, "books": 3, None: 2, "absent": 9}),
    Margin("lang", exponent=0),
    Margin("topic", exponent=0.5),
]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents with correlated source, language and topic, and token counts per cell."""
    rng = np.random.default_rng(1)
    source = rng.choice(3, 30_000, p=[0.7, 0.2, 0.1])
    language = (rng.random(30_000) < 0.2 + 0.2 * source).astype(int)
    topic = rng.binomial(3, 0.3 + 0.2 * language)
    token_counts = rng.integers(1, 200, 30_000)
    cell_totals = np.zeros((3, 2, 4))
    np.add.at(cell_totals, (source, language, topic), token_counts)
    columns = (
        np.array(SOURCES)[source],
        np.array(LANGUAGES)[language],
        topic,
        token_counts,
    )
    rows = zip(range(30_000), *[column.tolist() for column in columns], strict=True)
    schema = "doc_id bigint, source string, lang string, topic int, n_tokens int"
    return local_table(spark, rows, schema), cell_totals


def test_probabilities_match_reference_raking_and_sample_meets_targets(corpus):
    docs, cell_totals = corpus
    mixed_df = mix_documents(docs, MARGINS, "n_tokens", fraction=0.2, tolerance=1e-8)

    fitted = cell_totals.copy()
    shares = [np.array([5, 3, 2]), np.ones(2), cell_totals.sum(axis=(0, 1)) ** 0.5]
    for axis, share in list(enumerate(shares)) * 100:
        totals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            0.2
            * cell_totals.sum()
            * (share / share.sum()).reshape(totals.shape)
            / totals
        )
    actual = set(values(mixed_df, "source", "lang", "topic", "probability"))
    for source, language, topic, probability in actual:
        cell = SOURCES.index(source), LANGUAGES.index(language), topic
        assert probability == pytest.approx(fitted[cell] / cell_totals[cell], rel=1e-5)
    sampled_tokens = dict(
        mixed_df.filter("kept").groupBy("source").sum("n_tokens").collect()
    )
    assert [
        sampled_tokens[source] / cell_totals.sum() for source in SOURCES
    ] == pytest.approx([0.1, 0.06, 0.04], rel=0.06)
    assert not re.search("Python|Arrow|hashpartitioning", executed_plan(mixed_df))


def test_join_based_raking_matches_single_task_raking(corpus, monkeypatch, at_scale):
    def compute_probabilities():
        mixed_df = mix_documents(
            corpus[0].limit(300), MARGINS[:2], "n_tokens", 0.2, tolerance=2e-3
        )
        return [
            probability for _, probability in values(mixed_df, "doc_id", "probability")
        ]

    single_task_probs = compute_probabilities()
    monkeypatch.setattr(mixing, "SINGLE_TASK_CELLS", 0)
    assert compute_probabilities() == pytest.approx(single_task_probs, abs=2e-3)


def test_underrepresented_values_are_fully_sampled_and_unlisted_values_are_dropped(
    corpus,
):
    mixed_df = mix_documents(
        corpus[0], [Margin("source", {"books": 9, "web": 1})], "n_tokens", 0.7
    )
    probs_by_source = dict(set(values(mixed_df, "source", "probability")))
    assert probs_by_source == {"books": 1, "web": pytest.approx(0.1, abs=0.01), None: 0}
    assert mixed_df.filter(
        "kept != (probability = 1) AND probability IN (0, 1)"
    ).isEmpty()


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "abcdefg"),
        *[(9, "abcdefg x", "aa", "web")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    margins = [Margin("source"), Margin("lang"), Margin(lexical_topic())]
    mixed_df = mix_documents(docs, margins, word_count(), 0.5)
    assert mixed_df.columns == docs.columns
    assert values(mixed_df, "probability") == pytest.approx([0.5] * len(rows))
    assert len(set(values(mixed_df.filter("doc_id = 9"), "kept"))) == 1
    assert mix_documents(docs.limit(0), margins, word_count(), 0.5).isEmpty()
    assert (
        mix_documents(docs, [Margin("source", {})], F.lit(None), 1)
        .filter("kept")
        .isEmpty()
    )
