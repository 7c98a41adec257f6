"""Tests for the language and quality models: numerical correctness and held-out accuracy."""

import itertools
import random

import numpy as np
import pytest

from civiclake.llm.crf import LineCrf
from civiclake.llm.gru import PADDING, ByteGru
from civiclake.llm.language import fit_language_model, identify_languages
from civiclake.llm.quality import fit_quality_model, score_quality
from civiclake.llm.samples import sample_training_examples
from civiclake.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import executed_plan, values

LANGUAGES = list(SYLLABLES)


def assert_gradients(parameters, gradients, loss):
    """Assert that each gradient matches central finite differences along a random direction."""
    rng = np.random.default_rng(0)
    for array, gradient in zip(parameters, gradients, strict=True):
        delta = 1e-6 * rng.normal(size=array.shape)
        array += delta
        loss_plus = loss()
        array -= 2 * delta
        loss_minus = loss()
        array += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def low_quality_text(num_words, seed):
    """Generate synthetic low-quality text."""
    tokens = words(num_words, seed)
    repeated = " ".join(tokens[:1] * num_words)
    return [
        "$$$ ".join(tokens),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        repeated,
    ][seed % 4]


def labels_table(spark, rows):
    return local_table(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (key, random_text(60, key, LANGUAGES[key % 3]), LANGUAGES[key % 3])
        for key in range(90)
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, "123", "digits"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows)), steps=60
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(1)
    good_texts = [random_text(rng.randint(3, 150), key) for key in range(300)]
    bad_texts = [
        "\n".join(low_quality_text(20, key + 4 * line) for line in range(1 + key % 5))
        for key in range(100)
    ]
    labels = [(key, int(key < 300)) for key in range(400)]
    labels += [(0, 1), (1, 0), (2, None), (None, 0), (9_999, 0)]
    docs = with_conflicting_columns(documents(spark, enumerate(good_texts + bad_texts)))
    return fit_quality_model(
        docs, with_conflicting_columns(labels_table(spark, labels)), steps=150
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(classes=3, hidden=5, random=rng)
    for name, array in vars(network).items():
        setattr(network, name, array.astype(np.float64))
    symbols = rng.integers(97, 103, (9, 4))
    labels = np.array([0, 2, 1, 2])
    symbols[5:, 1] = PADDING

    def loss():
        true_class_probs = network.probabilities(symbols)[:, labels, np.arange(4)]
        return -np.log(true_class_probs[symbols != PADDING]).mean()

    assert_gradients(network.parameters(), network.gradients(symbols, labels), loss)
    unpadded_probs = network.probabilities(symbols[:5, 1:2])
    assert network.probabilities(symbols)[:5, :, 1:2] == pytest.approx(unpadded_probs)


def test_identifies_language_of_held_out_texts(spark, language_model):
    rows = [
        (key, random_text(12, -key, LANGUAGES[key % 3]), LANGUAGES[key % 3])
        for key in range(1, 200)
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), language_model
    )
    assert language_model.languages == tuple(LANGUAGES)
    assert predictions_df.filter(
        "lang_pred != lang OR score NOT BETWEEN 0.5 AND 1"
    ).isEmpty()


def test_language_id_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    bilingual_text = random_text(3_000, 1, "aa") + "\n" + random_text(9_000, 2, "bb")
    texts = [bilingual_text, None, "", " \n", "12 + 34", "\U0001f600"]
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), language_model
    )
    first, *rest = values(predictions_df, "doc_id", "lang_pred", "score")
    assert first == (0, "bb", pytest.approx(0.78, abs=0.05))
    assert rest == [(key, "und", 0) for key in range(1, 6)]
    assert (
        executed_plan(predictions_df.filter("score > 0.5")).count("ArrowEvalPython")
        == 1
    )


def test_language_model_handles_single_language_and_empty_training_set(spark):
    docs = documents(spark, [(1, "abc", "aa"), (1, "abc", "aa"), (None, "xyz", None)])
    assert (
        values(identify_languages(docs, fit_language_model(docs)), "lang_pred")
        == ["aa"] * 3
    )
    untrained_model = fit_language_model(docs.limit(0))
    assert values(identify_languages(docs, untrained_model), "lang_pred") == ["und"] * 3
    assert identify_languages(docs.limit(0), untrained_model).isEmpty()


def test_training_sample_respects_limits_and_keeps_rare_labels(spark):
    rows = [(f"{key:010}", "common") for key in range(500)]
    rows += [("rare", "rare"), ("x" * 999, "huge")]
    examples_df = local_table(spark, rows * 2, "text string, label string")
    sampled_labels = values(
        sample_training_examples(examples_df, 30, 104, per_label=20), "label"
    )
    assert sampled_labels == ["common"] * 10 + ["rare"]
    assert sample_training_examples(examples_df, 30, 10**6).count() == 30


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    model = LineCrf(features=3)
    model.weights += rng.normal(size=(3, 3))
    model.transitions += rng.normal(size=(2, 2))
    features = rng.normal(size=(10, 3))
    labels = rng.integers(2, size=10)
    is_first = np.isin(np.arange(10), [0, 1, 4])
    all_paths = np.array(list(itertools.product([0, 1], repeat=10)))

    def score_paths(paths):
        transition_scores = (
            model.transitions[np.roll(paths, 1, axis=-1), paths] * ~is_first
        )
        return paths @ model.emissions(features, is_first) + transition_scores.sum(
            axis=-1
        )

    def loss():
        return (np.log(np.exp(score_paths(all_paths)).sum()) - score_paths(labels)) / 10

    weights = np.exp(score_paths(all_paths))
    marginals, _ = model.marginals(features, is_first)
    assert marginals == pytest.approx(weights @ all_paths / weights.sum())
    assert_gradients(
        model.parameters(), model.gradients(features, is_first, labels), loss
    )


def test_predicts_quality_of_held_out_texts(spark, quality_model):
    rows = [
        (n, random_text(10 + n, -n) if n % 5 else low_quality_text(30, 999 + n))
        for n in range(1, 200)
    ]
    scores_df = score_quality(
        with_conflicting_columns(documents(spark, rows)), quality_model
    )
    assert all(
        (score >= 0.3) == bool(key % 5)
        for key, score in values(scores_df, "doc_id", "score")
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, quality_model):
    lines = [
        *random_text(63, "a").split("\n"),
        low_quality_text(40, 0),
        low_quality_text(40, 4),
        *random_text(42, "b").split("\n"),
    ]
    (row,) = score_quality(
        documents(spark, [(1, "\n\n".join(lines))]), quality_model
    ).collect()
    assert [round(score) for score in row.line_scores] == [1, 1, 1, 0, 0, 1, 1]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_quality_model_handles_edge_case_texts_and_empty_labels(spark, quality_model):
    docs = documents(
        spark,
        [*enumerate([*EDGE_CASE_TEXTS, "a\n" * 100_000]), (None, "a"), (None, "a")],
    )
    scores = [
        score
        for _, score in values(score_quality(docs, quality_model), "doc_id", "score")
    ]
    assert scores[:3] == [0, 0, 0] and scores[-1] == scores[-2]
    assert all(0 <= score <= 1 for score in scores)
    untrained_model = fit_quality_model(docs, labels_table(spark, []))
    assert set(values(score_quality(docs, untrained_model), "score")) == {0, 0.5}
    assert score_quality(docs.limit(0), untrained_model).isEmpty()
