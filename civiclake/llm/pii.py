"""Detect personal data (PII) using weak supervision, without hand-labelled spans.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts how
often each vote pattern occurs, and expectation-maximisation estimates each labeler's reliability
from those counts. The resulting soft labels train a span classifier that also uses the span's shape
and adjacent words as features. See Ratner et al., "Data programming", NeurIPS 2016.

Spans that match the base rules for email addresses, IP addresses, card and phone numbers are
always reported. The classifier only adds further spans.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civiclake.llm.arrays import limit_arrow_batch_size, map_texts, iter_slices
from civiclake.llm.learning import minimise, sigmoid
from civiclake.llm.pii_labelers import LABELERS
from civiclake.llm.pii_spans import (
    KINDS,
    Candidate,
    Span,
    find_base_spans,
    find_candidates,
)
from civiclake.llm.samples import sample_round_robin
from civiclake.sources.scratch import materialize

_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, is_base boolean, probability double>>"
_SPAN_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.float64())

_FEATURE_SLOTS = 2**14
_FEATURES_PER_SPAN = 5
# Strength of each labeler's prior, as a pseudo-count of hand-verified votes.
_PRIOR_VOTES = 20
_REGULARISATION = 0.02


@dataclass(frozen=True)
class PiiModel:
    """Labeler reliabilities indexed by `[kind, labeler]`, and the span classifier's weights."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probabilities(
        self, kinds: np.ndarray, votes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each candidate is PII."""
        vote_logits = (self.vote_weights[kinds] * votes).sum(axis=1)
        return sigmoid(vote_logits + self.feature_weights[features].sum(axis=1))

    def spans(self, texts: pa.Array, threshold: float) -> dict[int, list[Span]]:
        """Map each row index to its spans, sorted by start then kind, omitting rows with none."""
        spans_by_row = defaultdict(list)
        for row, span in find_base_spans(texts):
            spans_by_row[row].append(span)
        candidates = list(find_candidates(texts))
        probs = self.probabilities(
            *_featurise_candidates([candidate for _, candidate in candidates])
        )
        for (row, (kind, start, value, *_)), prob in zip(
            candidates, probs.tolist(), strict=True
        ):
            if prob >= threshold:
                spans_by_row[row].append(
                    Span(kind, start, start + len(value), False, prob)
                )
        return {
            row: _drop_overlapping_spans(spans)
            for row, spans in sorted(spans_by_row.items())
        }


def fit_pii_model(
    docs: DataFrame, examples_per_pattern: int = 200, max_examples: int = 100_000
) -> PiiModel:
    """Estimate labeler reliabilities from all texts, then train the classifier on a sample of at
    most `examples_per_pattern` distinct examples per vote pattern and `max_examples` in total.

    For kinds with no candidates in the corpus, the labelers keep their prior reliabilities.
    """
    schema = "kind bigint, votes array<bigint>, features array<bigint>"
    votes_df = materialize(
        limit_arrow_batch_size(docs).select("text").mapInArrow(_apply_labelers, schema)
    )
    # Safe to collect: unlike candidates, vote patterns are bounded by the number of labelers.
    patterns = (
        votes_df.groupBy("kind", "votes").count().orderBy("kind", "votes").toArrow()
    )
    counts = patterns["count"].to_numpy()
    reliabilities = estimate_reliabilities(*_extract_kinds_and_votes(patterns), counts)

    sample_df = sample_round_robin(
        votes_df, ["kind", "votes"], "features", examples_per_pattern, max_examples
    )
    examples = sample_df.toArrow()
    features = _to_matrix(examples["features"], _FEATURES_PER_SPAN)
    return _train_classifier(
        reliabilities, *_extract_kinds_and_votes(examples), features
    )


def find_personal_data(
    docs: DataFrame, model: PiiModel, threshold: float = 0.6
) -> DataFrame:
    """Add or replace the `spans` column. Each span has `kind`, `start` and `end` (in code points),
    `is_base` and `probability`, and spans are sorted by start then kind.

    Base spans of different kinds may overlap. Classifier spans never overlap another span:
    conflicts between them are resolved by highest probability, then earliest start. Only `text` is
    read, without truncation, so every row gets a result regardless of its other columns. Null or
    empty text has no spans.
    """
    spans = map_texts(docs, partial(_detect_spans, model, threshold), _SPANS_SCHEMA)
    return docs.withColumn("spans", spans)


def redact_personal_data(
    docs: DataFrame, model: PiiModel, threshold: float = 0.6
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. All rows and other columns are
    preserved, and text without spans is unchanged, including null and empty text.
    """
    return docs.withColumn(
        "text", map_texts(docs, partial(_redact, model, threshold), "string")
    )


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> np.ndarray:
    """Estimate each labeler's accuracy per kind by expectation-maximisation over vote pattern
    counts. Assumes that labelers make independent errors and are no worse than chance.
    """
    priors = np.tile([labeler.prior for labeler in LABELERS], (len(KINDS), 1))
    counts_by_kind = np.eye(len(KINDS))[kinds].T * counts
    total_votes = counts_by_kind @ np.abs(votes) + _PRIOR_VOTES
    reliabilities = priors
    for _ in range(max_steps):
        pii_probs = _posteriors(reliabilities, kinds, votes)[:, None]
        correct_votes = counts_by_kind @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        updated = np.clip(
            (correct_votes + _PRIOR_VOTES * priors) / total_votes, 0.5, 0.99
        )
        reliabilities, max_delta = updated, np.abs(updated - reliabilities).max()
        if max_delta < 1e-7:
            break
    return reliabilities


def _posteriors(
    reliabilities: np.ndarray, kinds: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    return sigmoid((_log_odds(reliabilities)[kinds] * votes).sum(axis=1))


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _train_classifier(
    reliabilities: np.ndarray,
    kinds: np.ndarray,
    votes: np.ndarray,
    features: np.ndarray,
) -> PiiModel:
    """Fit a logistic regression to the soft labels, initialised from the weighted vote.

    Candidates with no positive votes serve as negative examples. Every vote pattern has equal
    total weight, so that these negatives do not dominate rare patterns.
    """
    targets = _posteriors(reliabilities, kinds, votes) * (votes > 0).any(axis=1)
    patterns = np.column_stack([kinds, votes])
    _, pattern_idx, counts = np.unique(
        patterns, axis=0, return_inverse=True, return_counts=True
    )
    initial_weights = _log_odds(reliabilities)
    model = PiiModel(reliabilities, initial_weights.copy(), np.zeros(_FEATURE_SLOTS))
    kind_one_hot = np.eye(len(KINDS))[kinds].T

    def compute_gradients() -> list[np.ndarray]:
        errors = (model.probabilities(kinds, votes, features) - targets) / counts[
            pattern_idx
        ]
        feature_gradients = np.bincount(
            features.ravel(), errors.repeat(features.shape[1]), _FEATURE_SLOTS
        )
        return [
            kind_one_hot @ (votes * errors[:, None])
            + _REGULARISATION * (model.vote_weights - initial_weights),
            feature_gradients + _REGULARISATION * model.feature_weights,
        ]

    minimise(
        [model.vote_weights, model.feature_weights],
        compute_gradients,
        steps=300,
        rate=0.05,
    )
    return model


def _apply_labelers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        if candidates := [candidate for _, candidate in find_candidates(texts)]:
            kinds, votes, features = _featurise_candidates(candidates)
            yield pa.record_batch(
                {"kind": kinds, "votes": list(votes), "features": list(features)}
            )


def _featurise_candidates(
    candidates: list[Candidate],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds = [KINDS.index(candidate.kind) for candidate in candidates]
    votes = [
        labeler.vote(candidate) for candidate in candidates for labeler in LABELERS
    ]
    features = [slot for candidate in candidates for slot in _hash_features(candidate)]
    return (
        np.array(kinds, np.int64),
        np.array(votes, np.int64).reshape(-1, len(LABELERS)),
        np.array(features, np.int64).reshape(-1, _FEATURES_PER_SPAN),
    )


def _hash_features(candidate: Candidate) -> Iterator[int]:
    """Yield hashed features: the kind alone and crossed with shape, length and adjacent words."""
    shape = re.sub(r"\d+", "9", re.sub(r"\w*[^\W\d]\w*", "a", candidate.value[:64]))
    length_bucket = len(candidate.value).bit_length()
    features = (
        "",
        shape,
        length_bucket,
        candidate.before.split()[-1:],
        candidate.after.split()[:1],
    )
    for index, feature in enumerate(features):
        yield zlib.crc32(
            f"{candidate.kind} {index} {feature}".encode()
        ) % _FEATURE_SLOTS


def _extract_kinds_and_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["kind"].to_numpy(), _to_matrix(table["votes"], len(LABELERS))


def _to_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().reshape(-1, width)


def _drop_overlapping_spans(spans: list[Span]) -> list[Span]:
    is_covered = np.zeros(max(span.end for span in spans), bool)
    selected_spans = []
    for span in sorted(
        spans, key=lambda span: (not span.is_base, -span.probability, span.start)
    ):
        if span.is_base or not is_covered[span.start : span.end].any():
            is_covered[span.start : span.end] = True
            selected_spans.append(span)
    return sorted(selected_spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _detect_spans(model: PiiModel, threshold: float, texts: pa.Array) -> pa.Array:
    spans_by_row = model.spans(texts, threshold)
    span_type = pa.struct(zip(Span._fields, _SPAN_TYPES, strict=True))
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], pa.list_(span_type)
    )


def _redact(model: PiiModel, threshold: float, texts: pa.Array) -> pa.Array:
    spans_by_row = model.spans(texts, threshold)
    redacted = []
    for row, spans in spans_by_row.items():
        text, segments, cursor = texts[row].as_py(), [], 0
        for span in spans:
            if span.start >= cursor:
                segments += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        redacted.append("".join([*segments, text[cursor:]]))
    has_pii = np.isin(np.arange(len(texts)), list(spans_by_row))
    return pc.replace_with_mask(texts, has_pii, pa.array(redacted, texts.type))
