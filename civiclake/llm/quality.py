"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

The CRF is trained on a bounded sample of labelled documents, with each line inheriting its
document's label. A document's score is the length-weighted mean of the probability that each of its
lines is good.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    ArrowColumn,
    flatten_bytes,
    mix64,
    map_texts,
    owners,
    row_sums,
    run_start_mask,
    iter_slices,
)
from civiclake.llm.crf import LineCrf
from civiclake.llm.learning import minimise
from civiclake.llm.samples import sample_uniform, sample_training_examples
from civiclake.llm.words import Words

# ASCII character classes whose proportions are line features. All other bytes form one more class.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_KIND_OF_BYTE = sum(
    class_id * np.isin(np.arange(256), list(characters.encode()))
    for class_id, characters in enumerate(_CHARACTER_KINDS, start=1)
)

_LINES_PER_STEP = 4_096
_REGULARISATION = 1e-5


@dataclass(frozen=True)
class Lines:
    """The document index, length and features of each non-blank line in a batch of texts."""

    owners: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> "Lines":
        """Extract length, character class, repetition and final punctuation features per line."""
        data, bounds = flatten_bytes(texts)
        line_bounds = np.union1d(bounds, np.flatnonzero(data == ord("\n")) + 1)
        words = Words(data, line_bounds)
        non_blank = np.flatnonzero(np.diff(words.offsets))
        first_word = words.offsets[non_blank]
        n_words = np.diff(words.offsets)[non_blank]
        ends = words.ends[first_word + n_words - 1]
        lengths = ends - words.starts[first_word]
        doc_indices = np.searchsorted(bounds, ends) - 1

        n_classes = len(_CHARACTER_KINDS) + 1
        class_counts = np.bincount(
            owners(line_bounds) * n_classes + _KIND_OF_BYTE[data],
            minlength=len(line_bounds) * n_classes,
        )
        class_ratios = (
            class_counts.reshape(-1, n_classes)[non_blank]
            / np.diff(line_bounds)[non_blank, None]
        )
        word_keys = words.hashes + mix64(words.owners)
        prev_keys = np.roll(word_keys, 1) * ~run_start_mask(words.owners)
        repeat_masks = [
            word_keys == prev_keys,
            _is_duplicated(word_keys),
            _is_duplicated(word_keys + mix64(prev_keys)),
        ]
        word_bytes = row_sums(words.ends - words.starts, words.offsets)[non_blank]
        features = np.column_stack(
            [
                np.ones(len(non_blank)),
                np.sqrt(class_ratios),
                *[
                    row_sums(mask, words.offsets)[non_blank] / n_words
                    for mask in repeat_masks
                ],
                np.minimum(word_bytes / n_words / 10, 3),
                data[ends - 1] == ord("."),
                _is_duplicated(
                    words.window_hashes(first_word, n_words) + mix64(doc_indices)
                ),
            ]
        ).astype(np.float32)
        # Add length interaction terms, since the features are more informative for longer lines.
        length_weight = np.minimum(np.log(n_words, dtype=np.float32) / 4, 1.5)[:, None]
        return cls(
            doc_indices, lengths, np.hstack([features, features * length_weight])
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 6_000,
    max_bytes: int = 24 * 2**20,
    steps: int = 400,
    seed: int = 0,
) -> LineCrf:
    """Train the CRF on a sample of the documents that have a `quality` of 0 or 1 in `labels`.

    The sample is bounded by `max_docs` and `max_bytes`. Null labels, conflicting labels and labels
    with no matching document are ignored, and duplicates count once. With no training data, the
    model gives every line a probability of 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    valid_labels = F.broadcast(sample_uniform(valid_labels, "doc_id", max_docs))
    examples = docs.select("doc_id", "text").join(valid_labels, "doc_id")
    sample = (
        sample_training_examples(examples, max_docs, max_bytes)
        .toArrow()
        .sort_by("draw")
    )
    rng = np.random.default_rng(seed)
    features, is_chain_start, line_labels = _build_training_chains(sample, rng)
    model = LineCrf(features.shape[1])

    def compute_gradients() -> list[np.ndarray]:
        batch_size = min(len(is_chain_start), _LINES_PER_STEP)
        indices = (rng.integers(len(is_chain_start)) + np.arange(batch_size)) % len(
            is_chain_start
        )
        start_mask = is_chain_start[indices] | (np.arange(batch_size) == 0)
        loss_grads = model.gradients(
            features[indices], start_mask, line_labels[indices]
        )
        l2_grads = [_REGULARISATION * param for param in model.parameters()]
        return [
            loss_grad + l2_grad
            for loss_grad, l2_grad in zip(loss_grads, l2_grads, strict=True)
        ]

    if len(is_chain_start):
        minimise(model.parameters(), compute_gradients, steps, rate=0.2)
    return model


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Add `score` in [0, 1] and `line_scores`, the probability that each non-blank line is good.

    Existing columns with these names are replaced. Only `text` is read, without truncation, so every
    row is scored regardless of its other columns. Null, empty and blank texts score 0.
    """
    scores = map_texts(
        docs, partial(_score, model), "score double, line_scores array<double>"
    )
    return docs.withColumn("score", scores).withColumns(
        {"score": F.col("score.score"), "line_scores": F.col("score.line_scores")}
    )


def _build_training_chains(
    sample: pa.Table, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the features, chain start mask and labels of the lines in the sample.

    A random half of the documents are appended to the previous chain. Otherwise no chain would
    contain a label change, and the CRF could not learn that a good document may contain bad lines.
    """
    batches = []
    for batch_slice in list(iter_slices(sample["text"])) or [slice(0)]:
        lines = Lines.of(sample["text"][batch_slice])
        labels = sample["label"][batch_slice].to_numpy()
        is_chain_start = (
            run_start_mask(lines.owners) & (rng.random(len(labels)) < 0.5)[lines.owners]
        )
        batches.append((lines.features, is_chain_start, labels[lines.owners]))
    return [np.concatenate(column) for column in zip(*batches, strict=True)]


def _score(model: LineCrf, texts: pa.Array) -> pa.StructArray:
    lines = Lines.of(texts)
    good_probs, _ = model.marginals(lines.features, run_start_mask(lines.owners))
    offsets = np.searchsorted(lines.owners, np.arange(len(texts) + 1))
    good_bytes = row_sums(good_probs * lines.lengths, offsets, np.float64)
    scores = good_bytes / np.maximum(row_sums(lines.lengths, offsets), 1)
    line_scores = pa.ListArray.from_arrays(offsets.astype(np.int32), good_probs)
    return pa.StructArray.from_arrays([scores, line_scores], ["score", "line_scores"])


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
