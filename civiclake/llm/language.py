"""Language identification with a bidirectional byte-level GRU over the full text of each document.

The network is trained on a bounded sample. At inference, tasks split each text into consecutive
windows, classify every byte and mean-pool the probabilities per document. No text is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    row_sums,
)
from civiclake.llm.gru import PADDING, ByteGru
from civiclake.llm.learning import minimise
from civiclake.llm.samples import sample_training_examples

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOW_BYTES = 64
_TRAINING_BATCH_SIZE = 96
# Windows per batch, sized so that the hidden states fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its class labels."""

    languages: tuple[str, ...]
    network: ByteGru

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most probable language and its mean-pooled probability."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        if self.languages and has_letter.true_count:
            rows = np.flatnonzero(has_letter)
            pooled = self._pool(*flatten_bytes(texts.take(rows)))
            label_ids[rows], scores[rows] = pooled.argmax(axis=1), pooled.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels[label_ids], scores], ["lang_pred", "score"]
        )

    def _pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts = -(-np.diff(offsets) // _WINDOW_BYTES)
        starts = np.repeat(offsets[:-1], counts) + _WINDOW_BYTES * concat_ranges(
            0, counts
        )
        ends = np.repeat(offsets[1:], counts)
        batches = [
            slice(start, start + _INFERENCE_BATCH_SIZE)
            for start in range(0, len(starts), _INFERENCE_BATCH_SIZE)
        ]
        window_sums = [
            self.network.probabilities(_windows(data, starts[batch], ends[batch]))
            .sum(axis=0)
            .T
            for batch in batches
        ]
        doc_sums = row_sums(
            np.concatenate(window_sums), lengths_to_offsets(counts), np.float64
        )
        return doc_sums / doc_sums.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1_000,
    max_docs: int = 50_000,
    max_bytes: int = 16 * 2**20,
    hidden_size: int = 16,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on a sample of the `text` and `lang` columns.

    The sample is capped by `docs_per_language`, `max_docs` and `max_bytes`. Rows with no language
    or no letters are ignored, and duplicate rows count once. Training samples all languages with
    equal probability. With no training data, the model predicts `und` for every text.
    """
    examples_df = docs.select("text", F.col("lang").cast("string").alias("label"))
    examples_df = examples_df.filter(F.col("text").rlike(_LETTER))
    sample = sample_training_examples(
        examples_df, max_docs, max_bytes, docs_per_language
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    languages, class_counts = np.unique(sample["label"].to_numpy(), return_counts=True)
    class_offsets, (data, offsets) = lengths_to_offsets(class_counts), flatten_bytes(
        sample["text"]
    )
    rng = np.random.default_rng(seed)
    network = ByteGru(len(languages), hidden_size, rng)

    def compute_batch_gradients() -> list[np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        rows = rng.integers(class_offsets[labels], class_offsets[labels + 1])
        starts = rng.integers(offsets[rows], offsets[rows + 1])
        return network.gradients(_windows(data, starts, offsets[rows + 1]), labels)

    if len(languages) > 1:
        minimise(network.parameters(), compute_batch_gradients, steps, rate=0.03)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1), replacing any existing columns with those names.

    Predictions use only the full `text` value, so every row gets a result regardless of its other
    columns. Text that is null or has no letters is labelled `und` with score 0. Ties are broken
    alphabetically by language.
    """
    prediction = map_texts(docs, model.predict, "lang_pred string, score double")
    return docs.withColumn("score", prediction).withColumns(
        {"lang_pred": F.col("score.lang_pred"), "score": F.col("score.score")}
    )


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    positions = starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )
