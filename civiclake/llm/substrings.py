"""Cross-document substring deduplication by level-wise window doubling.

A window of words can occur in two documents only if both of its halves do. The first level looks up
every short window across the corpus. Each later level doubles the length, up to the full window
size, and checks only windows whose halves both matched. A chunk with no remaining candidates stops
looking up keys.

The texts are shuffled once, into chunks that every level rereads. Lower levels send a 32-bit hash
per window, since a collision there only adds a candidate. The last level sends 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    pack_binary_column,
    distinct,
    lengths_to_offsets,
    row_sums,
)
from civiclake.llm.exchange import LOOKUP_REQUEST_SCHEMA, Exchange, apply_with_responses
from civiclake.llm.rows import select_id_and_text, estimate_text_partitions
from civiclake.llm.words import Words

CHUNK_BYTES = 4 * 2**20

_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, the remaining `text`, `n_words` (the original word count) and `n_removed`.

    Words are compared without normalisation, ignoring the whitespace between them. `first_length`
    is the initial window length for doubling; it affects performance but not the result.

    Each input row produces one output row. Null texts stay null, and null or empty texts have zero
    words. Texts are never truncated. Rows with the same `doc_id` are not deduplicated against each
    other, and rows with a null `doc_id` are excluded from matching. Other columns are ignored.
    Empty input returns an empty result.
    """
    if min(window, first_length) < 1:
        raise ValueError("windows must have at least one word")
    docs = select_id_and_text(docs)
    n_chunks = estimate_text_partitions(docs, CHUNK_BYTES)
    # Salt with the partition id to avoid skew from heavily repeated ids.
    chunk_id = F.pmod(
        F.xxhash64("doc_id", F.octet_length("text"), F.spark_partition_id()), n_chunks
    )
    chunks = docs.withColumn("chunk", chunk_id)

    levels, length = [], first_length
    while length < window:
        levels.append(
            _Level(length, Exchange(n_chunks, _in_several_chunks, np.bool_, np.uint32))
        )
        length *= 2
    levels.append(
        _Level(window, Exchange(n_chunks, _has_smaller_id, np.bool_), is_last=True)
    )

    requests = chunks.groupBy("chunk").applyInArrow(
        lambda rows: _start_windows(levels[0], window, rows), LOOKUP_REQUEST_SCHEMA
    )
    for level, longer in pairwise(levels):
        extend = partial(_extend_windows, level, longer)
        requests = apply_with_responses(
            chunks, level.exchange.answer(requests), extend, LOOKUP_REQUEST_SCHEMA
        )
    last_level = levels[-1]
    return apply_with_responses(
        chunks,
        last_level.exchange.answer(requests),
        partial(_remove_covered_words, last_level),
        _RESULT_SCHEMA,
    )


class _Chunk:
    """A batch of documents and their words, sorted so that word indices are stable across levels."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["chunk"][0].as_py()
        self.words = Words.of(self.rows["text"])
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()

    def windows(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Return the distinct window hashes, and the hash index and `doc_id` of each window."""
        keys, key_indices = np.unique(
            self.words.window_hashes(starts, length), return_inverse=True
        )
        return keys, key_indices, self.doc_ids[self.words.owners[starts]]


@dataclass(frozen=True)
class _Level:
    """A matching pass for one window length. Window sets are boolean masks over start positions."""

    length: int
    exchange: Exchange
    is_last: bool = False

    def ask(self, chunk: _Chunk, candidates: np.ndarray) -> pa.Table:
        starts = np.flatnonzero(candidates)
        packed_mask = np.packbits(candidates).tobytes()
        if self.is_last:
            keys, key_indices, doc_ids = chunk.windows(starts, self.length)
            return self.exchange.ask(
                chunk.number,
                keys,
                _min_doc_id_by_key(key_indices, doc_ids),
                packed_mask,
            )
        keys = distinct(chunk.words.window_hashes(starts, self.length))
        return self.exchange.ask(chunk.number, keys, memo=packed_mask)

    def survivors(self, chunk: _Chunk, answers: pa.Table) -> np.ndarray:
        """Return a mask of the candidate windows that also occur in another document.

        At the last level, only documents with a smaller `doc_id` count.
        """
        in_other_chunk, packed_mask = self.exchange.read(answers)
        starts = np.flatnonzero(np.unpackbits(packed_mask))
        _, key_indices, doc_ids = chunk.windows(starts, self.length)
        is_local_duplicate = _has_smaller_id(key_indices, doc_ids)
        if not self.is_last:
            is_local_duplicate = (
                np.bincount(
                    key_indices[is_local_duplicate], minlength=len(in_other_chunk)
                )[key_indices]
                > 0
            )
        is_match = np.zeros(len(chunk.words), bool)
        is_match[starts] = in_other_chunk[key_indices] | is_local_duplicate
        return is_match


def _start_windows(level: _Level, window: int, rows: pa.Table) -> pa.Table:
    chunk = _Chunk(rows)
    is_eligible = chunk.rows["doc_id"].is_valid().to_numpy()
    is_eligible = is_eligible & (np.diff(chunk.words.offsets) >= window)
    has_full_window = chunk.words.remaining() >= level.length
    return level.ask(chunk, is_eligible[chunk.words.owners] & has_full_window)


def _extend_windows(
    level: _Level, longer: _Level, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    chunk = _Chunk(rows)
    first_half = level.survivors(chunk, answers)
    second_half = np.roll(first_half, level.length - longer.length)
    return longer.ask(
        chunk, first_half & second_half & (chunk.words.remaining() >= longer.length)
    )


def _remove_covered_words(level: _Level, rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Remove the words covered by duplicate windows, along with their trailing whitespace."""
    chunk = _Chunk(rows)
    words, texts = chunk.words, chunk.rows["text"]
    positions = np.arange(len(words))
    last_match_start = np.maximum.accumulate(
        np.where(level.survivors(chunk, answers), positions, -level.length)
    )
    removed = np.flatnonzero(positions - last_match_start < level.length)

    starts = words.starts[removed]
    next_starts = np.append(words.starts, len(words.data))[removed + 1]
    ends = np.minimum(next_starts, words.bounds[words.owners[removed] + 1])
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_offsets = np.searchsorted(removed, words.offsets)
    sizes = np.diff(words.bounds) - row_sums(ends - starts, removed_offsets)
    remaining_texts = pack_binary_column(
        words.data[keep_mask], lengths_to_offsets(sizes)
    ).view(pa.string())
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"],
            "text": pc.if_else(texts.is_valid(), remaining_texts, None),
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(removed_offsets),
        }
    )


def _in_several_chunks(key: np.ndarray, _: np.ndarray) -> np.ndarray:
    return np.bincount(key)[key] > 1


def _has_smaller_id(key: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    return _min_doc_id_by_key(key, doc_ids)[key] < doc_ids


def _min_doc_id_by_key(key: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(key.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, key, doc_ids)
    return min_doc_ids
