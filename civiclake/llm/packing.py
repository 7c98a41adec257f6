"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

Documents are tokenised once and materialised. Only their token counts and curve keys are
range-sorted, giving each document an offset in a global token stream that is then split into
sequences. As a result, only the last sequence is padded, and the output does not depend on the
input partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    pack_binary_column,
    unpack_binary_column,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from civiclake.llm.hilbert import compute_curve_keys
from civiclake.llm.rows import (
    select_id_and_text,
    estimate_text_partitions,
    with_exclusive_prefix_sum,
)
from civiclake.llm.tokens import (
    ENCODE_BYTES,
    ID_TYPE,
    TASK_TEXT_BYTES,
    Encoder,
    Vocabulary,
)
from civiclake.sources.scratch import materialize

_ENCODED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, curve_key bigint, ids binary"
)


def pack_along_curve(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 1024,
    dimensions: int = 4,
) -> DataFrame:
    """Order documents along a Hilbert curve and split them into pieces at sequence boundaries.

    Each piece has its token `ids`, their count `length`, and its document's `doc_id`, `doc_tokens`
    and `curve_key`. `start` is its token offset in the document, and `offset` is its token offset
    in sequence `sequence_id`.

    Every row is packed, even if its `doc_id` is null or duplicated. Null or empty text encodes to
    just the end token, and long text spans multiple sequences. Ties on the curve key are broken by
    `doc_id`, and a skewed key is spread across tasks. Other columns are ignored, and empty input
    produces no pieces.
    """
    if not 1 <= dimensions <= 8 or sequence_length < 1:
        raise ValueError(
            "packing needs 1 to 8 dimensions and a positive sequence length"
        )
    stored_as = vocabulary.storage_type()
    encode = partial(_encode, vocabulary, stored_as, dimensions)
    docs = limit_arrow_batch_size(select_id_and_text(docs))
    encoded = materialize(
        docs.coalesce(estimate_text_partitions(docs, TASK_TEXT_BYTES))
        .mapInArrow(encode, _ENCODED_SCHEMA)
        .withColumns(
            {"digest": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        )
    )
    sort_columns = ["curve_key", "doc_id", "digest", "row"]
    doc_offsets = with_exclusive_prefix_sum(
        encoded.drop("ids"), sort_columns, "doc_tokens"
    ).select("row", "before")
    split = partial(_split_into_pieces, stored_as, sequence_length)
    return encoded.join(doc_offsets, "row").mapInArrow(split, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its padded `ids`, the unpadded token count `n_tokens`,
    and the `doc_ids` and `offsets` of its pieces, which a trainer uses to build attention masks.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, F.lit(sequence_length * ID_TYPE.itemsize), padding).alias(
            "ids"
        ),
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _encode(
    vocabulary: Vocabulary,
    stored_as: str,
    dimensions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        for rows in iter_slices(batch["text"], ENCODE_BYTES):
            texts = batch["text"][rows]
            ids, offsets = encoder.encode(texts)
            keys = [
                compute_curve_keys(texts[chunk], dimensions)
                for chunk in iter_slices(texts)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "curve_key": np.concatenate(keys),
                    "doc_tokens": np.diff(offsets),
                    "ids": pack_binary_column(ids.astype(stored_as), offsets),
                }
            )
    if encoder:
        encoder.close()


def _split_into_pieces(
    stored_as: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in iter_slices(batch["ids"])
    ):
        ids, offsets = unpack_binary_column(docs["ids"], stored_as)
        doc_starts = docs["before"].to_numpy()
        doc_ends = doc_starts + np.diff(offsets)
        piece_counts = (doc_ends - 1) // size - doc_starts // size + 1
        doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
        sequence_ids = concat_ranges(doc_starts // size, piece_counts)
        piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * size)
        piece_lengths = (
            np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * size) - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": piece_starts - doc_starts[doc_idx],
                "length": piece_lengths,
                "doc_tokens": docs["doc_tokens"].take(doc_idx),
                "sequence_id": sequence_ids,
                "offset": piece_starts % size,
                "curve_key": docs["curve_key"].take(doc_idx),
                "ids": pack_binary_column(
                    ids.astype(ID_TYPE), lengths_to_offsets(piece_lengths)
                ),
            }
        )
