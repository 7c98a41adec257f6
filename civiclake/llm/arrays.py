"""NumPy views of Arrow columns, for vectorised batch processing instead of row-by-row work.

Variable-length rows are stored as a flat array plus `offsets`: row i is `offsets[i]:offsets[i+1]`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays are several times larger than the input text, so batches are sliced to this size.
SLICE_BYTES = 2**20
# Spark's default batch size is 64 MB, and several copies are held outside its managed heap.
BATCH_BYTES = 4 * 2**20

_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrowColumn = pa.Array | pa.ChunkedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row's elements, returning zero for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * run_start_mask(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For hashes, sorting is several times faster than `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def flatten_bytes(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(pa.scalar("", column.type))
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = column.buffers()
    offset_dtype = (
        np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, offset_dtype)[column.offset :][
        : len(column) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_binary_column(
    column: ArrowColumn, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of `dtype` values and its row offsets."""
    data, offsets = flatten_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a binary column; the inverse of `unpack_binary_column`."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def iter_slices(column: ArrowColumn, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary column into slices of whole rows, about `slice_bytes` each."""
    starts = flatten_bytes(column)[1][:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // slice_bytes)).tolist(),
        len(column),
    ]
    return map(slice, boundaries, boundaries[1:])


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless already configured, and return `df` unchanged."""
    if df.sparkSession.conf.get(_BATCH_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_CONFIG_KEY, BATCH_BYTES)
    return df


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the `text` column with an Arrow UDF that processes each batch in slices."""

    @F.arrow_udf(schema)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not rerun it for each filter on its result.
    return apply.asNondeterministic()(
        limit_arrow_batch_size(docs)["text"].cast("string")
    )
