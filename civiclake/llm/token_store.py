"""Token ids as raw binary shards, with a minimal perfect hash index for access by `doc_id`.

A store is a directory of little-endian files that tasks write and read directly:

    shard-N.ids     only the token ids of a range of documents, in ascending `doc_id` order
    shard-N.keys    the `doc_id` of each of those documents, as 64-bit integers
    index-N.mph     for the keys that hash to partition N: the pilots, then one slot per key
    _manifest.json  the id type and the size of each shard and index partition; written last

A slot holds a fingerprint of its key and the shard, offset and length of the token ids. Fetching
one document takes three small reads, regardless of the size of the store.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    pack_binary_column,
    limit_arrow_batch_size,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from civiclake.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from civiclake.llm.rows import (
    select_id_and_text,
    deduplicate_by_key,
    estimate_text_partitions,
)
from civiclake.llm.tokens import (
    ENCODE_BYTES,
    ID_TYPE,
    TASK_TEXT_BYTES,
    Encoder,
    Vocabulary,
)
from civiclake.sources import files
from civiclake.sources.files import resolve_arrow_filesystem
from civiclake.sources.manifests import read_manifest, write_manifest
from civiclake.sources.scratch import materialize

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")]
)
_KEY_TYPE = np.dtype("<i8")
_LOCATION_SCHEMA = "doc_id bigint, shard bigint, offset bigint, length bigint"

# Requested documents that start in the same block of this many token ids are fetched in one read.
_READ_IDS = 2**20


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    shard_text_bytes: int = TASK_TEXT_BYTES,
    keys_per_index_part: int = 250_000,
) -> "TokenStore":
    """Tokenize documents into a new store at `path`, which must be absent or an empty directory.

    Null or empty text is encoded as just the end id, and a document never spans shards. Rows with
    a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the text that
    sorts last. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    if files.list_names(spark, path):
        raise FileExistsError(
            f"will not write a token store into {path}, which is not empty"
        )
    path, id_type = files.qualify_path(spark, path), vocabulary.storage_type()
    docs = deduplicate_by_key(select_id_and_text(docs), "doc_id", "text")
    num_shards = estimate_text_partitions(docs, shard_text_bytes)
    sorted_docs = docs.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    write_shard = partial(_write_shard, path, vocabulary, id_type)
    locations = materialize(
        limit_arrow_batch_size(sorted_docs).mapInArrow(write_shard, _LOCATION_SCHEMA)
    )

    shard_stats = (
        locations.groupBy("shard").agg(F.sum("length"), F.count("*")).collect()
    )
    num_partitions = (
        math.ceil(sum(count for _, _, count in shard_stats) / keys_per_index_part) or 1
    )
    by_partition = locations.withColumn(
        "part", _index_partition_expr(num_partitions)
    ).groupBy("part")
    index_stats = by_partition.applyInArrow(
        lambda table: _write_index(path, table), "part long, keys long"
    )
    token_counts = {shard: length for shard, length, _ in shard_stats}
    key_counts = dict(index_stats.collect())
    metadata = {
        "id_type": id_type,
        "end_id": vocabulary.end_id,
        "shard_tokens": [
            token_counts.get(shard, 0)
            for shard in range(max(token_counts, default=-1) + 1)
        ],
        "index_keys": [
            key_counts.get(partition_id, 0) for partition_id in range(num_partitions)
        ],
    }
    write_manifest(spark, path, "tokens", metadata)
    return TokenStore.open(spark, path)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed store. It holds no session, so tasks and data loaders can use it.

    Missing keys are detected by fingerprint, with a false positive rate of one in four billion.
    """

    path: str
    id_type: np.dtype
    shard_starts: np.ndarray
    index_keys: np.ndarray

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at `path`, raising an error if the write has not completed."""
        manifest = read_manifest(spark, path)
        return cls(
            files.qualify_path(spark, path),
            np.dtype(manifest["id_type"]),
            lengths_to_offsets(manifest["shard_tokens"]),
            np.array(manifest["index_keys"]),
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is missing, without running a Spark job."""
        hashes = mix64(np.array([doc_id], _KEY_TYPE))
        partition_id = int(_index_partition_ids(hashes, len(self.index_keys))[0])
        if not (num_keys := int(self.index_keys[partition_id])):
            return None
        with _open_input_file(_index_path(self.path, partition_id)) as index_file:
            pilot = _read_array(
                index_file, PILOT_TYPE, compute_buckets(hashes, num_keys)[0], 1
            )
            header_bytes = bucket_count(num_keys) * PILOT_TYPE.itemsize
            slot = _read_array(
                index_file,
                _SLOT_DTYPE,
                compute_slots(hashes, pilot, num_keys)[0],
                1,
                header_bytes,
            )[0]
        if slot["fingerprint"] != _fingerprints(hashes)[0]:
            return None
        with _open_input_file(
            _shard_path(self.path, slot["shard"], "ids")
        ) as shard_file:
            return _read_array(
                shard_file, self.id_type, slot["offset"], slot["length"]
            ).astype(ID_TYPE)

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` of every stored document."""
        return spark.range(len(self.shard_starts) - 1).mapInArrow(
            self._read_keys, "doc_id bigint"
        )

    def lookup(self, requested: DataFrame) -> DataFrame:
        """Return one row per distinct requested `doc_id` in the store, with its `ids`, their count
        `n_tokens`, and `start`, their token offset within the store. Token ids are not shuffled.
        """
        keys = (
            requested.select(F.col("doc_id").cast("bigint").alias("doc_id"))
            .dropna()
            .distinct()
        )
        by_partition = keys.withColumn(
            "part", _index_partition_expr(len(self.index_keys))
        ).groupBy("part")
        return (
            by_partition.applyInArrow(
                lambda table: self._locate(table), _LOCATION_SCHEMA
            )
            .groupBy("shard", F.floor(F.col("offset") / _READ_IDS))
            .applyInArrow(
                lambda locations: self._fetch(locations),
                "doc_id bigint, start bigint, n_tokens bigint, ids binary",
            )
        )

    def _read_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            if self.shard_starts[shard + 1] > self.shard_starts[shard]:
                with _open_input_file(_shard_path(self.path, shard, "keys")) as file:
                    yield pa.record_batch(
                        {"doc_id": np.frombuffer(file.read(), _KEY_TYPE)}
                    )

    def _locate(self, requested: pa.Table) -> pa.Table:
        partition_id = requested["part"][0].as_py()
        doc_ids = requested["doc_id"].to_numpy()
        hashes = mix64(doc_ids)
        num_keys = int(self.index_keys[partition_id])
        slots, is_stored = np.zeros(len(hashes), _SLOT_DTYPE), np.zeros(
            len(hashes), bool
        )
        if num_keys:
            with _open_input_file(_index_path(self.path, partition_id)) as index_file:
                pilots = _read_array(index_file, PILOT_TYPE, 0, bucket_count(num_keys))
                slots = _read_array(index_file, _SLOT_DTYPE, 0, num_keys, pilots.nbytes)
            slots = slots[
                compute_slots(
                    hashes, pilots[compute_buckets(hashes, num_keys)], num_keys
                )
            ]
            is_stored = slots["fingerprint"] == _fingerprints(hashes)
        locations = {
            name: slots[name].astype(np.int64) for name in _SLOT_DTYPE.names[1:]
        }
        return pa.table({"doc_id": doc_ids, **locations}).filter(is_stored)

    def _fetch(self, locations: pa.Table) -> pa.Table:
        locations = locations.sort_by("offset")
        shard = locations["shard"][0].as_py()
        offsets = locations["offset"].to_numpy()
        lengths = locations["length"].to_numpy()
        with _open_input_file(_shard_path(self.path, shard, "ids")) as file:
            ids = _read_array(
                file, self.id_type, offsets[0], offsets[-1] + lengths[-1] - offsets[0]
            )
        if len(ids) > lengths.sum():
            ids = ids[concat_ranges(offsets - offsets[0], lengths)]
        return pa.table(
            {
                "doc_id": locations["doc_id"],
                "start": self.shard_starts[shard] + offsets,
                "n_tokens": lengths,
                "ids": pack_binary_column(
                    ids.astype(ID_TYPE), lengths_to_offsets(lengths)
                ),
            }
        )


def _write_shard(
    path: str, vocabulary: Vocabulary, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition into a shard and yield the location of each document."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = Encoder(vocabulary)
    tokens_written = 0
    with (
        _atomic_write(_shard_path(path, shard, "ids")) as id_file,
        _atomic_write(_shard_path(path, shard, "keys")) as key_file,
    ):
        for batch in chain([first_batch], batches):
            for row_slice in iter_slices(batch["text"], ENCODE_BYTES):
                doc_ids = batch["doc_id"][row_slice].to_numpy()
                ids, offsets = encoder.encode(batch["text"][row_slice])
                id_file.write(ids.astype(id_type))
                key_file.write(doc_ids.astype(_KEY_TYPE))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": np.full(len(doc_ids), shard),
                        "offset": tokens_written + offsets[:-1],
                        "length": np.diff(offsets),
                    }
                )
                tokens_written += len(ids)
    encoder.close()


def _write_index(path: str, locations: pa.Table) -> pa.Table:
    partition_id = locations["part"][0].as_py()
    num_keys = len(locations)
    hashes = mix64(locations["doc_id"].to_numpy())
    pilots = find_pilots(hashes)
    slot_indices = compute_slots(
        hashes, pilots[compute_buckets(hashes, num_keys)], num_keys
    )
    slots = np.zeros(num_keys, _SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = _fingerprints(hashes)
    for name in _SLOT_DTYPE.names[1:]:
        slots[name][slot_indices] = locations[name].to_numpy()
    with _atomic_write(_index_path(path, partition_id)) as file:
        file.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": [partition_id], "keys": [num_keys]})


def _index_partition_expr(num_partitions: int) -> Column:
    @F.arrow_udf("bigint")
    def partition_id_udf(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_index_partition_ids(mix64(doc_ids.to_numpy()), num_partitions))

    return partition_id_udf("doc_id")


def _index_partition_ids(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    return (hashes >> 32).astype(np.int64) % num_partitions


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32)


def _shard_path(path: str, shard: int, suffix: str) -> str:
    return f"{path}/shard-{shard:06}.{suffix}"


def _index_path(path: str, partition_id: int) -> str:
    return f"{path}/index-{partition_id:06}.mph"


@contextmanager
def _atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file, then rename it. All attempts of a task write the same bytes, so
    the order of their renames does not matter, and a failed one leaves no partial file at `path`.
    """
    file_system, target_path = resolve_arrow_filesystem(path)
    parent_dir = target_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, target_path)


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, resolved_path = resolve_arrow_filesystem(path)
    return file_system.open_input_file(resolved_path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, header_bytes: int = 0
) -> np.ndarray:
    data = file.read_at(
        int(count) * dtype.itemsize, header_bytes + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(count))
