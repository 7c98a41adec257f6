"""Distributed lookup of corpus-wide aggregates by hashed key, for jobs with about one key per word.

One row per key would shuffle many times the corpus size. Instead, each chunk of documents sends its
distinct keys to their buckets as packed arrays and receives one packed result per key. A key shared
by most documents is sent only once per chunk, which avoids skewed buckets.

The bucket count grows with the corpus, so a chunk's requests would eventually shrink to single
keys. At high bucket counts, requests are therefore routed through relays. Each relay collects one
key range from a subset of chunks and repacks it, reducing the fan-out of each stage to the square
root of the bucket count.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    pack_binary_column,
    unpack_binary_column,
    run_start_mask,
)

LOOKUP_REQUEST_SCHEMA = (
    "bucket bigint, chunk bigint, keys binary, values binary, memo binary"
)

# Above this bucket count, a direct request would hold under ten keys, less than its row overhead.
DIRECT_BUCKETS = 2**16

_LOOKUP_RESPONSE_SCHEMA = "bucket bigint, chunk bigint, values binary, memo binary"


@dataclass(frozen=True)
class Exchange:
    """A batched request/response exchange for one type of key lookup across all chunks.

    `decide` is called per bucket with each entry's index into the bucket's distinct keys and the
    values sent with the entries. It returns one result per entry. With a 32-bit `key_type`, keys
    are distinguished only by their bucket and low bits. When `buckets` exceeds `direct_buckets`,
    requests are routed through relays, which affects cost but never results.
    """

    buckets: int
    decide: Callable[[np.ndarray, np.ndarray], np.ndarray]
    answer_type: type
    key_type: type = np.uint64
    value_type: type = np.int64
    direct_buckets: int = field(default_factory=lambda: DIRECT_BUCKETS)

    def ask(
        self,
        chunk: int,
        keys: np.ndarray,
        values: np.ndarray | None = None,
        memo: bytes = b"",
    ) -> pa.Table:
        """Build requests for a chunk's sorted distinct keys. `memo` is passed through unchanged."""
        if self.buckets <= self.direct_buckets:
            return self._pack(chunk, keys, values, memo)
        return self._to_relays()._pack(chunk, keys, values, memo)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Group the requests from all chunks by bucket and compute their responses."""
        if self.buckets <= self.direct_buckets:
            return self._answer_buckets(requests_df)
        sender = F.col("chunk")
        relay_id = sender - sender % self._to_relays().buckets + F.col("bucket")
        relay_df = requests_df.withColumns({"sender": sender, "chunk": relay_id})
        forwarded_df = relay_df.groupBy("chunk").applyInArrow(
            lambda rows: self._pass_on(rows), LOOKUP_REQUEST_SCHEMA
        )
        return apply_with_responses(
            relay_df,
            self._answer_buckets(forwarded_df),
            self._hand_back,
            _LOOKUP_RESPONSE_SCHEMA,
        )

    def read(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack one chunk's responses into its results, in key order, and its memo bytes."""
        responses = responses.sort_by("bucket")
        values, _ = unpack_binary_column(responses["values"], self.answer_type)
        return values, unpack_binary_column(responses["memo"], np.uint8)[0]

    def _pack(
        self, chunk: int, keys: np.ndarray, values: np.ndarray | None, memo: bytes = b""
    ) -> pa.Table:
        bucket_ids = ((keys >> 32) * np.uint64(self.buckets) >> 32).astype(np.int64)
        offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(keys))
        num_requests = len(offsets) - 1
        packed_values = pa.nulls(num_requests, pa.binary())
        if values is not None:
            packed_values = pack_binary_column(values.astype(self.value_type), offsets)
        memos = [
            memo if row == chunk % num_requests else None for row in range(num_requests)
        ]
        return pa.table(
            {
                "bucket": bucket_ids[offsets[:-1]],
                "chunk": np.full(num_requests, chunk),
                "keys": pack_binary_column(keys.astype(self.key_type), offsets),
                "values": packed_values,
                "memo": pa.array(memos, pa.binary()),
            }
        )

    def _answer_buckets(self, requests_df: DataFrame) -> DataFrame:
        def process_bucket(requests: pa.Table) -> pa.Table:
            keys, offsets = unpack_binary_column(requests["keys"], self.key_type)
            values, _ = unpack_binary_column(requests["values"], self.value_type)
            results = self.decide(np.unique(keys, return_inverse=True)[1], values)
            packed = pack_binary_column(results.astype(self.answer_type), offsets)
            return requests.select(["bucket", "chunk", "memo"]).add_column(
                2, "values", packed
            )

        return requests_df.groupBy("bucket").applyInArrow(
            process_bucket, _LOOKUP_RESPONSE_SCHEMA
        )

    def _to_relays(self) -> "Exchange":
        """Return the first-stage exchange, which sends full keys so relays can compute buckets."""
        return replace(self, buckets=math.isqrt(self.buckets), key_type=np.uint64)

    def _pass_on(self, requests: pa.Table) -> pa.Table:
        requests = requests.sort_by("sender")
        keys, _ = unpack_binary_column(requests["keys"], np.uint64)
        values, _ = unpack_binary_column(requests["values"], self.value_type)
        order = np.argsort(keys, kind="stable")
        values = values[order] if len(values) else None
        return self._pack(requests["chunk"][0].as_py(), keys[order], values)

    def _hand_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        requests = requests.sort_by("sender")
        keys, offsets = unpack_binary_column(requests["keys"], np.uint64)
        results = np.empty(len(keys), self.answer_type)
        results[np.argsort(keys, kind="stable")] = self.read(responses)[0]
        return pa.table(
            {
                "bucket": requests["bucket"],
                "chunk": requests["sender"],
                "values": pack_binary_column(results, offsets),
                "memo": requests["memo"],
            }
        )


def apply_with_responses(
    rows: DataFrame,
    responses_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup rows and lookup responses by `chunk` and apply `func` to each group."""
    cogrouped = rows.groupBy("chunk").cogroup(responses_df.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda chunk, responses: func(chunk, responses), schema
    )


def apply_with_key_counts(
    rows: DataFrame,
    id_col: str,
    num_chunks: int,
    extract_keys: Callable[[pa.Table], np.ndarray],
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each chunk of rows, passing its keys and the global count of each key."""
    num_chunks = max(num_chunks, rows.sparkSession.sparkContext.defaultParallelism)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(id_col), num_chunks))
    exchange = Exchange(num_chunks, _sum_counts_by_key, np.uint32, value_type=np.uint32)

    def build_requests(chunk: pa.Table) -> pa.Table:
        keys, counts = np.unique(extract_keys(chunk), return_counts=True)
        return exchange.ask(chunk["chunk"][0].as_py(), keys, counts)

    def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        keys = extract_keys(chunk)
        key_indices = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
        return func(chunk, keys, exchange.read(responses)[0][key_indices])

    requests_df = rows.groupBy("chunk").applyInArrow(
        build_requests, LOOKUP_REQUEST_SCHEMA
    )
    return apply_with_responses(
        rows, exchange.answer(requests_df), process_chunk, schema
    )


def _sum_counts_by_key(key: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.bincount(key, counts), np.iinfo(np.uint32).max)[key]
