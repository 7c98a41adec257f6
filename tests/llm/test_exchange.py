"""Tests for exchange message batching with very large bucket counts."""

import numpy as np
import pyarrow as pa

from civiclake.llm.arrays import mix64
from civiclake.llm.exchange import Exchange

# The number of 4 MB chunks in 100 TB of text, and the number of windows per chunk.
BUCKETS, WINDOWS = 25_000_000, 600_000


def test_messages_stay_batched_on_both_hops_at_100_tb():
    exchange = Exchange(BUCKETS, lambda key, _: key > 0, np.bool_, np.uint32)
    keys = np.sort(mix64(np.arange(WINDOWS)))
    relay_requests = exchange.ask(0, keys)
    assert len(relay_requests) == 5_000

    # A relay holds as many keys as a chunk does, all from one of the 5,000 key ranges.
    single_range_keys = pa.array([(keys // np.uint64(5_000)).tobytes()])
    relay_input = (
        relay_requests[:1]
        .set_column(2, "keys", single_range_keys)
        .append_column("sender", [[0]])
    )
    assert len(exchange._pass_on(relay_input)) == 5_000


def test_chunk_without_keys_sends_no_requests():
    for num_buckets in (8, BUCKETS):
        exchange = Exchange(num_buckets, lambda key, _: key > 0, np.bool_)
        assert not len(exchange.ask(0, np.zeros(0, np.uint64)))
