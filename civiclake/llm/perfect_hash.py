"""Minimal perfect hashing of 64-bit keys using hash and displace.

Keys are hashed into buckets averaging about two keys each. Each bucket stores one integer, its
pilot, that maps its keys to slots without collisions; n keys fill exactly n slots. See Belazzougui,
Botelho and Dietzfelbinger, "Hash, displace, and compress", ESA 2009.
"""

import numpy as np

from civiclake.llm.arrays import mix64

PILOT_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `num_keys` keys."""
    return num_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each hashed key, used to look up its pilot."""
    return (mix64(hashes) % np.uint64(bucket_count(num_keys))).astype(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each hashed key's slot given its pilot. A negative pilot encodes the slot directly."""
    displaced = (mix64(hashes ^ mix64(pilots)) % np.uint64(num_keys)).astype(np.int64)
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map the distinct hashed keys to slots without collisions.

    The largest buckets are placed first, while most slots are free, and each pilot is tested on all
    buckets of the same size at once. Single-key buckets then map directly to the remaining slots.
    """
    num_keys = len(hashes)
    if len(np.unique(hashes)) < num_keys:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = compute_buckets(hashes, num_keys)
    order = np.argsort(buckets)
    hashes, buckets = hashes[order], buckets[order]
    bucket_sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(num_keys), PILOT_TYPE)
    is_occupied = np.zeros(num_keys, bool)
    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size).reshape(-1, size)
        pilot = np.zeros(1, PILOT_TYPE)
        while len(pending):
            slots = compute_slots(hashes[pending], pilot, num_keys)
            _, inverse, counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (
                ~is_occupied[slots] & (counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            is_occupied[slots[collision_free]] = True
            pilots[buckets[pending[collision_free, 0]]] = pilot
            pending = pending[~collision_free]
            pilot = pilot + 1
    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return pilots
