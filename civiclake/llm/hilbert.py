"""Hilbert curve sort keys that place documents with similar vocabulary close together."""

import numpy as np
import pyarrow as pa

from civiclake.llm.arrays import mix64, row_sums, run_start_mask
from civiclake.llm.words import Words

_FEATURE_BITS = 24


def compute_curve_keys(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the Hilbert index of each text's projected word vector. Supports 1 to 8 dimensions."""
    bits = min(62 // dimensions, 16)
    # Projections are roughly normal, so a logistic approximation of the CDF fills the grid evenly.
    quantiles = 1 / (
        1 + np.exp(-1.7 * project(Words.of(texts, fold_case=True), dimensions))
    )
    return hilbert_index(
        np.minimum(quantiles * 2**bits, 2**bits - 1).astype(np.int64), bits
    )


def project(words: Words, dimensions: int) -> np.ndarray:
    """Randomly project each text's L2-normalised vector of hashed, log-scaled term frequencies.

    The bytes of a feature's hash serve as its row of the projection matrix, which is never stored.
    """
    features = (words.hashes >> (64 - _FEATURE_BITS)).view(np.int64)
    entries = np.sort(words.owners << _FEATURE_BITS | features)
    run_starts = np.flatnonzero(run_start_mask(entries))
    weights = 1 + np.log(np.diff(run_starts, append=len(entries)).astype(np.float32))
    offsets = np.searchsorted(run_starts, words.offsets)
    random_bytes = (
        mix64(entries[run_starts] % 2**_FEATURE_BITS).view(np.int8).reshape(-1, 8)
    )
    directions = (random_bytes[:, :dimensions] + np.float32(0.5)) / np.float32(
        256 / 12**0.5
    )
    norms = np.sqrt(row_sums(weights**2, offsets, np.float64))
    sums = row_sums(directions * weights[:, None], offsets, np.float64)
    return sums / np.maximum(norms, 1)[:, None]


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell in a grid with `2**bits` cells per dimension.

    See Skilling, "Programming the Hilbert curve", AIP Conference Proceedings 707, 2004.
    """
    axes = cells.T.copy()
    levels = range(bits - 1, 0, -1)
    for level in levels:
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for level in levels:
        axes ^= ((last_axis >> level) & 1) * ((1 << level) - 1)
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis >> level) & 1
    return index
