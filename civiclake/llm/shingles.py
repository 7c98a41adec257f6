"""Similarity settings, MinHash signatures and exact Jaccard comparison for shingle sets."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from civiclake.llm.arrays import (
    ArrowColumn,
    pack_binary_column,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from civiclake.llm.words import Words

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    `miss_chance` bounds the false negative rate: the probability that a pair exactly at the Jaccard
    `threshold` has too few matching signature coordinates to become a candidate. The rate drops
    steeply for pairs above the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.min_matches < 1
        ):
            raise ValueError(
                "needs a threshold in (0, 1] and enough coordinates to detect it"
            )

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of matching coordinates for a candidate pair, from the binomial CDF."""
        n, p = self.coordinates, self.threshold
        probabilities = (
            math.comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            for matches in range(n)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(probabilities))

    def largest_partner(
        self, size: np.ndarray, intersection_size: np.ndarray
    ) -> np.ndarray:
        """Return the maximum size of the other set at which a pair meets the Jaccard threshold."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * (ratio.numerator + ratio.denominator) // ratio.numerator
            - size
        )

    def shingles(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, with offsets."""
        words = Words.of(texts, fold_case=True)
        n_words = np.diff(words.offsets)
        lengths = np.clip(n_words, 1, self.shingle_words)
        counts = n_words - lengths + 1
        hashes = words.window_hashes(
            concat_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts)
        )
        sets = [
            distinct(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        ]
        return np.concatenate(sets), lengths_to_offsets(
            [len(shingles) for shingles in sets]
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's size, 128-bit fingerprint and MinHash signature.

        An empty set has an empty signature.
        """
        shingles, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        starts = offsets[:-1][sizes > 0]
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in mix64(coordinates) | 1
        ]
        # Hash each minimum with its coordinate so that the value alone identifies its posting list.
        signatures = mix64(mix64(np.column_stack(min_hashes)) + coordinates).view(
            np.int64
        )
        signature_offsets = lengths_to_offsets((sizes > 0) * self.coordinates).astype(
            np.int32
        )
        hash_sums = [
            row_sums(hashes, offsets, np.uint64)
            for hashes in (shingles, mix64(shingles))
        ]
        return pa.StructArray.from_arrays(
            [
                sizes,
                pack_binary_column(
                    np.column_stack(hash_sums), 2 * np.arange(len(offsets))
                ),
                pa.ListArray.from_arrays(signature_offsets, signatures.ravel()),
            ],
            ["n_shingles", "fingerprint", "signature"],
        )


class ShingleSets:
    """Shingle sets of a batch of documents, for exact one-to-many Jaccard comparison."""

    def __init__(self, texts: ArrowColumn, config: SimilarityConfig):
        hashes, self._offsets = config.shingles(texts)
        unique_hashes, self._shingles = np.unique(hashes, return_inverse=True)
        self._sizes = np.diff(self._offsets)
        self._holder = np.full(len(unique_hashes), -1, np.int32)
        self._resemblance = config

    def confirm(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate rows whose Jaccard similarity with `row` meets the threshold."""
        if not len(candidates):
            return candidates
        self._holder[self._shingles[self._offsets[row] : self._offsets[row + 1]]] = row
        sizes = self._sizes[candidates]
        is_shared = (
            self._holder[
                self._shingles[concat_ranges(self._offsets[candidates], sizes)]
            ]
            == row
        )
        intersection_sizes = row_sums(is_shared, lengths_to_offsets(sizes))
        return candidates[
            sizes
            <= self._resemblance.largest_partner(self._sizes[row], intersection_sizes)
        ]
