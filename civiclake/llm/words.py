"""Split a batch of texts into words and compute 64-bit hashes of words and word n-grams."""

import numpy as np

from civiclake.llm.arrays import (
    ArrowColumn,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_BASE = 0x2545F4914F6CDD1D
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """The UTF-8 byte offsets of the words in a batch of texts.

    Text i is `data[bounds[i]:bounds[i + 1]]` and has the words `offsets[i]:offsets[i + 1]`.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[bounds] = False
        self.data, self.bounds = data, bounds
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, bounds)
        self.owners = owners(self.offsets)
        self.hashes = _hash_ranges(data, self.starts, self.ends - self.starts)

    @classmethod
    def of(cls, texts: ArrowColumn, fold_case: bool = False) -> "Words":
        """Split a text column into words, optionally lowercasing A to Z. Nulls have no words."""
        data, bounds = flatten_bytes(texts)
        if fold_case:
            data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
                np.uint8
            ) * np.uint8(0x20)
        return cls(data, bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.owners] - np.arange(len(self))

    def window_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute rolling hashes of the n-grams that begin at `starts`, in constant time each."""
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_HASH_BASE, len(self)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(self))
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in a single chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, num_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
    tail_hashes = hash_chunks(
        starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(num_tail_chunks)[:-1]
    )
    return hashes
