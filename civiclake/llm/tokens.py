"""Encode texts as token ids using a vocabulary file from the `tokenizers` library.

Words repeat heavily in a corpus, so texts are split into pieces at boundaries that no token can
span. Each task caches the results to avoid tokenizing the same piece again.
"""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from civiclake.llm.arrays import pack_binary_column, flatten_bytes, lengths_to_offsets
from civiclake.llm.plain_words import PlainWordEncoder

# Every operator outputs token ids as a binary value of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

ENCODE_BYTES = 4 * 2**20
REMEMBERED_BYTES = 12 * 2**20
# A task needs about this much text to get the full benefit of its cache.
TASK_TEXT_BYTES = 64 * 2**20

_PIECES_PER_CALL = 256
# Exclude the apostrophe, which can be part of a word.
_PUNCTUATION = string.punctuation.replace("'", "")

# Splitting is disabled for any tokenizer that encodes this text differently when it is split.
_PROBE_TEXT = "It's  a test,\tof 12 345 cuts .\n\n U.S.A.\nIn the café\u00a0 of New York: ΟΔΟΣ 東京 !? x "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is serialized with tasks, and its end-of-text id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, name: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Read a definition from a local directory, which defaults to `$TOKENIZER_DIR`."""
        path = os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id)

    def storage_type(self) -> str:
        """Return the narrowest NumPy dtype that holds every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 2**16 else "<u4"


class Encoder:
    """Per-task text encoder with a bounded cache of tokenized pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain_words = PlainWordEncoder(self._tokenizer)
        self._end_id = vocabulary.end_id
        self._forget()
        self._may_cut = True
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        delimiters = sorted(set(_PUNCTUATION).difference(*added_tokens))
        self._is_mark = bytes(chr(byte) in delimiters for byte in range(256))
        probe = " ".join(
            [
                _PROBE_TEXT,
                *added_tokens,
                *[f"a{char}é{char}" for char in delimiters],
                "end",
            ]
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._may_cut = self.encode(pa.array([probe]))[0][:-1].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, with the end id after each text. Nulls count as empty."""
        data, bounds = flatten_bytes(texts)
        split_points = self._cuts(data, bounds)
        pieces = pack_binary_column(data, split_points).dictionary_encode()
        piece_tokens = self._recall(pieces.dictionary).take(pieces.indices)
        token_offsets = piece_tokens.offsets.to_numpy()[
            np.searchsorted(split_points, bounds)
        ]
        ids = np.insert(piece_tokens.values.to_numpy(), token_offsets[1:], self._end_id)
        return ids, lengths_to_offsets(np.diff(token_offsets) + 1)

    def close(self) -> None:
        """Release memory to the OS, since the worker process outlives the task."""
        self._forget()
        del self._tokenizer, self._plain_words
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Find splits between texts, before whitespace or punctuation, and after single newlines."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_visible = (data > 0x20) & (data < 0x7F)
            lowercased = data | 0x20
            is_space = data == ord(" ")
            is_newline = data == ord("\n")
            is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
            # Include the second UTF-8 byte of À to ÿ, except for × and ÷.
            is_letter[1:] |= (data[:-1] == 0xC3) & (lowercased[1:] != 0xB7)
            is_punctuation = np.frombuffer(
                data.tobytes().translate(self._is_mark), bool
            )
            is_split[1:-1] |= (is_visible | is_letter)[:-1] & (is_space | is_newline)[
                1:
            ]
            is_split[1:-1] |= is_letter[:-1] & is_punctuation[1:]
            is_split[:-2] |= is_space[:-1] & is_visible[1:]
            is_split[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        hits = pc.index_in(self._pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        is_word = self._plain_words.accepts(pieces.take(misses))
        words, others = misses[is_word], misses[~is_word]
        cache_indices[np.concatenate([words, others])] = len(self._pieces) + np.arange(
            len(misses)
        )

        words = pieces.take(words)
        others = pieces.take(others)
        self._pieces = pa.concat_arrays([self._pieces, words, others])
        self._ids = pa.concat_arrays(
            [self._ids, self._plain_words.encode(words), *self._tokenize(others)]
        )
        piece_tokens = self._ids.take(cache_indices)
        if self._pieces.nbytes > REMEMBERED_BYTES:
            self._forget()
        return piece_tokens

    def _tokenize(self, pieces: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of arbitrary pieces using the full tokenizer pipeline."""
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = (
                pieces[start : start + _PIECES_PER_CALL].view(pa.string()).to_pylist()
            )
            encoded = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(texts) + 1))
            yield pa.ListArray.from_arrays(
                np.int32(offsets), np.fromiter(encoded.ids, np.uint32)
            )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
