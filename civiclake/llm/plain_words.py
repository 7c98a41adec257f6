"""Fast path for byte-pair encoding (BPE) of purely alphabetic words.

A tokenizer spends half its time on normalisation, pre-tokenization and offset tracking. For an
alphabetic word, these steps reduce to a per-character mapping. The mapping is derived from the
tokenizer once, and the mapped words are passed directly to its BPE model.
"""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from civiclake.llm.arrays import flatten_bytes, lengths_to_offsets

# The Latin, Greek and Cyrillic letters. Unicode normalisation never combines two of them.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_CODE_POINT_ENCODING = "utf-32-le"
_SEPARATOR = "\n"


class PlainWordEncoder:
    """Encodes alphabetic words, with an optional leading space, exactly as the full tokenizer does.

    No input is accepted if the tokenizer's preprocessing is not a per-character mapping.
    """

    def __init__(self, tokenizer: Tokenizer):
        char_map = _spellings(tokenizer)
        self._letters = "".join(char_map).strip()
        if not char_map:
            return
        char_map[_SEPARATOR] = _SEPARATOR
        characters = map(chr, range(ord(max(char_map)) + 1))
        self._spellings = np.array(
            [char_map.get(character, "") for character in characters]
        )
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(_SEPARATOR)
        vocabulary = self._merger.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix or ""
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_lengths = [len(token.removesuffix(suffix)) for token in vocabulary]
        self._widths[list(vocabulary.values())] = token_lengths

    def accepts(self, segments: pa.Array) -> np.ndarray:
        """Return a boolean mask of the UTF-8 segments that are eligible for the fast path."""
        if not self._letters:
            return np.zeros(len(segments), bool)
        pattern = f"^ ?[{self._letters}]+$"
        return np.array(pc.match_substring_regex(segments.view(pa.string()), pattern))

    def encode(self, words: pa.Array, words_per_call: int = 128) -> pa.ListArray:
        """Return the token ids of each accepted word, using token lengths to find word boundaries."""
        if not len(words):
            return pa.array([], pa.list_(pa.uint32()))
        text, word_ends = self._respell(words)
        batch_bounds = [0, *word_ends[::words_per_call], len(text)]
        # A single-text batch is encoded on the task's own thread.
        encodings = (
            self._merger.encode_batch_fast([text[start:end]], add_special_tokens=False)[
                0
            ].ids
            for start, end in pairwise(batch_bounds)
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        char_offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        token_offsets = lengths_to_offsets(self._widths[ids]).searchsorted(char_offsets)
        return pa.ListArray.from_arrays(np.int32(token_offsets), ids)

    def _respell(self, words: pa.Array) -> tuple[str, np.ndarray]:
        """Return the words as BPE input text, and the position of the separator after each word."""
        data, bounds = flatten_bytes(words)
        text = np.insert(data, bounds[1:], ord(_SEPARATOR)).tobytes().decode()
        symbols = self._spellings[
            np.frombuffer(text.encode(_CODE_POINT_ENCODING), "<u4")
        ].view("<u4")
        symbols = symbols[symbols > 0]
        return symbols.tobytes().decode(_CODE_POINT_ENCODING), np.flatnonzero(
            symbols == ord(_SEPARATOR)
        )


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map letters and the leading space to their BPE input symbols.

    Returns an empty dict if the tokenizer is unsupported or the mapping depends on context.
    """
    model = tokenizer.model
    normalizer = tokenizer.normalizer
    if (
        not isinstance(model, models.BPE)
        or model.continuing_subword_prefix
        or model.dropout
    ):
        return {}
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.strip().isalpha() for token in added_tokens
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        text = text if normalizer is None else normalizer.normalize_str(text)
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def has_known_symbols(word: str) -> bool:
        suffixes = {"", model.end_of_word_suffix or ""}
        return None not in [
            model.token_to_id(symbol + suffix) for symbol in word for suffix in suffixes
        ]

    char_map = {}
    for letter in _LETTERS:
        match pre_tokenize(f"a{letter}a"):
            case [word] if len(word) > 2 and has_known_symbols(word):
                char_map[letter] = word[1:-1]
    probe = "".join([*char_map, *reversed(char_map)])
    char_map[" "] = "".join(pre_tokenize(" a"))[:-1]
    is_context_independent = all(
        pre_tokenize(word) == ["".join(map(char_map.get, word))]
        for word in (probe, f" {probe}")
    )
    is_space_supported = has_known_symbols(char_map[" "]) and all(
        token.content != " " for token in added_tokens
    )
    return char_map if probe and is_context_independent and is_space_supported else {}
