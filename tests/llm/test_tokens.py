"""Tests for piecewise tokenization, Hilbert curve sequence packing, and the token store."""

import itertools
import random
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from civiclake.llm import tokens
from civiclake.llm.arrays import mix64
from civiclake.llm.hilbert import hilbert_index
from civiclake.llm.packing import assemble_sequences, pack_along_curve
from civiclake.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from civiclake.llm.plain_words import PlainWordEncoder
from civiclake.llm.token_store import TokenStore, write_token_store
from civiclake.llm.tokens import ID_TYPE, Encoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import values

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


def encode_whole_texts(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def encode_piecewise(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def unpack_token_ids(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_piecewise_encoding_matches_whole_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 20_000)
    parts = [
        *"ab Z  \n\n\t\r.,!?;:'-1éΣ東",
        *"\xa0\x85\x1c\x00\u2003\u0301\u0338\U0001f600",
    ]
    parts += ["'s", "'ll", " word", " İ", "<|endoftext|>"]
    rng = random.Random(1)
    vocabulary = Vocabulary.from_file(name, end_id=7)
    encoder = Encoder(vocabulary)
    assert encoder._may_cut
    for _ in range(6):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1_500)]
        assert encode_piecewise(encoder, texts) == encode_whole_texts(vocabulary, texts)
    for texts in (EDGE_CASE_TEXTS, [None], [""], ["a"], [" a"]):
        assert encode_piecewise(encoder, texts) == encode_whole_texts(vocabulary, texts)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_splitting_preserves_token_ids_of_short_texts(name):
    # The lower case of İ ends in a combining mark, and = combines with the stroke U+0338.
    short_cases = itertools.product("aéİ× \n's#=\u0338\u03011\xa0", repeat=4)
    punctuation_cases = itertools.product(
        map(chr, range(0x41, 0x140)), string.punctuation + " \n", ["", "s"]
    )
    texts = list(map("".join, itertools.chain(short_cases, punctuation_cases)))
    vocabulary = Vocabulary.from_file(name, end_id=7)
    assert encode_piecewise(Encoder(vocabulary), texts) == encode_whole_texts(
        vocabulary, texts
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_plain_word_encoder_matches_full_tokenizer(name):
    rng = random.Random(2)
    letters = list(filter(str.isalpha, map(chr, range(0x500))))
    texts = [*letters, *words(500, "plain"), "camelCase", "ΟΔΟΣ", "x" * 5_000]
    texts += ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(3_000)]
    pieces = pa.array([prefix + text for text in texts for prefix in ("", " ")])
    tokenizer = Tokenizer.from_str(Vocabulary.from_file(name, end_id=7).definition)
    encoder = PlainWordEncoder(tokenizer)
    accepted = pieces.filter(encoder.accepts(pieces))
    assert len(accepted) > 0.98 * len(pieces)
    expected = [tokenizer.encode(text).ids for text in accepted.to_pylist()]
    assert encoder.encode(accepted).to_pylist() == expected
    unsupported = ["", " ", "  a", "a ", "a\n", "a b", "a1", "it's", "e\u0301", "東"]
    assert not encoder.accepts(pa.array(unsupported)).any()


@pytest.mark.parametrize("quirk", ["added word", "split at capitals", "added space"])
def test_fast_path_is_disabled_for_incompatible_tokenizers(quirk):
    tokenizer = Tokenizer.from_str(
        Vocabulary.from_file(BYTE_LEVEL, end_id=0).definition
    )
    if quirk == "added word":
        tokenizer.add_tokens(["melCa"])
    elif quirk == "split at capitals":
        case_splitter = pre_tokenizers.Split(
            Regex("(?<=[a-z])[A-Z]"), "merged_with_next"
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [case_splitter, tokenizer.pre_tokenizer]
        )
    else:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert not PlainWordEncoder(tokenizer).accepts(pa.array([" camelCase"])).any()
    vocabulary = Vocabulary(tokenizer.to_str(), end_id=0)
    texts = ["a camelCase word\nand more"]
    assert encode_piecewise(Encoder(vocabulary), texts) == encode_whole_texts(
        vocabulary, texts
    )


def test_split_sensitive_tokenizer_falls_back_to_whole_texts():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "^a": 1, "b.": 70_000}, unk_token="?")
    )
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    vocabulary = Vocabulary(tokenizer.to_str(), end_id=9)
    assert encode_piecewise(Encoder(vocabulary), ["a b."]) == [[1, 70_000, 9]]
    assert vocabulary.storage_type() == "<u4"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_packed_segments_reconstruct_documents_and_fill_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(size, size) for size in range(1, 400, 13)],
        *["tied copy"] * 40,
    ]
    vocabulary = Vocabulary.from_file(BYTE_LEVEL, end_id=0)
    packed_df = pack_along_curve(
        with_conflicting_columns(documents(spark, enumerate(texts))), vocabulary, 64
    )
    segments = sorted(
        packed_df.collect(), key=lambda row: (row.sequence_id, row.offset)
    )

    token_stream = []
    tokens_by_doc = defaultdict(list)
    for segment in segments:
        assert divmod(len(token_stream), 64) == (segment.sequence_id, segment.offset)
        assert segment.start == len(tokens_by_doc[segment.doc_id])
        assert (
            0
            < segment.length
            == len(unpack_token_ids(segment.ids))
            <= 64 - segment.offset
        )
        token_stream += unpack_token_ids(segment.ids)
        tokens_by_doc[segment.doc_id] += unpack_token_ids(segment.ids)
    assert tokens_by_doc == dict(enumerate(encode_whole_texts(vocabulary, texts)))
    assert all(
        segment.doc_tokens == len(tokens_by_doc[segment.doc_id]) for segment in segments
    )
    assert segments == sorted(
        segments, key=lambda row: (row.curve_key, row.doc_id, row.start)
    )

    sequences = (
        assemble_sequences(packed_df, 64, pad_id=5).orderBy("sequence_id").collect()
    )
    assert sum((unpack_token_ids(row.ids) for row in sequences), []) == token_stream + [
        5
    ] * (-len(token_stream) % 64)
    repacked_df = pack_along_curve(
        documents(spark, enumerate(texts), partitions=1), vocabulary, 64
    )
    assert values(repacked_df) == values(packed_df)


def test_documents_on_same_topic_are_packed_together(spark):
    rng = random.Random(2)
    topic_words = [
        [f"{word}{topic}" for word in words(40, topic)] for topic in range(8)
    ]
    rows = [
        (key, " ".join(rng.choices(topic_words[key % 8], k=150))) for key in range(240)
    ]
    packed_df = pack_along_curve(
        documents(spark, rows), Vocabulary.from_file(BYTE_LEVEL, 0)
    )
    first_segments = values(
        packed_df.filter("start = 0"), "sequence_id", "offset", "doc_id"
    )
    topic_order = [key % 8 for *_, key in first_segments]
    # In a random order, one in eight adjacent pairs would share a topic.
    assert np.mean(np.diff(topic_order) == 0) > 0.6


def test_rows_with_null_and_duplicate_ids_are_all_packed(spark):
    vocabulary = Vocabulary.from_file(BYTE_LEVEL, end_id=0)
    docs = documents(
        spark, [(None, "a"), (None, "a"), (1, "a b"), (1, "a b"), (1, None)]
    )
    actual = values(pack_along_curve(docs, vocabulary), "doc_id", "length")
    assert actual == [(1, 1), (1, 3), (1, 3), (None, 2), (None, 2)]
    assert pack_along_curve(docs.limit(0), vocabulary).isEmpty()


@pytest.mark.parametrize("count", [*range(1, 12), 100, 50_000])
def test_perfect_hash_maps_each_key_to_unique_slot(count):
    hashes = mix64(np.arange(count) * 7 - 3)
    slots = compute_slots(
        hashes, find_pilots(hashes)[compute_buckets(hashes, count)], count
    )
    assert np.array_equal(np.sort(slots), np.arange(count))


def test_store_round_trips_tokens_in_doc_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *[random_text(size, size) for size in range(1, 200, 3)]]
    keys = [-(2**63), *range(-5, 3 * len(texts) - 11, 3), 2**63 - 1]
    vocabulary = Vocabulary.from_file(WORD_LEVEL, end_id=1)
    expected = encode_whole_texts(vocabulary, texts)
    store_dir = tmp_path / "a store"
    docs = with_conflicting_columns(documents(spark, zip(keys, texts, strict=True)))
    write_token_store(docs, str(store_dir), vocabulary, keys_per_index_part=3)

    stored_ids = np.concatenate(
        [np.fromfile(file, "<u2") for file in sorted(store_dir.glob("*.ids"))]
    )
    assert stored_ids.tolist() == sum(expected, [])
    store = TokenStore.open(spark, str(store_dir))
    offsets = itertools.accumulate(map(len, expected), initial=0)
    assert [
        (*row[:3], unpack_token_ids(row[3]))
        for row in values(store.lookup(store.keys(spark)))
    ] == [
        (key, offset, len(ids), ids)
        for key, offset, ids in zip(keys, offsets, expected, strict=False)
    ]
    assert [store.get(key).tolist() for key in keys] == expected

    keys_df = spark.range(0, 400, 2).select(F.nullif("id", F.lit(0)).alias("doc_id"))
    actual = {
        row.doc_id: unpack_token_ids(row.ids)
        for row in store.lookup(keys_df.union(keys_df)).collect()
    }
    assert actual == {
        key: expected[keys.index(key)] for key in range(2, 400, 2) if key in keys
    }
    assert all(store.get(key) is None for key in range(-3, 300, 3))


def test_store_deduplicates_by_doc_id_and_handles_empty_input(spark, tmp_path):
    vocabulary = Vocabulary.from_file(WORD_LEVEL, end_id=1)
    docs = documents(
        spark, [(None, "lost"), (1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c")]
    )
    store = write_token_store(docs, str(tmp_path / "full"), vocabulary)
    assert values(store.keys(spark), "doc_id") == [1, 2]
    assert [store.get(1).tolist(), store.get(2).tolist()] == encode_whole_texts(
        vocabulary, "bc"
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path / "full"), vocabulary)

    empty_store = write_token_store(docs.limit(0), str(tmp_path / "empty"), vocabulary)
    assert (
        empty_store.keys(spark).isEmpty()
        and empty_store.lookup(docs).isEmpty()
        and empty_store.get(1) is None
    )
