import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from newstone.llm.token_files import (
    CorruptBlock,
    compressed_token_stream,
    decode_block,
    encode_block,
    read_token_files,
    write_token_files,
)
from newstone.llm.tokens import TextEncoder, WordCache, get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_texts

WORD_BPE = get_tokenizer_path("word_bpe_49k.json")
FRAGMENTS = [
    *" \n\t\r.,~'aZ1é×Σİ世😀\x85\xa0\N{COMBINING ACUTE ACCENT}",
    "'s",
    "<|endoftext|>",
]


def reference_token_ids(path: str, texts: list[str]) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.by_word

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_matches_reference()


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array(["One, two.\nThree"]))
    assert ids.tolist() == tokenizer.encode("One, two.\nThree").ids


@pytest.mark.parametrize(("max_bytes", "n_encoded"), [(1000, 2), (0, 4)])
def test_word_cache_avoids_reencoding_within_size_limit(max_bytes, n_encoded):
    encoded = []
    cache = WordCache(lambda words: encoded.extend(words) or words, max_bytes)
    data = np.frombuffer(b"aaaabbbbaaaa", np.uint8)
    for _ in range(2):
        ids, _ = cache.ids(data, np.array([0, 12]), np.arange(12) % 4 == 0)
        assert ids.tobytes() == b"aaaabbbbaaaa"
    assert len(encoded) == n_encoded


@pytest.mark.parametrize("n_ids", [1, 2, 127, 5_001, 300_000])
@pytest.mark.parametrize("largest", [0, 1, 300, 2**32 - 1])
def test_block_encoding_round_trips(n_ids, largest):
    ids = (np.random.default_rng(n_ids).random(n_ids) ** 3 * (largest + 1)).astype(
        np.uint32
    )
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize("order", [1, 2])
def test_each_context_order_improves_compression(order):
    rng = np.random.default_rng(0)
    ids, noise = [0, 1], rng.integers(0, 32, 100_000)
    for noise_id, is_predictable in zip(noise, rng.random(len(noise)) < 0.95):
        ids.append((sum(ids[-order:]) + 1) % 32 if is_predictable else noise_id)
    assert 8 * len(encode_block(np.array(ids))) / len(ids) < 1.5


@pytest.mark.parametrize("at", [0, 5, 30, -20, -1])
def test_decode_block_detects_bit_flip(at):
    # The block is deliberately corrupted for the test.
    block = bytearray(encode_block(np.arange(1000) % 37))
    block[at] ^= 4
    with pytest.raises(CorruptBlock):
        decode_block(bytes(block))


def test_token_stream_contains_all_documents_in_order(spark, sample_dir, output_dir):
    texts = read_sample_texts(sample_dir)
    ids = [
        np.array([*tokens, 2], "<u4")
        for tokens in reference_token_ids(WORD_BPE, list(texts.values()))
    ]
    offsets = accumulate(map(len, ids), initial=0)
    result = compressed_token_stream(spark, sample_dir, output_dir).collect()
    assert sorted(result) == list(
        zip(texts, offsets, map(len, ids), map(zlib.crc32, ids))
    )
    n_bytes = sum(file.stat().st_size for file in Path(output_dir).rglob("*.parquet"))
    assert n_bytes < 1.1 * sum(map(len, ids))


def test_edge_case_rows_round_trip_with_small_blocks(spark, output_dir):
    write_token_files(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True),
        output_dir,
        WORD_BPE,
        2,
        30_000,
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        -7,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        8,
        9,
        2**62 + 1,
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = reference_token_ids(WORD_BPE, [text or "" for _, text in EDGE_CASE_ROWS])
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert sorted(actual) == sorted([*tokens, 2] for tokens in expected)


def test_empty_input_produces_empty_stream(spark, output_dir):
    write_token_files(make_documents_df(spark, []), output_dir, WORD_BPE, 2)
    assert read_token_files(spark, output_dir).collect() == []


def test_rerun_into_same_directory_preserves_existing_files(spark, output_dir):
    make_documents_df(spark, [(1, "one two"), (2, None)]).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    first_df, second_df = (
        compressed_token_stream(spark, output_dir, output_dir) for _ in range(2)
    )
    assert (
        sorted(first_df.collect()) == sorted(second_df.collect())
        and second_df.count() == 2
    )
