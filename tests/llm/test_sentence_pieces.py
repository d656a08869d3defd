import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from newstone.llm.sentence_pieces import (
    SPACE_MARK,
    MergeTable,
    PieceModel,
    decode,
    encode,
    round_trip,
    sentence_piece_round_trip,
)
from newstone.llm.tokens import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_texts

MODEL_PATH = get_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
FRAGMENTS = [
    *" \n\ta=-.1é世😀\0",
    SPACE_MARK,
    " " * 15,
    "=" * 70,
    "the",
    "ing",
    "<s>",
    "<0x41>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(Path(MODEL_PATH).read_bytes())


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_encode_matches_sentencepiece(model, texts):
    encoded = model.encode(pa.array(texts, pa.string())).to_pylist()
    assert encoded == [REFERENCE_TOKENIZER.encode(text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    lists=st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(28_705))
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, lists):
    lists = [*lists, *([1, *ids, 0, 2] for ids in lists)]
    decoded = model.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [REFERENCE_TOKENIZER.decode(ids) for ids in lists]


def test_decode_rejects_out_of_range_id(model):
    with pytest.raises(ValueError, match="Ids must be"):
        model.decode(pa.array([[32_000]]))


def test_new_lower_rank_pair_merges_before_existing_pairs():
    table = MergeTable({(1, 1): (5, 2), (2, 1): (0, 3)})
    symbols, word_indices = table.merge(np.ones(7, np.int64), np.array([4, 1, 0, 2]))
    assert (symbols.tolist(), word_indices.tolist()) == ([3, 1, 1, 2], [0, 0, 1, 3])


@pytest.mark.parametrize("seed", range(20))
def test_batched_merges_match_sequential_merges_for_random_ranks(seed):
    rng = random.Random(seed)
    pairs = [
        (rng.randrange(merged_id), rng.randrange(merged_id), merged_id)
        for merged_id in [*range(2, 9)] * 5
    ]
    merges = {
        (left, right): (rng.randrange(5), merged_id) for left, right, merged_id in pairs
    }
    words = [
        rng.choices(range(2), k=rng.randrange(5)) * rng.randrange(40) for _ in range(12)
    ]
    words.append(rng.choices(range(2), k=300))
    symbols = np.array(sum(words, []))
    lengths = np.array(list(map(len, words)))
    for word in words:
        while candidates := [
            (merges[p][0], i, p) for i, p in enumerate(pairwise(word)) if p in merges
        ]:
            _, i, pair = min(candidates)
            word[i : i + 2] = [merges[pair][1]]
    assert MergeTable(merges).merge(symbols, lengths)[0].tolist() == sum(words, [])


@pytest.mark.parametrize("letters", [" ", "=", "acgt"])
def test_very_long_word_merges_in_few_rounds(model, monkeypatch, letters):
    call_sizes = []
    original_pairs_at = MergeTable._pairs_at

    def spy_pairs_at(
        table: MergeTable, positions: np.ndarray, *arrays: np.ndarray
    ) -> np.ndarray:
        call_sizes.append(len(positions))
        return original_pairs_at(table, positions, *arrays)

    monkeypatch.setattr(MergeTable, "_pairs_at", spy_pairs_at)
    text = "".join(random.Random(0).choices(letters, k=100_003))
    assert model.encode(pa.array([text])).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text)
    ]
    assert max(call_sizes) > 100_000 and len(call_sizes) < 500


def test_sample_matches_sentencepiece(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_texts(sample_dir).items():
        ids = REFERENCE_TOKENIZER.encode(text)
        outputs = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert sorted(sentence_piece_round_trip(spark, sample_dir).collect()) == expected


def test_edge_case_rows(spark):
    result = round_trip(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True), MODEL_PATH
    )
    rows = result.withColumn(
        "in_steps", decode(encode("text", MODEL_PATH), MODEL_PATH)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.ids == REFERENCE_TOKENIZER.encode(row.text or "")
        assert row.decoded == row.in_steps == (row.text or "")
    assert round_trip(make_documents_df(spark, []), MODEL_PATH).collect() == []
