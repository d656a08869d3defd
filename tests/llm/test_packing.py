import random
import zlib
from collections import Counter
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newstone.llm.packing import (
    OpenBins,
    split_into_pieces,
    pack,
    packed_pieces,
    assemble_sequences,
)
from newstone.llm.tokens import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_texts

BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")


def validate_and_count_tokens(rows, capacity: int) -> Counter:
    """Return token counts per sequence, asserting that each is contiguous and within capacity."""
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id] <= capacity - row.length
        token_counts[row.sequence_id] += row.length
    return token_counts


@pytest.mark.parametrize("capacity", [1, 10, 64, 2048])
def test_best_fit_tree_matches_linear_scan(capacity):
    rng, bins, free_space = random.Random(capacity), OpenBins(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(1000)):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_index, offset = bins.place(length)
        free_space += [capacity] * (bins.n_bins - len(free_space))
        assert free_space[bin_index] == best_fit == capacity - offset
        free_space[bin_index] -= length
    with pytest.raises(ValueError, match="must hold"):
        bins.place(capacity + 1)


def test_sample_is_split_correctly_and_packed_efficiently(spark, sample_dir):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    expected = []
    for doc_id, text in read_sample_texts(sample_dir).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *range(len(ids), 0, -2048)[::-1]]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = sorted(packed_pieces(spark, sample_dir).collect())
    assert [row[:5] for row in rows] == expected
    token_counts = validate_and_count_tokens(rows, 2048)
    assert len(token_counts) <= ceil(token_counts.total() / 2048) + 2


def test_grouped_packing_is_efficient_and_independent_of_partitioning(spark):
    pieces = spark.range(4000).select(
        F.col("id").alias("group"),
        F.col("id").alias("row"),
        F.lit("x").alias("offset"),
        (F.pmod(F.hash("id"), 40) + 1).alias("length"),
    )
    rows = sorted(pack(pieces, 100, pieces_per_group=1000).collect())
    assert rows == sorted(
        pack(pieces.repartition(5), 100, pieces_per_group=1000).collect()
    )
    token_counts = validate_and_count_tokens(rows, 100)
    assert len(rows) == 4000 and len(token_counts) <= token_counts.total() / 100 + 4


def test_sequences_contain_all_tokens_of_edge_case_rows(spark):
    pieces = split_into_pieces(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True),
        BYTE_BPE,
        end_id=0,
        capacity=512,
    )
    rows = assemble_sequences(pack(pieces, 512)).collect()
    encodings = Tokenizer.from_file(BYTE_BPE).encode_batch(
        [text or "" for _, text in EDGE_CASE_ROWS]
    )
    packed = np.frombuffer(b"".join(row.ids for row in rows), "<u4")
    assert Counter(packed.tolist()) == Counter(
        n for encoding in encodings for n in [*encoding.ids, 0]
    )
    assert {n for row in rows for n in row.doc_ids} == {
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    }


def test_empty_input(spark):
    assert (
        pack(
            split_into_pieces(make_documents_df(spark, []), BYTE_BPE, 0, 8), 8
        ).collect()
        == []
    )
