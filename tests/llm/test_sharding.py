import struct
import zlib
from math import ceil, sqrt
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newstone.llm.ordering import IdRanges, assign_row_numbers
from newstone.llm.sharding import (
    Permutation,
    assign_shards,
    row_number_at,
    shuffled_shards,
    write_shards,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_texts,
    reference_xxhash64,
    uses_python_udf,
)


@pytest.mark.parametrize("size", [1, 2, 17, 1024, 1025])
def test_permutation_is_bijective_and_inverse_round_trips(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(F.col("id")))
    rows = permuted_df.withColumn("back", permutation.inverse(F.col("to"))).collect()
    assert (
        sorted(row.to for row in rows)
        == [row.back for row in rows]
        == list(range(size))
    )


@pytest.mark.parametrize("size", [2, 170, 1024])
def test_shard_assignments_match_reference_feistel_cycle_walk(spark, size):
    radix, seed = ceil(sqrt(size)), 11

    def permute(index: int) -> int:
        left, right = divmod(index, radix)
        for round_key in range(1, 9):
            parts = (
                struct.pack("<q", seed),
                struct.pack("<i", round_key),
                struct.pack("<q", right),
            )
            left, right = right, (left + reference_xxhash64(*parts)) % radix
        permuted = left * radix + right
        return permuted if permuted < size else permute(permuted)

    df = spark.range(size).select((F.col("id") * 3 - 50).alias("doc_id")).repartition(3)
    actual = [
        (row.slot, row.shard) for row in sorted(assign_shards(df, 7, seed).collect())
    ]
    assert actual == [divmod(permute(index), 7) for index in range(size)]


def test_sample_is_evenly_sharded_and_shuffled(spark, sample_dir):
    result = shuffled_shards(spark, sample_dir)
    assert not uses_python_udf(result)
    rows = sorted(result.collect())
    texts = read_sample_texts(sample_dir)
    data = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert [row[:3] for row in rows] == [
        (n, len(d) + 16, zlib.crc32(d)) for n, d in data.items()
    ]
    positions = [row.slot * 40 + row.shard for row in rows]
    assert sorted(positions) == list(range(len(texts)))
    assert abs(np.corrcoef(positions, list(texts))[0, 1]) < 0.1


def test_shard_assignments_depend_only_on_row_number_and_seed(spark):
    n = F.col("id")
    df = spark.range(3000).withColumn("doc_id", n * n * n - 999).repartition(7)
    row_number = row_number_at(
        F.col("shard"), F.col("slot"), n_shards=9, n_rows=3000, seed=5
    )
    match_counts = [
        assign_shards(df, 9, seed).filter(row_number == F.col("id")).count()
        for seed in (5, 6)
    ]
    assert match_counts[0] == 3000 and match_counts[1] < 10


def test_skewed_key_is_distributed_across_ranges(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 4000).otherwise(F.col("id"))
    df = spark.range(9000).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("tie")
    )
    key, tiebreaker = F.col("key"), F.col("tie")
    sizes = (
        df.groupBy(IdRanges.of(df, key).spread_index(key, tiebreaker)).count().collect()
    )
    assert max(size for _, size in sizes) < 1000
    numbered_df, _ = assign_row_numbers(df, key, tiebreaker)
    assert [row_number for _, row_number in sorted(numbered_df.collect())] == list(
        range(9000)
    )


def test_shard_files_are_sorted_by_slot(spark, output_dir):
    write_shards(assign_shards(spark.range(100).toDF("doc_id"), 4), output_dir)
    files = sorted(Path(output_dir, "shard=3").glob("*.parquet"))
    assert [slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()] == [
        *range(25)
    ]


def test_assigns_shard_and_slot_to_every_edge_case_row(spark):
    tags = F.create_map(F.lit(1), "text")
    documents = make_documents_df(spark, EDGE_CASE_ROWS, clashing=True).withColumn(
        "tags", tags
    )
    result = assign_shards(documents, 40)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "tags"]
    rows = result.orderBy("shard").collect()
    assert [(row.shard, row.slot) for row in rows] == [
        (n, 0) for n in range(len(EDGE_CASE_ROWS))
    ]
    assert (
        assign_shards(documents.repartition(2), 40).orderBy("shard").collect() == rows
    )
    assert assign_shards(make_documents_df(spark, []), 40).collect() == []
