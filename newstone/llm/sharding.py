"""Deterministic global shuffle into shards using a Feistel permutation of row numbers.

A row's shuffled position depends only on its row number, the row count and the seed. The mapping is
invertible, so a data loader can resume from any position without an index. Only built-in Spark
functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.functions.arrays import let
from newstone.llm.documents import (
    result_column,
    expand_results,
    key_values,
    row_hash,
    unused_column_name,
    text_or_empty,
)
from newstone.llm.expressions import integer_divide
from newstone.llm.ordering import assign_row_numbers

N_SHARDS = 40
FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size`` - 1.

    A Feistel network permutes the smallest square domain that contains the range. Out-of-range
    outputs are permuted again until they are in range, a technique known as cycle walking (Black
    and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    size: int
    seed: int = 0

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walk(row_number, self._encipher)

    def inverse(self, position: Column) -> Column:
        """Map a shuffled position back to its row number."""
        return self._walk(position, self._decipher)

    @property
    def _side(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    def _walk(self, value: Column, permute: Callable[[Column], Column]) -> Column:
        # Cycle walking visits each out-of-range value at most once, so this many steps always suffice.
        steps = F.sequence(F.lit(0), F.lit(self._side**2 - self.size))

        def permute_if_out_of_range(acc: Column, _: Column) -> Column:
            return F.when(acc < self.size, acc).otherwise(permute(acc))

        return let(
            permute(value.cast("long")),
            lambda x: F.when(x < self.size, x).otherwise(
                F.aggregate(steps, x, permute_if_out_of_range)
            ),
        )

    def _encipher(self, value: Column) -> Column:
        def apply_round(state: Column, round_key: Column) -> Column:
            left = integer_divide(state, self._side)
            right = state % self._side
            return (
                right * self._side + (left + self._noise(right, round_key)) % self._side
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), value, apply_round
        )

    def _decipher(self, value: Column) -> Column:
        def invert_round(state: Column, round_key: Column) -> Column:
            right = integer_divide(state, self._side)
            mixed_left = state % self._side
            return (
                F.pmod(mixed_left - self._noise(right, round_key), self._side)
                * self._side
                + right
            )

        return F.aggregate(
            F.sequence(F.lit(FEISTEL_ROUNDS), F.lit(1)), value, invert_round
        )

    def _noise(self, half_block: Column, round_key: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_key, half_block), self._side
        )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and record size, including a 16-byte header."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    data = text_or_empty().cast("binary")
    records_df = documents.select(
        "doc_id",
        (F.length(data).cast("long") + 16).alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded_df = assign_shards(records_df, N_SHARDS)
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def assign_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot`` in it. Shard sizes differ by at most one row.

    Rows are numbered by ``doc_id`` (nulls last, ties broken by a hash of all columns), so the result
    is independent of input partitioning. Duplicate rows get distinct positions. Other columns are
    unconstrained, and existing ``shard`` and ``slot`` columns are overwritten. Empty input returns
    an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    doc_key, _ = key_values()
    numbered_df, n_rows = assign_row_numbers(df, doc_key, row_hash(df))
    position = Permutation(n_rows, seed).forward(F.col("number"))
    permuted_df = numbered_df.select("row.*", position.alias(unused_column_name(df)))
    position = result_column(permuted_df)
    return expand_results(
        permuted_df,
        shard=(position % n_shards).cast("int"),
        slot=integer_divide(position, n_shards),
    )


def row_number_at(
    shard: Column, slot: Column, n_shards: int, n_rows: int, seed: int = 0
) -> Column:
    """Return the zero-based row number, in id order, that ``assign_shards`` maps to a shard and slot."""
    return Permutation(n_rows, seed).inverse(slot * n_shards + shard)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. File name order matches slot order in each shard."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
