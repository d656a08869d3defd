"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Pieces are hash-partitioned into large groups that each follow the corpus's
length distribution, and each group is packed as a sorted stream.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.functions.arrays import indices, let
from newstone.llm.documents import row_hash
from newstone.llm.expressions import between, integer_divide
from newstone.llm.tokens import token_ids, get_tokenizer_path
from newstone.llm.workspace import CheckpointFn, configure_session, store

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 25_000


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of every document piece."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = split_into_pieces(
        documents, get_tokenizer_path(VOCABULARY_FILE), END_ID, SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


class OpenBins:
    """Index of partially filled bins, backed by a segment tree keyed on remaining capacity.

    A leaf stores its capacity if any bin has exactly that much free space, and 0 otherwise. An
    internal node stores the maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self.n_bins = 0
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fit bin, or a new one, and return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must hold from 1 to {self._capacity} tokens, not {length}"
            )
        if self._tree[1] < length:
            free_space, bin_id = self._capacity, self.n_bins
            self.n_bins += 1
        else:
            free_space = self._tightest(length)
            bin_id = self._bins[free_space].pop()
            if not self._bins[free_space]:
                self._set(free_space, 0)
        if remaining := free_space - length:
            self._bins[remaining].append(bin_id)
            self._set(remaining, remaining)
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def _set(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the token ids into pieces.

    Returns only ``doc_id, piece, start, length, ids``. Every piece after a document's first has
    exactly ``capacity`` token ids, encoded as little-endian unsigned 32-bit integers. Null or empty
    text yields one piece containing ``end_id``. Duplicate rows and null ``doc_id`` values are kept.
    """

    def split_ids(ids: Column) -> Column:
        n_ids = integer_divide(F.length(ids), 4)
        n_pieces = integer_divide(n_ids + capacity - 1, capacity)

        def build_piece(index: Column) -> Column:
            end = n_ids - (n_pieces - 1 - index) * capacity
            start = F.greatest(end - capacity, F.lit(0))
            return F.struct(
                index.alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                between(ids, 4 * start, 4 * end).alias("ids"),
            )

        return F.transform(indices(n_pieces), build_piece)

    encoded = documents.select(
        "doc_id", token_ids("text", tokenizer_path, end_id).alias("ids")
    )
    return encoded.select("doc_id", F.inline(let(F.col("ids"), split_ids)))


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_group: int = PIECES_PER_GROUP,
    keep: CheckpointFn = store,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    ``length`` must be between 1 and ``capacity``. Only lengths are packed; the other columns are
    joined back afterwards. Ties are broken by row hash, so the result does not depend on
    partitioning. Duplicate rows are packed separately, and empty input yields empty output. Packing
    in groups adds about one extra sequence per group.
    """
    spark = configure_session(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    # Checkpoint so that the generated row ids are a stable join key.
    pieces = keep(
        pieces.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("number"),
            row_hash(pieces).alias("draw"),
        )
    )
    n_groups = max(1, round(pieces.count() / pieces_per_group))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, bins = None, None
        for batch in batches:
            positions = np.empty((len(batch), 2), np.int64)
            items = zip(
                batch["group"].to_pylist(), batch["length"].fill_null(0).to_pylist()
            )
            for i, (group, length) in enumerate(items):
                if group != current_group:
                    current_group, bins = group, OpenBins(capacity)
                bin_id, offset = bins.place(length)
                positions[i] = bin_id * n_groups + group, offset
            yield pa.record_batch(
                {
                    "number": batch["number"],
                    "sequence_id": positions[:, 0],
                    "offset": positions[:, 1],
                }
            )

    assignments = (
        pieces.select("number", "draw", "row.length")
        .withColumn("group", F.pmod("draw", F.lit(n_groups)).cast("int"))
        .repartitionById(n_groups, "group")
        .sortWithinPartitions("group", F.desc("length"), "draw", "number")
        .mapInArrow(pack_partition, "number long, sequence_id long, offset long")
    )
    joined = pieces.join(assignments.hint("shuffle_hash"), "number")
    return joined.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences: ``sequence_id, ids, doc_ids, offsets``."""
    parts = F.col("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "parts"
            )
        )
        .select(
            "sequence_id",
            F.aggregate(
                parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )
