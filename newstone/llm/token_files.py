"""Store a corpus as one stream of token ids in document order, compressed in range-coded blocks.

Each file holds a range of documents. Parquet is used only as a container, so that Spark's committer
and file splitting work on any file system. A row stores a block, its offset in the stream, and the
ids and lengths of its documents.

Three context models predict each id. Order 0 tracks the frequency of every id, while orders 1 and 2
predict the id that recently followed the previous one or two ids. Predictions are mixed linearly,
with weights learned for each combination of order-1 and order-2 confidence. All state is reset per
block and all arithmetic is integer, so blocks decode independently and identically on any machine.

A block is split into lanes of consecutive ids. Lanes have their own range coders but share the
models, so one vectorized operation codes an id in every lane.

Block layout (little-endian): a header with a CRC-32 of the ids; the delta-encoded distinct ids and
per-lane word counts, zlib-compressed; the lanes' 32-bit words; a CRC-32 of all preceding bytes.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    distinct,
    flat_bytes,
    list_column,
)
from newstone.llm.documents import DOCUMENT_KEY, key_columns, text_or_empty
from newstone.llm.ordering import exclusive_prefix_sum
from newstone.llm.tokens import broadcast_encoder, get_tokenizer_path
from newstone.llm.workspace import configure_session
from newstone.session import resolve_output_folder
from newstone.sources.files import SharedPath

# Documents never span rows. A row has multiple blocks only if its document exceeds the block size.
_ROW_SCHEMA = "part_start long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}

MAX_BLOCK_IDS = 1 << 20

# Magic, id count, distinct id count, compressed table size in bytes, CRC-32 of the ids.
_HEADER = struct.Struct("<4s4I")
_MAGIC = b"NRC1"
_WEIGHT_BITS = 8
# A coder's range stays between 2**30 and 2**62, and is renormalized by one word on underflow.
_FLOOR_BITS = 30
_WORD_BITS = 32
_CONFIDENCE_BITS = 4
_ORDER2_BITS = 18
# Confidence transition table: for each current value, the next value after a miss and after a hit.
_NEXT_CONFIDENCE = np.array(
    [[max(c - 1, 0), min(c + 3, 15)] for c in range(16)], np.int32
).ravel()


def compressed_token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token files, then read back a summary per document.

    Each run writes to the next numbered folder under ``tokens``, so a rerun or an interrupted run
    never modifies files that a training job may be reading.
    """
    tokens_dir = SharedPath(spark, resolve_output_folder(spark, output_dir)) / "tokens"
    latest_version = max(
        (int(name) for name in tokens_dir.children() if name.isdecimal()), default=0
    )
    path = str(tokens_dir / f"{latest_version + 1:04}")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(
        documents, path, get_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_size: int = MAX_BLOCK_IDS,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the ids to a new folder.

    Rows are ordered by ascending ``doc_id``, nulls last, with ties broken by text hash. Duplicate
    rows are kept. Null or empty text yields only the end id, and a text may span any number of
    blocks. Other columns are ignored. Empty input produces a folder with no blocks.
    """
    get_encoder = broadcast_encoder(tokenizer_path)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenized_batches = (
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": binary_column(
                        *get_encoder().encode_ended(batch["text"], end_id)
                    ),
                }
            )
            for batch in batches
        )
        n_ids_written = 0
        for group in _block_groups(tokenized_batches, block_size):
            data, offsets = flat_bytes(group["ids"])
            ids = data.view("<u4")
            blocks = [
                encode_block(ids[i:][:block_size])
                for i in range(0, len(ids), block_size)
            ]
            yield pa.record_batch(
                {
                    "part_start": [n_ids_written],
                    "n_ids": [len(ids)],
                    "doc_ids": list_column(group["doc_id"], [0, len(group)]),
                    "lengths": [np.diff(offsets) // 4],
                    "blocks": [blocks],
                }
            )
            n_ids_written += len(ids)

    (
        documents.select(
            *key_columns(), F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
        .mapInArrow(compress_partition, _ROW_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.options(**_PARQUET_OPTIONS)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails the job. Only one
    token count per file is collected to the driver.
    """
    blocks_df = (
        configure_session(spark).read.schema(f"{_ROW_SCHEMA}, part int").parquet(path)
    )
    partition_totals = dict(blocks_df.groupBy("part").sum("n_ids").collect())
    start = exclusive_prefix_sum(partition_totals, F.col("part")) + F.col("part_start")
    return blocks_df.select(
        start.alias("start"), "doc_ids", "lengths", "blocks"
    ).mapInArrow(_decompress, "doc_id long, start long, n_tokens long, ids binary")


def _block_groups(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive documents to fit in one block. Oversized documents are yielded alone."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while (offsets := flat_bytes(pending["ids"])[1])[-1] > 4 * block_size:
            n_docs = max(1, np.searchsorted(offsets, 4 * block_size, "right") - 1)
            yield pending.slice(0, n_docs)
            pending = pending.slice(n_docs)
    if pending:
        yield pending


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            ids = np.concatenate([decode_block(block) for block in blocks.as_py()])
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlock(
                    "The documents' lengths do not add up to the block's ids"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": binary_column(ids, offsets).cast(pa.binary()),
                }
            )


class CorruptBlock(ValueError):
    """Raised when a block fails an integrity check."""


class _MixtureModel:
    """Per-block models. Call ``predict``, ``symbol_at`` (if decoding), ``interval``, ``learn``."""

    def __init__(self, n_symbols: int, n_lanes: int):
        self._slot_bits = max(16, (n_symbols - 1).bit_length() + 2)
        self.total_bits = self._slot_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        # Each entry packs the predicted symbol in the high bits and its confidence in the low bits.
        self._tables = np.zeros(n_symbols + (1 << _ORDER2_BITS), np.int32)
        self._contexts = np.zeros((2, n_lanes), np.int64)
        self._contexts[1] = n_symbols
        # Hit counts per mixing context: neither order, order 1 only, order 2 only, both.
        self._outcomes = np.tile([8, 1, 1, 0], (2 << 2 * _CONFIDENCE_BITS, 1))
        self._unlearned: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_steps = 0
        self._rebuild()

    def predict(self) -> None:
        entries = self._tables.take(self._contexts)
        self._guesses = entries >> _CONFIDENCE_BITS
        self._confidence = entries & (1 << _CONFIDENCE_BITS) - 1
        confidence_key = self._confidence[0] << _CONFIDENCE_BITS | self._confidence[1]
        self._situation = (
            confidence_key * 2 + (self._guesses[0] == self._guesses[1])
        ).astype(np.int64)
        self._spikes = self._guess_weights.take(self._situation, axis=1)
        self._rest = self._rest_weights.take(self._situation)

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size of each lane's symbol in its mixed distribution."""
        symbols_i32 = symbols.astype(np.int32)
        self._hits = self._guesses == symbols_i32
        mass_below = self._spikes * (self._guesses < symbols_i32)
        hit_mass = self._spikes * self._hits
        start = self._rest * self._starts.take(symbols) + mass_below[0] + mass_below[1]
        return start, self._rest * self._sizes.take(symbols) + hit_mass[0] + hit_mass[1]

    def symbol_at(self, targets: np.ndarray) -> np.ndarray:
        """Find each target's symbol: subtract the order-1 and order-2 mass, then look up order 0."""
        if self._slots is None:
            self._slots = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        mass_below = targets - self._rest * self._starts.take(self._guesses)
        order2_is_lower = self._guesses[1] < self._guesses[0]
        mass_below[0] -= self._spikes[1] * order2_is_lower
        mass_below[1] -= self._spikes[0] * ~order2_is_lower
        mass_below = np.minimum(np.maximum(mass_below, 0), self._spikes)
        return self._slots.take(
            (targets - mass_below[0] - mass_below[1]) // self._rest, mode="clip"
        )

    def learn(self, symbols: np.ndarray) -> None:
        confidence = _NEXT_CONFIDENCE.take(self._confidence * 2 + self._hits)
        prediction_delta = (symbols.astype(np.int32) - self._guesses) * (
            self._confidence == 0
        )
        entries = (self._guesses + prediction_delta) << _CONFIDENCE_BITS | confidence
        self._tables.put(self._contexts, entries)
        bigram_hash = (self._contexts[0] * 0x9E3779B1 >> 8) + symbols
        self._contexts[1] = (bigram_hash & (1 << _ORDER2_BITS) - 1) + len(self._counts)
        self._contexts[0] = symbols
        hits = self._hits.view(np.uint8)
        self._unlearned.append((symbols, self._situation * 4 + (hits[0] + 2 * hits[1])))
        self._n_steps += 1
        # Frequencies and weights change fastest early on, so rebuild them at increasing intervals.
        if len(self._unlearned) > min(self._n_steps // 4, 63):
            seen_symbols, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._unlearned.clear()
            self._counts += 8 * np.bincount(seen_symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._rebuild()

    def _rebuild(self) -> None:
        free_slots = (1 << self._slot_bits) - len(self._counts)
        self._sizes = (self._counts * free_slots // self._counts.sum() + 1).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        self._slots = None
        _, order1_hits, order2_hits, joint_hits = self._outcomes.T
        scale = 1 << _WEIGHT_BITS
        weights = (
            np.stack([order1_hits, order2_hits + joint_hits])
            * (scale - 1)
            // self._outcomes.sum(axis=1)
        )
        self._rest_weights = (scale - weights.sum(axis=0)).astype(np.int32)
        self._guess_weights = (weights << self._slot_bits).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress between 1 and ``MAX_BLOCK_IDS`` unsigned 32-bit ids into a block."""
    if not 0 < len(ids) <= MAX_BLOCK_IDS:
        raise ValueError(f"A block holds from 1 to {MAX_BLOCK_IDS} ids")
    ids = np.ascontiguousarray(ids, "<u4")
    alphabet, symbols = _dictionary_encode(ids)
    n_lanes = max(1, min(4 * isqrt(len(ids)), len(ids) // 64))
    lanes = np.pad(symbols, (0, -len(ids) % n_lanes), "edge").reshape(n_lanes, -1)
    words, n_words = _encode_lanes(lanes.T.copy(), len(alphabet))
    tables = np.concatenate([np.diff(alphabet, prepend=0), n_words]).astype("<u4")
    tables = zlib.compress(tables.tobytes(), 1)
    header = _HEADER.pack(_MAGIC, len(ids), len(alphabet), len(tables), zlib.crc32(ids))
    body = header + tables + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlock`` if either checksum fails."""
    body = memoryview(block)[:-4]
    if block[:4] != _MAGIC or zlib.crc32(body).to_bytes(4, "little") != block[-4:]:
        raise CorruptBlock("The block's bytes do not match their checksum")
    _, n_ids, n_symbols, table_bytes, checksum = _HEADER.unpack_from(body)
    tables_end = _HEADER.size + table_bytes
    tables = np.frombuffer(zlib.decompress(body[_HEADER.size : tables_end]), "<u4")
    alphabet = np.cumsum(tables[:n_symbols], dtype="<u4")
    n_words = tables[n_symbols:]
    words = np.frombuffer(body[tables_end:], "<u4").astype(np.int64)
    steps = _decode_lanes(words, n_words, -(-n_ids // len(n_words)), n_symbols)
    ids = alphabet.take(steps).T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock("The decoded ids do not match their checksum")
    return ids


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each input id's index into them."""
    if ids.max() >= 4 * MAX_BLOCK_IDS:
        alphabet = distinct(ids)
        return alphabet, np.searchsorted(alphabet, ids)
    present = np.zeros(ids.max() + 1, bool)
    present[ids] = True
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1).take(ids)


def _encode_lanes(steps: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-code all lanes and return their concatenated words and per-lane word counts."""
    n_lanes = steps.shape[1]
    model = _MixtureModel(n_symbols, n_lanes)
    min_width = 1 << _FLOOR_BITS
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, min_width << _WORD_BITS)
    emitted = []
    for step in steps:
        symbols = step.astype(np.int64)
        model.predict()
        start, size = model.interval(symbols)
        width >>= model.total_bits
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < min_width)
        renorm_low = low[renorm_lanes]
        emitted.append((renorm_lanes, renorm_low >> _FLOOR_BITS))
        low[renorm_lanes] = (renorm_low & min_width - 1) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(symbols)
    emitted.append((np.arange(n_lanes), (low + min_width - 1) >> _FLOOR_BITS))
    lanes, words = map(np.concatenate, zip(*emitted))
    words = words[np.argsort(lanes.astype(np.uint16), kind="stable")]
    # A lane's code is a fraction below one, so carries never propagate past its first word.
    carry_indices = np.flatnonzero(words >> _WORD_BITS)
    while len(carry_indices):
        words[carry_indices] -= 1 << _WORD_BITS
        words[carry_indices - 1] += 1
        carry_indices = carry_indices[words[carry_indices - 1] >> _WORD_BITS > 0] - 1
    return words, np.bincount(lanes)


def _decode_lanes(
    words: np.ndarray, n_words: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    n_lanes = len(n_words)
    model = _MixtureModel(n_symbols, n_lanes)
    min_width = 1 << _FLOOR_BITS
    leftover_bits = _WORD_BITS - _FLOOR_BITS
    offsets = lengths_to_offsets(n_words)
    words = np.insert(words, offsets[1:], 0)
    # The decoder reads a 62-bit window, so each refill spans two words.
    refills = (words[:-1] & (1 << leftover_bits) - 1) << _FLOOR_BITS | words[
        1:
    ] >> leftover_bits
    cursor = offsets[:-1] + np.arange(n_lanes) + 1
    code = words[cursor - 1] << _FLOOR_BITS | words[cursor] >> leftover_bits
    width = np.full(n_lanes, min_width << _WORD_BITS)
    steps = np.empty((n_steps, n_lanes), np.int32)
    for step in steps:
        model.predict()
        width >>= model.total_bits
        step[:] = model.symbol_at(
            (code.view(np.uint64) // width.view(np.uint64)).astype(np.int32)
        )
        symbols = step.astype(np.int64)
        start, size = model.interval(symbols)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < min_width)
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | refills[cursor[renorm_lanes]]
        )
        cursor[renorm_lanes] += 1
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(symbols)
    return steps
