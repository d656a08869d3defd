"""SentencePiece byte-pair encoding (BPE) and decoding as column functions.

The ``sentencepiece`` library is only used to load the model. Each batch of texts is split into
words, and words missing from the worker's cache are encoded together in vectorised merge rounds.
"""

from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from newstone.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    changes,
    distinct,
    flat_bytes,
    list_column,
    owners,
    concat_ranges,
)
from newstone.llm.documents import (
    result_column,
    expand_results,
    unused_column_name,
    text_or_empty,
)
from newstone.llm.tokens import WordCache, get_tokenizer_path
from newstone.llm.workspace import configure_session

# SentencePiece represents a space with this character.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Sample text used to detect unsupported model types and normalisation rules.
_PROBE_TEXT = " Ｆull  width ﬁne\ttokenization of unbelievably 12345 \N{EGYPTIAN HIEROGLYPH A001} <s> é "
# The surrogateescape error handler maps each invalid UTF-8 byte to one of these surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)

NO_MERGE = np.iinfo(np.int32).max
# Marks positions that have been merged into the preceding piece.
_MERGED_SENTINEL = -1


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its SentencePiece ids and decoded text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return round_trip(documents, get_tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


class PieceModel:
    """A BPE model with byte fallback, a dummy prefix and no normalisation.

    Raises ``ValueError`` for unsupported models, detected by comparing the encoding of a probe text
    with that of the ``sentencepiece`` library.
    """

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._n_pieces = processor.get_piece_size()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in range(self._n_pieces)]
        )
        vocab, self._surfaces = _vocabulary(processor)
        self._opens_word = np.zeros(self._n_pieces, bool)
        self._opens_word[
            [piece_id for piece, piece_id in vocab.items() if piece[0] == " "]
        ] = True

        # Out-of-vocabulary characters use the symbol n_pieces + code point until byte fallback runs.
        self._symbols = np.arange(0x110000, dtype=np.int32) + self._n_pieces
        for piece in filter(lambda piece: len(piece) == 1, vocab):
            self._symbols[ord(piece)] = vocab[piece]
        symbol_ids = {
            c: int(self._symbols[ord(c)]) for c in set("".join(vocab))
        } | vocab
        costs = [-processor.get_score(piece_id) for piece_id in range(self._n_pieces)]
        ranks = np.unique(costs, return_inverse=True)[1].tolist()
        self._merges = MergeTable(
            {
                (symbol_ids[piece[:split]], symbol_ids[piece[split:]]): (
                    ranks[piece_id],
                    piece_id,
                )
                for piece, piece_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in symbol_ids and piece[split:] in symbol_ids
            }
        )
        bigrams = {ord(a) << 32 | ord(b) for piece in vocab for a, b in pairwise(piece)}
        self._adjacent = np.array(sorted(bigrams))
        self._cache = WordCache(self._encode_words)

        has_multiword_piece = any(" " in piece.lstrip(" ") for piece in vocab)
        if has_multiword_piece or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                "Only byte-pair models with byte fallback and no normalisation work"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must not be null."""
        data, offsets = flat_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        is_space = data == ord(" ")
        is_word_start = is_space & ~np.roll(is_space, 1)
        ids, offsets = self._cache.ids(
            data, offsets + lengths_to_offsets(is_nonempty), is_word_start
        )
        return list_column(ids.view(np.int32), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Lists must not be null."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._n_pieces:
            raise ValueError(f"Ids must be from 0 to {self._n_pieces - 1}")
        control_idx = np.flatnonzero(self._is_control[ids])
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.delete(ids, control_idx)
        offsets = offsets - np.searchsorted(control_idx, offsets)
        has_prefix = np.diff(offsets) > 0
        has_prefix[has_prefix] = self._opens_word[ids[offsets[:-1][has_prefix]]]
        data, piece_offsets = flat_bytes(self._surfaces.take(ids))
        offsets = piece_offsets[offsets]
        spans = zip(offsets[:-1] + has_prefix, offsets[1:])
        return pa.array(
            [_decode_utf8_lossy(data[start:end].tobytes()) for start, end in spans],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = [
            _decode_utf8_lossy(word) for word in words.to_numpy(zero_copy_only=False)
        ]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        # Merges cannot cross a bigram that occurs in no piece, so text without spaces can be split there.
        bigrams = code_points[:-1] << 32 | code_points[1:]
        is_unmergeable = (
            self._adjacent.take(np.searchsorted(self._adjacent, bigrams), mode="clip")
            != bigrams
        )
        split_points = distinct(
            np.concatenate([offsets, np.flatnonzero(is_unmergeable) + 1])
        )
        symbols, segment_idx = self._merges.merge(
            self._symbols[code_points].astype(np.int64), np.diff(split_points)
        )

        oov_idx = np.flatnonzero(symbols >= self._n_pieces)
        oov_bytes = [
            chr(symbol - self._n_pieces).encode()
            for symbol in symbols[oov_idx].tolist()
        ]
        n_ids = np.ones(len(symbols), np.int64)
        n_ids[oov_idx] = list(map(len, oov_bytes))
        ids = np.repeat(symbols, n_ids).astype("<u4")
        starts = lengths_to_offsets(n_ids)
        fallback_ids = self._byte_ids[np.frombuffer(b"".join(oov_bytes), np.uint8)]
        ids[concat_ranges(starts[oov_idx], n_ids[oov_idx])] = fallback_ids
        return binary_column(
            ids, starts[np.searchsorted(split_points[segment_idx], offsets)]
        )


def encode(text: Column | str, model_path: str) -> Column:
    """Encode text as token ids, without BOS or EOS. Null or empty text returns an empty array."""
    get_model = _broadcast_model(model_path)

    @F.arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        return get_model().encode(texts)

    return encode_pieces(text_or_empty(text))


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. A null or empty array returns an empty string.

    Control tokens are skipped, and each invalid UTF-8 byte is replaced with U+FFFD. A null or
    out-of-vocabulary id fails the job.
    """
    get_model = _broadcast_model(model_path)

    @F.arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return get_model().decode(id_lists)

    return decode_pieces(F.coalesce(ids, F.array()).cast("array<int>"))


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` columns by encoding and decoding each text in a single UDF pass.

    Rows are processed independently, so duplicates are preserved and nulls in other columns have no
    effect. Null text is treated as empty, and existing ``ids`` and ``decoded`` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    get_model = _broadcast_model(model_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_model().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_model().decode(ids)], ["ids", "decoded"]
        )

    tokenized_df = documents.withColumn(
        unused_column_name(documents), encode_and_decode(text_or_empty())
    )
    return expand_results(
        tokenized_df,
        ids=result_column(tokenized_df)["ids"],
        decoded=result_column(tokenized_df)["decoded"],
    )


def _broadcast_model(model_path: str) -> Callable[[], PieceModel]:
    content = configure_session().sparkContext.broadcast(Path(model_path).read_bytes())
    return lambda: _load_worker_model(content.value)


@lru_cache(maxsize=1)
def _load_worker_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _vocabulary(processor: SentencePieceProcessor) -> tuple[dict[str, int], pa.Array]:
    """Return the piece-to-id mapping for mergeable pieces and the decoded bytes for every id."""
    vocab, surfaces = {}, []
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            vocab[piece] = piece_id
            surfaces.append(piece.encode())
    return vocab, pa.array(surfaces, pa.large_binary())


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class MergeTable:
    """Lookup table from symbol pair to merge rank (lowest merges first) and merged symbol."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        pairs = sorted(merges)
        sentinel_key = np.iinfo(np.int64).max
        self._keys = np.array(
            [left << 32 | right for left, right in pairs] + [sentinel_key]
        )
        entries = np.array([merges[pair] for pair in pairs] + [(NO_MERGE, -1)])
        self._ranks, self._results = entries.T.copy()

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to concatenated words and return the final symbols and their word indices.

        Standard BPE merges one pair at a time, choosing the leftmost pair of lowest rank. To reduce
        the number of rounds for long words, each round here merges all pairs of that rank at once.
        This is incorrect when a merge creates a pair that takes priority over the next existing
        one. However, a segmentation is correct if every two adjacent pieces are unchanged when
        re-encoded in isolation, so piece boundaries are rechecked that way until none changes. Each
        change moves a higher-priority merge earlier, which guarantees termination.
        """
        word_idx = owners(lengths)
        offsets = lengths_to_offsets(lengths)
        pieces, needs_recheck = self._rounds(symbols, lengths, at_once=True)
        boundaries = np.flatnonzero(
            (pieces != _MERGED_SENTINEL) & needs_recheck[word_idx] & ~changes(word_idx)
        )
        while len(boundaries):
            starts = np.append(np.flatnonzero(pieces != _MERGED_SENTINEL), len(pieces))
            check_idx = _every_other_in_runs(np.searchsorted(starts, boundaries))
            pair_starts = starts[check_idx - 1]
            pair_ends = starts[check_idx + 1]
            positions = concat_ranges(pair_starts, pair_ends - pair_starts)
            reencoded, _ = self._rounds(
                symbols[positions], pair_ends - pair_starts, at_once=False
            )
            changed_idx = distinct(
                owners(pair_ends - pair_starts)[reencoded != pieces[positions]]
            )
            pieces[positions] = reencoded
            pending = np.concatenate(
                [boundaries, pair_starts[changed_idx], pair_ends[changed_idx]]
            )
            boundaries = np.setdiff1d(
                pending, np.concatenate([starts[check_idx], offsets])
            )
        return pieces[pieces != _MERGED_SENTINEL], word_idx[pieces != _MERGED_SENTINEL]

    def _rounds(
        self, symbols: np.ndarray, lengths: np.ndarray, at_once: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged pieces at their start positions and a mask of words with simultaneous merges."""
        symbols, word_idx, positions = (
            symbols.copy(),
            owners(lengths),
            np.arange(len(symbols)),
        )
        pieces = np.full(len(symbols), _MERGED_SENTINEL)
        needs_recheck = np.zeros(len(lengths), bool)
        pair_rows = self._pairs_at(positions, symbols, word_idx)
        while len(symbols):
            starts = np.flatnonzero(changes(word_idx))
            ranks = self._ranks[pair_rows]
            word_lengths = np.diff(starts, append=len(word_idx))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), word_lengths)
            is_active = min_ranks != NO_MERGE
            pieces[positions[~is_active]] = symbols[~is_active]
            merge_idx = _every_other_in_runs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            is_leftmost = changes(word_idx[merge_idx])
            needs_recheck[word_idx[merge_idx[~is_leftmost]]] = at_once
            merge_idx = merge_idx[is_leftmost | at_once]
            symbols[merge_idx] = self._results[pair_rows[merge_idx]]
            is_active[merge_idx + 1] = False
            merge_idx = np.cumsum(is_active)[merge_idx] - 1
            symbols = symbols[is_active]
            word_idx = word_idx[is_active]
            positions = positions[is_active]
            pair_rows = pair_rows[is_active]
            stale_idx = np.concatenate([merge_idx[merge_idx > 0] - 1, merge_idx])
            pair_rows[stale_idx] = self._pairs_at(stale_idx, symbols, word_idx)
        return pieces, needs_recheck

    def _pairs_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the table row for the pair starting at each position. The last row means no merge."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_positions]
        rows = np.searchsorted(self._keys, keys)
        is_mergeable = (
            (self._keys[rows] == keys)
            & (word_idx[positions] == word_idx[next_positions])
            & (next_positions > positions)
        )
        return np.where(is_mergeable, rows, len(self._keys) - 1)


def _every_other_in_runs(indices: np.ndarray) -> np.ndarray:
    """Select every other value in each run of consecutive ascending indices, starting with the first."""
    starts = np.flatnonzero(changes(indices - np.arange(len(indices))))
    return indices[concat_ranges(0, np.diff(starts, append=len(indices))) % 2 == 0]
