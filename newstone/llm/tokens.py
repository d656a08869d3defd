"""Tokenize text with a ``tokenizers`` file, caching ids so each distinct word is encoded once."""

import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newstone.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flat_bytes,
    span_hashes,
)
from newstone.llm.documents import text_or_empty
from newstone.llm.workspace import configure_session

_WORDS_PER_CALL = 128
# A single-token sentinel that marks the end of the preceding word's ids.
_WORD_SEPARATOR = b" ~"
# Covers every kind of word boundary, to check that splitting does not change a tokenizer's output.
_PROBE_TEXT = (
    "It's 12.5,  isn't it?\n\nCafé\tau lait... A.\nB;c:d! 'x' \n (é) of the end.\n"
)

MAX_CACHE_BYTES = 64 * 1024 * 1024


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Caches token ids per word in flat arrays, and resets when it exceeds its memory limit.

    ``encode`` maps a binary column of words to a binary column of unsigned 32-bit ids. Entries are
    looked up by hash, then compared byte for byte to guard against hash collisions.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._clear()

    def ids(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, given flat text bytes and a word-start mask."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_column(data, boundaries).dictionary_encode()
        encoded, word_offsets = flat_bytes(
            self._lookup(words.dictionary).take(words.indices)
        )
        return (
            encoded.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _lookup(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        data, offsets = flat_bytes(words)
        hashes = span_hashes(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        entries = self._entries[positions]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        misses = order[is_miss[order]]
        if len(misses):
            entries[misses] = len(self._words) + np.arange(len(misses))
            # Update in a single assignment so that an encoding failure leaves the cache unchanged.
            self._hashes, self._entries, self._words, self._ids = (
                np.insert(self._hashes, positions[misses], hashes[misses]),
                np.insert(self._entries, positions[misses], entries[misses]),
                pa.concat_arrays([self._words, words.take(misses)]),
                pa.concat_arrays([self._ids, self._encode(words.take(misses))]),
            )
        return self._ids.take(entries)

    def _clear(self) -> None:
        """Reset to an empty-word sentinel with the maximum hash, which keeps lookups in bounds."""
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entries = np.zeros(1, np.int32)
        self._words = self._ids = pa.array([b""], pa.large_binary())


class TextEncoder:
    """Produces the same ids as the tokenizer, calling it only for words not cached on this worker.

    Byte-level tokenizers never merge across word boundaries, so texts are split into words. Texts
    are encoded whole for other tokenizers, or if splitting changes the ids of a probe text.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider_ids, _ = self._ask_library(pa.array([_WORD_SEPARATOR]))
        self._cache = WordCache(self._encode_words)
        self.by_word = _is_byte_level(json.loads(definition))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.by_word &= self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Texts must be non-null."""
        data, offsets = flat_bytes(texts)
        is_boundary = (
            _word_boundary_mask(data) if self.by_word else np.zeros(len(data), bool)
        )
        return self._cache.ids(data, offsets, is_boundary)

    def encode_ended(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but append ``end_id`` to each text's ids."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching those that can be safely delimited, as call overhead dominates."""
        empty, separator = (
            pa.scalar(text, words.type) for text in (b"", _WORD_SEPARATOR)
        )
        delimited = pc.binary_join_element_wise(words, empty, separator)
        data, offsets = flat_bytes(delimited)
        can_batch = np.isin(data[offsets[:-1]], list(b" \n")) & self.by_word
        can_batch &= _word_boundary_mask(data)[offsets[1:] - len(_WORD_SEPARATOR)]
        can_batch &= (
            np.add.reduceat(data == _WORD_SEPARATOR[-1], offsets[:-1], dtype=np.int32)
            == 1
        )

        data, offsets = flat_bytes(delimited.filter(can_batch))
        batches = binary_column(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data))
        )
        ids, _ = self._ask_library(batches)
        word_ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(word_ends) != can_batch.sum():
            return binary_column(*self._ask_library(words))
        batched = binary_column(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
        unbatched = binary_column(*self._ask_library(words.filter(~can_batch)))
        positions = (
            np.where(
                can_batch, can_batch.cumsum(), len(batched) + (~can_batch).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([batched, unbatched]).take(positions)

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), []
        for text in texts.to_numpy(zero_copy_only=False):
            [encoding] = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace")], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            lengths.append(len(encoding))
        return np.array(ids, "<u4"), lengths_to_offsets(lengths)


def broadcast_encoder(tokenizer_path: str) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function tasks call to get their worker's encoder."""
    definition = configure_session().sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return lambda: _get_worker_encoder(definition.value)


def token_ids(text: Column | str, tokenizer_path: str, end_id: int) -> Column:
    """Return a whole text's ids followed by ``end_id``, as little-endian unsigned 32-bit integers.

    No special tokens are added, and null text is treated as empty.
    """
    get_encoder = broadcast_encoder(tokenizer_path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return binary_column(*get_encoder().encode_ended(texts, end_id)).cast(
            pa.binary()
        )

    return encode(text_or_empty(text))


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def _is_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level and no added token crosses a word boundary."""
    return "ByteLevel" in json.dumps(definition["pre_tokenizer"]) and not any(
        token["rstrip"]
        or token["single_word"]
        or _word_boundary_mask(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in definition["added_tokens"]
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed after a visible character, and each ``.,`` after a letter."""
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    # These are the UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[1:] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return is_boundary
