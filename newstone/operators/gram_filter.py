"""Bloom filter over byte n-grams, used to find candidate match positions before a join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each text is scanned once per gram width in use. Short anchors are indexed whole, since their
# substrings would match nearly every word.
GRAM_BYTES = (16, 8, 6, 5, 4, 3, 2, 1)
# With one 64-bit word per gram, the false positive rate is one in two million positions. The
# filter is capped at 32 MB, so the rate only rises beyond four million grams.
MAX_FILTER_WORDS = 1 << 22

_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    0, 2**64, 8, np.uint64
) | np.uint64(1)
_OF_HIGH_WORD, _OF_KIND, *_OF_BITS = _HASH_MULTIPLIERS
_POSITIONS_PER_BATCH = 1 << 15
_PAD = b" "


@dataclass(frozen=True, eq=False)
class GramFilter:
    """Bloom filter with bit array ``bits`` and a (width, reach) pair per gram type in ``kinds``.

    The reach is the number of bytes a match may extend on either side of a gram, or None if
    unbounded.
    """

    bits: np.ndarray
    kinds: list[tuple[int, int | None]]

    @classmethod
    def of(cls, grams: DataFrame, max_words: int = MAX_FILTER_WORDS) -> "GramFilter":
        """Build a filter from rows with a binary ``gram`` and its ``reach`` (null if unbounded)."""
        is_local = F.col("reach").isNotNull().alias("is_local")
        by_kind = grams.groupBy(F.length("gram"), is_local)
        kinds = by_kind.agg(F.max("reach"), F.count("*")).collect()
        n_words = min(
            1 << sum(n_grams for *_, n_grams in kinds).bit_length(), max_words
        )

        def hash_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch["gram"].to_pylist()
                words = np.frombuffer(
                    b"".join(gram.ljust(16, b"\0") for gram in values), "<u8"
                )
                local_flags = batch["is_local"].to_numpy(zero_copy_only=False)
                keys = _keys(
                    words[::2],
                    words[1::2],
                    np.array(list(map(len, values))),
                    local_flags,
                )
                for multiplier in _OF_BITS:
                    yield pa.record_batch(
                        {
                            "place": _hash_to_bit_positions(
                                keys, multiplier, 64 * n_words
                            )
                        }
                    )

        bit_index = F.col("place")
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        word_masks = (
            grams.select("gram", is_local)
            .mapInArrow(hash_grams, "place long")
            .groupBy(F.shiftright(bit_index, 6).alias("word"))
            .agg(F.bit_or(mask).alias("mask"))
            .toArrow()
        )
        words = np.zeros(n_words, "<i8")
        words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
        return cls(
            words.view(np.uint8), [(width, reach) for width, _, reach, _ in kinds]
        )

    def candidates(
        self, texts: list[bytes | None]
    ) -> list[list[tuple[bytes, bytes | None]]]:
        """Return each text's distinct (gram, excerpt) pairs for the grams that pass the filter.

        The excerpt is None if the reach is unbounded. Otherwise it includes one extra character on
        each side for word boundary checks, padded with a space at the start and end of the text.
        """
        data = _PAD.join([b"", *(text or b"" for text in texts), _PAD * 16])
        lengths = np.array([len(text or b"") for text in texts], np.int64)
        ends = np.cumsum(lengths + 1)
        starts = ends - lengths
        candidates_by_text: list[dict] = [{} for _ in texts]
        for width, reach in self.kinds:
            offsets = self._passing(data, width, reach is not None) if width else starts
            text_indices = np.searchsorted(ends[:-1], offsets)
            bounds = np.column_stack(
                [text_indices, offsets, starts[text_indices], ends[text_indices]]
            )
            for text_index, offset, start, end in bounds.tolist():
                if start <= offset <= end - width and texts[text_index] is not None:
                    excerpt = (
                        None
                        if reach is None
                        else _slice_on_char_boundaries(
                            data,
                            max(offset - reach, start) - 1,
                            min(offset + width + reach, end) + 1,
                        )
                    )
                    candidates_by_text[text_index][
                        data[offset : offset + width], excerpt
                    ] = True
        return [list(text_candidates) for text_candidates in candidates_by_text]

    def _passing(self, data: bytes, width: int, is_local: bool) -> np.ndarray:
        """Return the offsets of grams with all bits set, pruning candidates after each probe."""
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        low_mask = np.uint64((1 << 8 * min(width, 8)) - 1)
        matched_offsets = []
        for batch_start in range(0, len(words) - 8, _POSITIONS_PER_BATCH):
            chunk = words[batch_start : batch_start + _POSITIONS_PER_BATCH + 8]
            high = chunk[8:] if width > 8 else np.zeros(1, np.uint64)
            keys = _keys(chunk[:-8] & low_mask, high, np.array([width]), is_local)
            offsets = np.arange(batch_start, batch_start + len(keys))
            for multiplier in _OF_BITS:
                bit_pos = _hash_to_bit_positions(keys, multiplier, 8 * len(self.bits))
                matched = np.flatnonzero(
                    self.bits[bit_pos >> 3] >> (bit_pos.astype(np.uint8) & 7) & 1
                )
                keys, offsets = keys[matched], offsets[matched]
            matched_offsets.append(offsets)
        return np.concatenate(matched_offsets)


def _keys(
    low: np.ndarray, high: np.ndarray, width: np.ndarray, is_local: np.ndarray | bool
) -> np.ndarray:
    """Hash each gram's low and high eight bytes, width and ``is_local`` flag into a 64-bit key."""
    return low + (
        high * _OF_HIGH_WORD + (2 * width + is_local).astype(np.uint64) * _OF_KIND
    )


def _hash_to_bit_positions(
    keys: np.ndarray, multiplier: np.uint64, n_bits: int
) -> np.ndarray:
    return (keys * multiplier >> np.uint64(65 - n_bits.bit_length())).view(np.int64)


def _slice_on_char_boundaries(data: bytes, start: int, end: int) -> bytes:
    while data[start] & 0xC0 == 0x80:
        start -= 1
    while data[end] & 0xC0 == 0x80:
        end += 1
    return data[start:end]
