"""Fixed-length feature vectors for whole texts, with values between 0 and 1.

The features are based on statistics commonly used to filter web corpora (Rae et al., "Scaling
language models", 2021): length, character classes, word and line shapes, and repetition. A hashed
bag of words covers what those miss. Fractions are square-root transformed so that small ones are
weighted in line with the evidence they carry.
"""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from newstone.llm.arrays import (
    changes,
    flat_bytes,
    owners,
    splitmix64_mix,
    span_hashes,
    true_runs,
)


def _build_byte_classes(*groups: str) -> np.ndarray:
    """Map each byte to its group index, with fallback classes for other ASCII and non-ASCII."""
    table = np.where(np.arange(256) < 0x80, len(groups), len(groups) + 1).astype(
        np.uint8
    )
    for class_id, group in enumerate(groups):
        table[list(group.encode())] = class_id
    return table


_CHARACTER_CLASSES = _build_byte_classes(
    ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation
)
_EDGE_CLASSES = _build_byte_classes(
    ascii_lowercase, ascii_uppercase, digits, ".?", ",;:"
)
_N_CHARACTERS = int(_CHARACTER_CLASSES.max()) + 1
_N_EDGES = int(_EDGE_CLASSES.max()) + 1
_N_WORD_LENGTHS = 16
_N_LINE_LENGTHS = 12
_N_TEXT_LENGTHS = 16
_N_WORD_BUCKETS = 32
_PHRASE_WORDS = (1, 2, 4, 8)

N_FEATURES = (
    _N_CHARACTERS
    + 3 * _N_EDGES
    + _N_WORD_LENGTHS
    + _N_LINE_LENGTHS
    + _N_TEXT_LENGTHS
    + _N_WORD_BUCKETS
    + len(_PHRASE_WORDS)
    + 2
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Texts must be non-null; an empty text yields all zeros."""
    data, offsets = flat_bytes(texts)
    words = _TextSegments(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    lines = _TextSegments(data, offsets, (data != 0x0A) & (data != 0x0D))
    classes_by_text = np.split(_CHARACTER_CLASSES[data], offsets[1:-1])
    class_counts = [
        np.bincount(classes, minlength=_N_CHARACTERS) for classes in classes_by_text
    ]
    fractions = np.column_stack(
        [
            np.array(class_counts) / np.maximum(np.diff(offsets), 1)[:, None],
            words.shares(
                np.minimum(words.lengths, _N_WORD_LENGTHS) - 1, _N_WORD_LENGTHS
            ),
            words.shares(_EDGE_CLASSES[data[words.starts]], _N_EDGES),
            words.shares(
                _EDGE_CLASSES[data[words.starts + words.lengths - 1]], _N_EDGES
            ),
            words.shares(
                (words.hashes % np.uint64(_N_WORD_BUCKETS)).astype(int), _N_WORD_BUCKETS
            ),
            words.shares(changes(words.text, words.hashes), 2)[:, 0],
            *[words.repeated_share(ngram_size) for ngram_size in _PHRASE_WORDS],
            lines.shares(
                np.minimum(np.frexp(lines.lengths)[1], _N_LINE_LENGTHS) - 1,
                _N_LINE_LENGTHS,
            ),
            lines.shares(
                _EDGE_CLASSES[data[lines.starts + lines.lengths - 1]], _N_EDGES
            ),
            lines.repeated_share(1),
        ]
    )
    # Thermometer-encode the log2 word count: each feature ramps from 0 to 1 over one doubling.
    length_features = np.clip(
        np.log2(words.counts + 1)[:, None] - np.arange(_N_TEXT_LENGTHS), 0, 1
    )
    return np.hstack([np.sqrt(fractions), length_features]).astype("<f2")


class _TextSegments:
    """The words or lines in a batch of texts, defined as contiguous runs in a byte mask."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, segment_mask: np.ndarray):
        self.starts, self.lengths = true_runs(segment_mask, offsets)
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
        self.text = owners(self.counts)
        self.hashes = splitmix64_mix(span_hashes(data, self.starts, self.lengths))

    def shares(self, classes: np.ndarray, n_classes: int) -> np.ndarray:
        """Return the fraction of segments in each class, per text."""
        counts = np.bincount(
            self.text * n_classes + classes, None, len(self.counts) * n_classes
        )
        return counts.reshape(-1, n_classes) / np.maximum(self.counts, 1)[:, None]

    def repeated_share(self, ngram_size: int) -> np.ndarray:
        """Return the fraction of segment n-grams that duplicate an earlier one, per text."""
        n_ngrams = max(len(self.text) - ngram_size + 1, 0)
        ngram_hashes = self.hashes[:n_ngrams]
        text_indices = self.text[:n_ngrams]
        for offset in range(1, ngram_size):
            ngram_hashes = (
                splitmix64_mix(ngram_hashes) + self.hashes[offset : offset + n_ngrams]
            )
        # Pack the text index into the high bits so that one sort groups duplicates within each text.
        shift = np.uint64(64 - len(self.counts).bit_length())
        keys = text_indices.astype(np.uint64) << shift | ngram_hashes >> (
            np.uint64(64) - shift
        )
        keys = np.sort(keys[text_indices == self.text[ngram_size - 1 :]])
        n_duplicates = np.bincount(
            (keys[~changes(keys)] >> shift).astype(int), None, len(self.counts)
        )
        return n_duplicates / np.maximum(self.counts - ngram_size + 1, 1)
