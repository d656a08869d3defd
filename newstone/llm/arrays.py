"""NumPy helpers for Arrow columns, ragged arrays, 64-bit hashing of byte strings, and logits."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Masks that keep the first n bytes of a little-endian word, for n from 0 to 8.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary column from the slices of ``data`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from the slices of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return values[changes(values)]


def true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of True, split at the given offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span."""
    words = sliding_uint64_view(data)
    hashes = splitmix64_mix(words[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_words = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_tail_words)
    offset = concat_ranges(1, n_tail_words) * 8
    tail = (
        words[starts[span] + offset]
        & BYTE_PREFIX_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    tail = splitmix64_mix(tail + offset.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(tail, lengths_to_offsets(n_tail_words)[:-1])
    return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA


def softplus(logits: np.ndarray | float) -> np.ndarray:
    """Compute ``log(1 + exp(logits))``, the log loss for label 0."""
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to the probability of label 1."""
    return 1 / (1 + np.exp(-np.maximum(logits, -700)))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key to about ``batch_size`` rows, never splitting a key."""
    pending = None
    for batch in batches:
        for offset in range(0, batch.num_rows, batch_size):
            chunk = batch.slice(offset, batch_size)
            pending = chunk if pending is None else pa.concat_batches([pending, chunk])
            last_key_start = np.flatnonzero(changes(pending[key].to_numpy()))[-1]
            if last_key_start:
                yield pending.slice(0, last_key_start)
                pending = pending.slice(last_key_start)
    if pending is not None:
        yield pending
