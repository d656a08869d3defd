"""Exact substring deduplication using run-length compressed indexes over corpus shards.

A byte is removed if it falls in a ``min_bytes``-byte window that also starts earlier in the corpus.
Identical windows share the same minimizer (anchor), so texts are split into pieces, each covering a
run of windows with one anchor, and the pieces are sharded by anchor. Each shard can then be indexed
and searched independently without missing matches across shards.

Only pieces whose anchor occurs more than once are shuffled, and identical pieces are deduplicated
beforehand, keeping the earliest. The index finds the first occurrence of each window; all other
occurrences are repeats.

Each shard is indexed by its run-length compressed Burrows-Wheeler transform (BWT), with the suffix
array sampled only at run ends (Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs
bounded space", 2018). Matching statistics are computed in a backward streaming pass that compares
text only where a run boundary breaks the current match (Boucher et al., "PHONI", 2021).
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.functions.arrays import let
from newstone.llm.arrays import (
    BYTE_PREFIX_MASKS,
    GOLDEN_GAMMA,
    lengths_to_offsets,
    changes,
    distinct,
    flat_bytes,
    list_column,
    concat_ranges,
    splitmix64_mix,
    true_runs,
    rebatch_by_key,
    sliding_uint64_view,
)
from newstone.llm.documents import (
    DOCUMENT_KEY,
    attach_results,
    result_column,
    expand_results,
    key_columns,
    text_or_empty,
)
from newstone.llm.expressions import between, gaps
from newstone.llm.workspace import CheckpointFn, Workspace, configure_session, store
from newstone.operators.groups import HotKeys

MIN_BYTES = 100
PIECES_PER_SHARD = 4096
MAX_ANCHOR_PIECES = 4096
# Anchor length as a fraction of the window, for the initial pass and for re-splitting skewed anchors.
_ANCHOR_SHARE = 0.32
_LONGER_ANCHOR_SHARES = (0.8, 0.96, 1)

MAX_RUN_WINDOWS = 128
_CHUNK_BYTES = 15_000

# The initial suffix sort key holds this many prefix bytes, plus three bits for the actual prefix length.
_KEY_BYTES = 5


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte count and a SHA-256 digest of the remaining bytes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    repeats_df = find_repeats(documents)
    data = text_or_empty().cast("binary")
    spans = F.col("repeats")
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return repeats_df.select(
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(non_repeated_bytes(data, spans), 256).alias("kept_sha256"),
    )


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_anchor_pieces: int = MAX_ANCHOR_PIECES,
    keep: CheckpointFn = store,
) -> DataFrame:
    """Add a ``repeats`` column of maximal repeated UTF-8 byte spans, from ``start`` to ``end``.

    A span is repeated if its windows occur earlier: in a document with a smaller id (nulls last,
    ties broken by text hash) or at a smaller offset in the same document. Occurrences may overlap
    but never cross documents. Anchors with more than ``max_anchor_pieces`` distinct pieces are
    split, which does not affect the result.

    Null texts and texts shorter than ``min_bytes`` have no repeats. Rows with the same id and text
    count as one document and all receive its result. An existing ``repeats`` column is overwritten.
    Empty input returns an empty DataFrame.
    """
    joined_df = attach_results(
        documents, _find_repeat_spans(documents, min_bytes, max_anchor_pieces, keep)
    )
    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    return expand_results(
        joined_df, repeats=F.coalesce(result_column(joined_df)["repeats"], empty_spans)
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, keep: CheckpointFn = store
) -> DataFrame:
    """Remove repeated spans from ``text`` and drop fully repeated rows, keeping the same columns.

    Partially repeated characters are preserved. Texts without repeats, including null and empty
    ones, are unchanged.
    """
    joined_df = attach_results(
        documents, _find_repeat_spans(documents, min_bytes, MAX_ANCHOR_PIECES, keep)
    )
    repeats = result_column(joined_df)["repeats"]

    def strip_repeats(data: Column) -> Column:
        aligned_spans = F.transform(
            repeats,
            lambda span: F.struct(
                _align_to_char_boundary(data, span["start"], +1).alias("start"),
                _align_to_char_boundary(data, span["end"], -1).alias("end"),
            ),
        )
        return non_repeated_bytes(
            data, F.filter(aligned_spans, lambda span: span["start"] < span["end"])
        )

    first_span = F.get(repeats, 0)
    is_all_repeated = (
        first_span["end"] - first_span["start"] == F.octet_length("text")
    ).eqNullSafe(True)
    deduped_text = F.when(
        repeats.isNotNull(),
        let(F.col("text").cast("binary"), strip_repeats).cast("string"),
    )
    return expand_results(
        joined_df.filter(~is_all_repeated), text=F.coalesce(deduped_text, "text")
    )


def non_repeated_bytes(data: Column, repeats: Column) -> Column:
    """Concatenate the bytes outside the repeated spans. The result may not be valid UTF-8."""

    def extract_segments(text_bytes: Column) -> Column:
        return F.transform(
            gaps(repeats, F.length(text_bytes)),
            lambda gap: between(text_bytes, gap["start"], gap["end"]).cast("string"),
        )

    return F.array_join(let(data, extract_segments), "").cast("binary")


def _find_repeat_spans(
    documents: DataFrame, window_bytes: int, max_anchor_pieces: int, keep: CheckpointFn
) -> DataFrame:
    """Return the ``repeats`` spans for each document that has at least one."""
    if window_bytes < 1:
        raise ValueError("A repeat must be at least one byte long")
    spark = configure_session(documents.sparkSession)
    texts_df = documents.select(
        *key_columns(), text_or_empty().cast("binary").alias("data")
    )
    with Workspace(spark) as workspace:
        with Workspace(spark) as staging:
            runs_df = staging.store(
                texts_df.select(
                    *DOCUMENT_KEY,
                    F.inline(_anchor_runs_column(window_bytes, _ANCHOR_SHARE)),
                )
            )
            frequent_anchors_df = staging.store(_frequent_anchors(1, runs_df))
            candidates_df = workspace.store(
                HotKeys.of(frequent_anchors_df, "anchor")
                .join(runs_df, frequent_anchors_df, "left_semi")
                .groupBy(*DOCUMENT_KEY)
                .agg(
                    F.collect_set(F.struct("anchor", "start", "n_windows")).alias(
                        "runs"
                    )
                )
            )
        candidate_texts_df = texts_df.join(candidates_df, DOCUMENT_KEY).withColumn(
            "start", F.lit(0)
        )
        first_occurrences_df = (
            _split_skewed_anchors(
                _extract_distinct_pieces(candidate_texts_df, window_bytes, workspace),
                window_bytes,
                max_anchor_pieces,
                workspace,
            )
            .repartition("anchor")
            .sortWithinPartitions("anchor", *DOCUMENT_KEY, "start")
            .mapInArrow(
                lambda batches: _find_first_occurrences(batches, window_bytes),
                "doc long, variant long, start int, end int",
            )
        )
        return keep(
            _windows_to_repeat_spans(candidates_df, first_occurrences_df, window_bytes)
        )


def _anchor_runs_column(window_bytes: int, anchor_fraction: float) -> Column:
    """Build a column listing the runs of consecutive windows in ``data`` that share an anchor."""
    anchor_bytes = ceil(window_bytes * anchor_fraction)

    @F.arrow_udf("array<struct<anchor:long,start:int,n_windows:int>>")
    def compute_runs(texts: pa.Array) -> pa.Array:
        text_idx, anchor, start, n_windows = anchor_runs(
            *flat_bytes(texts), window_bytes, anchor_bytes
        )
        runs = pa.StructArray.from_arrays(
            [anchor, start.astype(np.int32), n_windows.astype(np.int32)],
            ["anchor", "start", "n_windows"],
        )
        return list_column(runs, np.searchsorted(text_idx, np.arange(len(texts) + 1)))

    return compute_runs("data")


def _frequent_anchors(threshold: int, df: DataFrame) -> DataFrame:
    return df.groupBy("anchor").count().filter(F.col("count") > threshold)


def _extract_distinct_pieces(
    texts_df: DataFrame, window_bytes: int, workspace: Workspace
) -> DataFrame:
    """Slice ``data`` into pieces by ``runs``, deduplicate keeping the earliest, and store the result."""

    def extract_pieces(data: Column) -> Column:
        def extract_piece(run: Column) -> Column:
            end = run["start"] + run["n_windows"] + (window_bytes - 1)
            return F.struct(
                run["anchor"].alias("anchor"),
                between(data, run["start"], end).alias("data"),
                (F.col("start") + run["start"]).alias("start"),
            )

        return F.transform("runs", extract_piece)

    # A staging table lets the text shuffle be freed before the piece shuffle is written.
    with Workspace(texts_df.sparkSession) as staging:
        pieces_df = staging.store(
            texts_df.select(*DOCUMENT_KEY, F.inline(let(F.col("data"), extract_pieces)))
        )
        deduped_df = pieces_df.groupBy("anchor", "data").agg(
            F.min(F.struct(*DOCUMENT_KEY, "start")).alias("earliest")
        )
        return workspace.store(deduped_df.select("anchor", "data", "earliest.*"))


def _split_skewed_anchors(
    pieces_df: DataFrame,
    window_bytes: int,
    max_anchor_pieces: int,
    workspace: Workspace,
) -> DataFrame:
    """Re-split the pieces of skewed anchors using progressively longer anchors, up to the full window.

    Skew arises at the boundary of a very common passage, where one anchor maps to a different piece
    in every document.
    """
    non_skewed_dfs = []
    for anchor_fraction in _LONGER_ANCHOR_SHARES:
        skewed_anchors_df = workspace.store(
            _frequent_anchors(max_anchor_pieces, pieces_df)
        )
        if skewed_anchors_df.isEmpty():
            break
        hot_keys = HotKeys.of(
            skewed_anchors_df, "anchor", rows_per_salt=max_anchor_pieces
        )
        non_skewed_dfs.append(hot_keys.join(pieces_df, skewed_anchors_df, "left_anti"))
        skewed_pieces_df = hot_keys.join(pieces_df, skewed_anchors_df, "left_semi")
        pieces_df = _extract_distinct_pieces(
            skewed_pieces_df.withColumn(
                "runs", _anchor_runs_column(window_bytes, anchor_fraction)
            ),
            window_bytes,
            workspace,
        )
    return reduce(lambda acc, df: acc.unionByName(df), non_skewed_dfs, pieces_df)


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard of sorted pieces and yield the runs of windows that have no earlier match."""
    for shard in rebatch_by_key(batches, "anchor", PIECES_PER_SHARD):
        data, offsets = flat_bytes(shard["data"])
        index = RunLengthIndex(data, offsets)
        is_window_start = np.zeros(index.size, bool)
        is_window_start[
            concat_ranges(index.starts, np.diff(offsets) - window_bytes + 1)
        ] = True
        starts, lengths = true_runs(
            is_window_start & ~index.repeated(window_bytes), index.starts
        )
        piece_idx = np.searchsorted(index.starts, starts, "right") - 1
        starts += shard["start"].to_numpy()[piece_idx] - index.starts[piece_idx]
        yield pa.record_batch(
            {name: shard[name].take(piece_idx) for name in DOCUMENT_KEY}
            | {
                "start": starts.astype(np.int32),
                "end": (starts + lengths).astype(np.int32),
            }
        )


def _windows_to_repeat_spans(
    candidates_df: DataFrame, first_occurrences_df: DataFrame, window_bytes: int
) -> DataFrame:
    """Subtract first occurrences from candidate windows and return ``repeats`` byte spans per document.

    Uses a sweep line in which boundaries shared by both sets of runs cancel out. The remaining
    boundaries alternately start and end runs of repeated windows, and runs with overlapping or
    adjacent byte ranges are merged.
    """

    def to_boundary_events(runs_df: DataFrame, sign: int) -> DataFrame:
        events = F.stack(F.lit(2), "start", F.lit(sign), "end", F.lit(-sign))
        return runs_df.select(*DOCUMENT_KEY, events.alias("at", "change"))

    starts, ends = F.col("runs.start"), F.col("ends")
    merged_bounds = F.array_except(starts, ends).alias("start"), F.array_except(
        ends, starts
    ).alias("end")
    candidates_df = (
        candidates_df.withColumn(
            "ends", F.zip_with(starts, "runs.n_windows", lambda start, n: start + n)
        )
        .select(*DOCUMENT_KEY, *merged_bounds)
        .select(*DOCUMENT_KEY, F.inline(F.arrays_zip("start", "end")))
    )
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("at")
    pos, is_start = F.col("at"), F.col("change") > 0
    gap_size = F.when(is_start, pos - F.lag(pos).over(window_spec)).otherwise(
        F.lead(pos).over(window_spec) - pos
    )
    return (
        to_boundary_events(candidates_df, +1)
        .union(to_boundary_events(first_occurrences_df, -1))
        .groupBy(*DOCUMENT_KEY, "at")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
        .withColumn("n_fresh_windows", F.coalesce(gap_size, F.lit(window_bytes)))
        .filter(F.col("n_fresh_windows") >= window_bytes)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(is_start, pos))).alias("start"),
            F.sort_array(
                F.collect_list(F.when(~is_start, pos + window_bytes - 1))
            ).alias("end"),
        )
        .select(*DOCUMENT_KEY, F.arrays_zip("start", "end").alias("repeats"))
    )


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary to ``offset`` in the given direction."""
    candidates = [offset + direction * step for step in range(4)]
    return F.coalesce(
        *[
            F.when(~between(data, pos, pos + 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        ],
        offset,
    )


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Group each text's windows into runs by anchor and return ``text_idx, anchor, start, n_windows``.

    A window's anchor is the minimum hash over its substrings of ``anchor_bytes`` bytes, so it
    depends only on the window's contents. Start offsets are relative to each text. If a run's anchor
    is unique to that run, none of its windows has a duplicate.
    """
    stops = offsets[1:] - window_bytes + 1
    has_window = offsets[:-1] < stops
    if not has_window.any():
        return tuple(np.zeros((4, 0), np.int64))
    change_points, anchors, recurrences = _anchor_changes(
        data, window_bytes, anchor_bytes
    )
    starts = distinct(np.concatenate([change_points, offsets[:-1][has_window]]))
    # A run whose anchor recurs may contain duplicate windows, so split it in two.
    recurrences = recurrences[~np.isin(recurrences, offsets)]
    split_points = recurrences[changes(np.searchsorted(starts, recurrences))]
    starts = distinct(np.concatenate([starts, split_points]))
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    run_lengths = np.minimum(np.append(starts[1:], len(data)), stops[text_idx]) - starts
    # Windows that cross a text boundary yield no parts; long runs in periodic text yield several.
    n_parts = -(-np.maximum(run_lengths, 0) // MAX_RUN_WINDOWS)
    part_offsets = concat_ranges(0, n_parts) * MAX_RUN_WINDOWS
    starts = np.repeat(starts, n_parts) + part_offsets
    text_idx = np.repeat(text_idx, n_parts)
    return (
        text_idx,
        splitmix64_mix(
            anchors[np.searchsorted(change_points, starts, "right") - 1]
        ).view(np.int64),
        starts - offsets[text_idx],
        np.minimum(np.repeat(run_lengths, n_parts) - part_offsets, MAX_RUN_WINDOWS),
    )


def _anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, the new anchors, and the offsets where it recurs."""
    chunk_results = []
    for chunk_start in range(0, len(data) - window_bytes + 1, _CHUNK_BYTES):
        read_start = max(chunk_start - 1, 0)
        hashes = _substring_hashes(
            data[read_start : chunk_start + _CHUNK_BYTES + window_bytes - 1],
            anchor_bytes,
        )
        minimizers = hashes
        for step in _doubling_steps(1, window_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        change_points = np.flatnonzero(changes(minimizers))[chunk_start - read_start :]
        recurrences = (
            np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[1:]) + 1
        )
        chunk_results.append(
            (
                change_points + read_start,
                minimizers[change_points],
                recurrences + read_start,
            )
        )
    return tuple(map(np.concatenate, zip(*chunk_results)))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    base_length = 8 if length >= 8 else 1
    hashes = (
        sliding_uint64_view(data)[:-8] if base_length == 8 else data
    ) * GOLDEN_GAMMA
    for step in _doubling_steps(base_length, length):
        hashes = ((hashes >> np.uint64(29)) ^ hashes)[:-step] * GOLDEN_GAMMA + hashes[
            step:
        ]
    return hashes


def _doubling_steps(length: int, target_length: int) -> list[int]:
    """Return the increments that grow a span to ``target_length``, at most doubling it per step."""
    steps = []
    while length < target_length:
        steps.append(min(length, target_length - length))
        length += steps[-1]
    return steps


class RunLengthIndex:
    """Run-length BWT index over the pieces concatenated in ``data``. Matches never cross pieces.

    Positions account for one terminator after each piece; piece i starts at ``starts[i]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._lengths = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(self._lengths))
        text = np.insert(data, offsets[1:], 0)
        self.size = len(text)
        self._words = sliding_uint64_view(text).copy()
        self._left = (-concat_ranges(-self._lengths, self._lengths + 1)).astype(
            np.int32
        )

        suffixes = self._suffix_array()
        bwt = np.where(self._left > 0, text.astype(np.int16), -1)[suffixes - 1]
        is_run_head = changes(bwt) | (bwt < 0)
        run_heads = np.flatnonzero(is_run_head)
        self.n_runs = len(run_heads)
        run_lengths = np.diff(run_heads, append=self.size)
        symbol_order = np.argsort(bwt[run_heads], kind="stable")
        # LF mapping: stepping back one byte shifts the BWT row by an amount that is constant per run.
        self._shifts = np.empty(self.n_runs, np.int32)
        self._shifts[symbol_order] = (
            lengths_to_offsets(run_lengths[symbol_order])[:-1] - run_heads[symbol_order]
        )
        # For each run, sample the suffix array at the end of the previous run with the same symbol.
        run_ends = suffixes[run_heads + run_lengths - 1][symbol_order]
        # The last terminator is the largest one and cyclically precedes suffix 0.
        run_ends[len(self._lengths) - 1] = 0
        self._samples = np.empty(self.n_runs, np.int32)
        self._samples[symbol_order] = np.roll(run_ends, 1)
        padded = np.pad(is_run_head, (0, -self.size % 64))
        self._head_bits = np.packbits(padded, bitorder="little").view("<u8")
        self._heads_before = lengths_to_offsets(np.bitwise_count(self._head_bits))

    def matching_statistics(self, cap: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan all pieces backwards in lockstep, yielding ``positions, rows, sources, lengths``.

        Each suffix is matched against its lexicographic predecessor, whose start position is given
        in ``sources``. Match lengths are limited to ``cap``.
        """
        rows = np.argsort(-self._lengths, kind="stable")
        sorted_lengths = self._lengths[rows]
        positions = self.starts[rows] + sorted_lengths
        sources = np.maximum(self.starts[rows] - 1, 0)
        lengths = np.zeros(len(rows), np.int64)
        for n_active in np.searchsorted(
            -sorted_lengths, -np.arange(sorted_lengths.max(initial=0))
        ):
            rows = rows[:n_active]
            bits = self._head_bits[rows >> 6] << (63 - (rows & 63)).astype(np.uint64)
            runs = self._heads_before[rows >> 6] + np.bitwise_count(bits) - 1
            rows = rows + self._shifts[runs]
            positions = positions[:n_active] - 1
            sources = sources[:n_active] - 1
            lengths = np.minimum(lengths[:n_active] + 1, cap)
            reset_idx = np.flatnonzero(bits >> np.uint64(63))
            sources[reset_idx] = (self._samples[runs[reset_idx]] - 1) % self.size
            lengths[reset_idx] = self._common_prefix(
                positions[reset_idx], sources[reset_idx], cap
            )
            yield positions, rows, sources, lengths

    def repeated(self, window_bytes: int) -> np.ndarray:
        """Return a mask of the positions whose next ``window_bytes`` bytes also start at an earlier one."""
        position_by_row, source_by_row = np.full((2, self.size), -1, np.int32)
        for positions, rows, sources, lengths in self.matching_statistics(window_bytes):
            match_idx = np.flatnonzero(lengths == window_bytes)
            position_by_row[rows[match_idx]], source_by_row[rows[match_idx]] = (
                positions[match_idx],
                sources[match_idx],
            )
        # Full-window matches in consecutive rows group together all occurrences of one substring.
        rows = np.flatnonzero(position_by_row >= 0)
        is_group_start = np.diff(rows, prepend=-2) > 1
        match_pairs = np.stack([position_by_row[rows], source_by_row[rows]])
        earliest = np.minimum.reduceat(
            match_pairs.min(axis=0), np.flatnonzero(is_group_start)
        )
        is_repeated = np.zeros(self.size, bool)
        is_repeated[
            match_pairs[match_pairs > earliest[np.cumsum(is_group_start) - 1]]
        ] = True
        return is_repeated

    def _common_prefix(
        self, positions_a: np.ndarray, positions_b: np.ndarray, cap: int
    ) -> np.ndarray:
        limits = np.minimum(
            np.minimum(self._left[positions_a], self._left[positions_b]), cap
        )
        lengths = _common_prefix_bytes(
            self._words[positions_a] ^ self._words[positions_b]
        ).astype(np.int64)
        extend_idx = np.flatnonzero((lengths == 8) & (limits > 8))
        offsets = np.arange(8, cap + 9, 8)
        xor_words = self._words.take(
            positions_a[extend_idx, None] + offsets, mode="clip"
        )
        xor_words ^= self._words.take(
            positions_b[extend_idx, None] + offsets, mode="clip"
        )
        xor_words[:, -1] = 1
        mismatch_idx = (xor_words != 0).argmax(axis=1)
        lengths[extend_idx] = offsets[mismatch_idx] + _common_prefix_bytes(
            xor_words[np.arange(len(mismatch_idx)), mismatch_idx]
        )
        return np.minimum(lengths, limits)

    def _suffix_array(self) -> np.ndarray:
        """Build the suffix array by prefix doubling on tied suffixes. Terminators sort by position."""
        prefix_lengths = np.minimum(self._left, _KEY_BYTES)
        prefixes = (self._words[:-1] & BYTE_PREFIX_MASKS[prefix_lengths]).byteswap()
        keys = (prefixes >> np.uint64(61 - 8 * _KEY_BYTES)).view(
            np.int64
        ) | prefix_lengths
        suffixes, rank = np.empty((2, self.size), np.int64)
        rows = tied = np.arange(self.size)
        depth = _KEY_BYTES
        while len(rows):
            keys, tied = _sorted_pairs(keys, tied, self.size)
            suffixes[rows] = tied
            is_group_start = changes(keys)
            if depth == _KEY_BYTES:
                is_group_start |= keys & 7 < _KEY_BYTES
            rank[tied] = np.maximum.accumulate(rows * is_group_start)
            unresolved_idx = np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
            rows = rows[unresolved_idx]
            tied = tied[unresolved_idx]
            keys = rank[tied] * self.size + rank[tied + depth]
            depth *= 2
        return suffixes


def _common_prefix_bytes(xor_words: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes of two 64-bit words, given their XOR."""
    return np.bitwise_count(~xor_words & (xor_words - np.uint64(1))) >> 3


def _sorted_pairs(
    keys: np.ndarray, positions: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Sort by key, then position. Pairs that can be packed into 64 bits sort several times faster."""
    position_bits = size.bit_length()
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.lexsort([positions, keys])
        return keys[order], positions[order]
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & (1 << position_bits) - 1
