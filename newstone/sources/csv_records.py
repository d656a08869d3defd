"""Parallel reader for CSV files with line breaks inside quoted values.

A task that starts mid-file cannot tell whether it is inside quotes. A first pass summarizes each
split for both initial quote states, and a sequential scan of the summaries resolves the actual one.
Tasks then assemble records locally, and only fragments of records that cross a split boundary are
shuffled. One small row per split is collected to the driver, which already tracks every split.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newstone.session import ship_library

FILE_PATH_COLUMN = "_metadata.file_path"
# Quotes inside a quoted value are escaped by doubling.
QUOTE_OPTIONS = {"escape": '"'}

# Matches any number of complete values followed by an unterminated quoted value.
_ENDS_INSIDE_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_AFTER_BARE_CR = r"(?<=\r)(?!\n)"
# Whether a line ends inside quotes, given that it starts outside or inside them, respectively.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")
_SPLIT_SUMMARY_SCHEMA = (
    "file string, split long, from_outside boolean, from_inside boolean, closes boolean"
)
# ``origin`` is null for complete records. For fragments, it is the split where the record starts.
_FRAGMENT_SCHEMA = (
    "file string, split long, origin long, is_header boolean, text string"
)

# The file path and start offset of a split.
SplitKey = tuple[str, int]
Batches = Iterator[pa.RecordBatch]


def find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the files that contain a line ending inside a quoted value."""
    unterminated_df = spark.read.text(path).filter(_ends_inside_quotes(F.col("value")))
    return [
        file
        for (file,) in unterminated_df.select(FILE_PATH_COLUMN).distinct().collect()
    ]


def read_multiline(
    spark: SparkSession,
    path: str,
    files: Sequence[str],
    header: StructType,
    columns: Sequence[str],
) -> DataFrame:
    """Read ``columns`` as strings from ``files`` under ``path`` that share the same ``header``.

    Line breaks inside values are preserved, and blank lines between records are skipped. An
    unterminated quote consumes the rest of its file. The job fails if a file has a requested column
    in a different position.
    """
    ship_library(spark)
    values = F.col("values")
    header_matches = [
        F.lower(values[name]).eqNullSafe(name.lower()) for name in columns
    ]
    error_message = F.concat(F.lit("Unexpected CSV header in "), "file")
    header_check = F.assert_true(F.array_min(F.array(*header_matches)), error_message)
    parsed = F.from_csv(
        F.rtrim("text", F.lit("\r\n")), F.lit(header.toDDL()), QUOTE_OPTIONS
    )
    return (
        _assemble_records(_read_lines(spark, path, files))
        # Wrapping the result in explode stops Spark from re-parsing the record for each column.
        .withColumn("values", F.explode(F.array(parsed)))
        .filter(F.when(F.col("is_header"), header_check.isNotNull()).otherwise(True))
        .select([values[name].alias(name) for name in columns])
    )


def _read_lines(spark: SparkSession, path: str, files: Sequence[str]) -> DataFrame:
    """Read each ``line`` with its terminator and both quote states, in order within its split."""
    line = F.col("line")
    terminated_line = F.concat("value", F.lit("\n"))
    lines = F.when(
        F.col("value").contains("\r"), F.split(terminated_line, _AFTER_BARE_CR)
    )
    return (
        spark.read.text(path, lineSep="\n")
        .filter(F.col(FILE_PATH_COLUMN).isin(list(files)))
        .select(
            F.col(FILE_PATH_COLUMN).alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.explode(lines.otherwise(F.array(terminated_line))).alias("line"),
        )
        .withColumns(
            {
                "from_outside": _ends_inside_quotes(line),
                "from_inside": ~line.contains('"')
                | _ends_inside_quotes(F.concat(F.lit('"'), line)),
            }
        )
    )


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into complete records with ``file``, ``is_header`` and ``text`` columns."""
    broadcast_origins = lines_df.sparkSession.sparkContext.broadcast(
        _find_origin_splits(lines_df)
    )

    def extract_fragments(batches: Batches) -> Batches:
        for split_key, split_batches in _group_by_split(batches):
            yield from _extract_record_fragments(
                split_key, split_batches, broadcast_origins.value.get(split_key)
            )

    fragments_df = lines_df.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)
    sorted_texts = F.sort_array(F.collect_list(F.struct("split", "text")))["text"]
    cross_split_df = (
        fragments_df.filter(F.col("origin").isNotNull())
        .groupBy("file", "origin")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_texts, "").alias("text"),
        )
        .drop("origin")
    )
    return (
        fragments_df.filter(F.col("origin").isNull())
        .select(cross_split_df.columns)
        .union(cross_split_df)
    )


def _find_origin_splits(lines_df: DataFrame) -> dict[SplitKey, int]:
    """Map each split that starts inside quotes to the split where the open record begins."""
    summaries = (
        lines_df.drop("line")
        .mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
        .collect()
    )
    origins = {}
    for file, file_summaries in groupby(
        sorted(summaries), lambda summary: summary.file
    ):
        origin = None
        for _, split, from_outside, from_inside, closes_record in file_summaries:
            if origin is None:
                origin = split if from_outside else None
                continue
            origins[file, split] = origin
            if closes_record:
                origin = split if from_inside else None
    return origins


def _summarize_splits(batches: Batches) -> Batches:
    """Yield each split's two possible final quote states and whether it closes an open record."""
    for (file, split), split_batches in _group_by_split(batches):
        from_outside = False
        from_inside = True
        closes_record = False
        for batch in split_batches:
            from_outside = bool(_compute_quote_states(batch, from_outside)[-1])
            quote_states = _compute_quote_states(batch, from_inside)
            from_inside = bool(quote_states[-1])
            closes_record = closes_record or not quote_states.all()
        summary = file, split, from_outside, from_inside, closes_record
        yield pa.record_batch(
            [[value] for value in summary],
            ["file", "split", *_QUOTE_STATE_COLUMNS, "closes"],
        )


def _extract_record_fragments(
    split_key: SplitKey, split_batches: Batches, origin: int | None
) -> Batches:
    """Yield the records in a split.

    The first may continue a record started in ``origin``, and the last may be incomplete.
    """
    file, start = split_key

    def build_batch(
        texts: pa.Array, origin: int | None, is_header: bool
    ) -> pa.RecordBatch:
        metadata = file, start, pa.scalar(origin, pa.int64()), is_header
        columns = [pa.repeat(value, len(texts)) for value in metadata]
        return pa.record_batch(
            [*columns, texts], ["file", "split", "origin", "is_header", "text"]
        )

    in_quotes, is_header = origin is not None, start == 0
    buffer: list[pa.Array] = []
    for batch in split_batches:
        quote_states = _compute_quote_states(batch, in_quotes)
        in_quotes = quote_states[-1]
        end_offsets = sum(map(len, buffer)) + np.flatnonzero(~quote_states) + 1
        buffer.append(batch["line"])
        if len(end_offsets):
            buffered_lines = pa.concat_arrays(buffer)
            texts, buffer = _concat_lines(buffered_lines, end_offsets), [
                buffered_lines[end_offsets[-1] :]
            ]
            if len(texts := texts.filter(pc.invert(pc.ascii_is_space(texts)))):
                yield build_batch(texts[:1], origin, is_header)
                yield build_batch(texts[1:], None, False)
                origin, is_header = None, False
    if in_quotes:
        buffered_lines = pa.concat_arrays(buffer)
        yield build_batch(
            _concat_lines(buffered_lines, len(buffered_lines)),
            start if origin is None else origin,
            is_header,
        )


def _concat_lines(lines: pa.Array, end_offsets: np.ndarray | int) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, end_offsets), lines), ""
    )


def _compute_quote_states(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes.

    Each line preserves the state, toggles it, or resets it to a fixed value. The result is the
    value of the latest reset (or the initial state) with all subsequent toggles applied.
    """
    from_outside, from_inside = (
        batch[column].to_numpy(zero_copy_only=False) for column in _QUOTE_STATE_COLUMNS
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    is_reset = from_outside == from_inside
    return (
        np.append(starts_in_quotes, (from_outside ^ toggle_parity)[is_reset])[
            np.cumsum(is_reset)
        ]
        ^ toggle_parity
    )


def _group_by_split(batches: Batches) -> Iterator[tuple[SplitKey, Batches]]:
    """Group a task's lines by split, since one task may read several splits in sequence."""

    def slice_at_split_boundaries() -> Batches:
        for batch in filter(len, batches):
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in ("file", "split")
            ]
            boundaries = (
                np.flatnonzero(pc.or_(*key_changes).to_numpy(zero_copy_only=False)) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return groupby(
        slice_at_split_boundaries(),
        lambda batch: (batch["file"][0].as_py(), batch["split"][0].as_py()),
    )
