"""File stream sources, ingestion-time watermarks and replay of historical data as a stream."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newstone.corpus import Corpus
from newstone.functions.literals import single_row
from newstone.functions.records import is_late
from newstone.operators.runs import HOUR
from newstone.session import resolve_output_folder
from newstone.settings import LATE_AFTER_MINUTES
from newstone.sources.files import SharedPath
from newstone.sources.inputs import SCHEMAS
from newstone.sources.tables import TableSpec

log = logging.getLogger(__name__)

# Tolerance for out-of-order arrivals. It must be positive, because rows with the same ingestion
# time can be split across two batches.
WATERMARK_DELAY_SECONDS = 1
MAX_BATCH_BYTES = 8 * 1024**3
# Target row count and maximum time span of a replay batch, used when no span is given.
REPLAY_BATCH_ROWS = 5_000_000
MAX_REPLAY_BATCH_HOURS = 14 * 24
# Later than any record time (which has a four-digit year) and any window containing one.
MAX_EPOCH_SECONDS = 253_500_000_000

# A streaming job takes the input stream, the corpus with its dictionaries and an output directory.
StreamJob = Callable[[DataFrame, Corpus, str], StreamingQuery]


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table: str = "news",
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream an input table from the Parquet files under ``input_dir``, recursively.

    A backlog is processed oldest file first, in batches of at most ``max_batch_bytes``. Files must
    therefore be written in ``loaded_at`` order, within the job's ``disorder_seconds``. A row with
    only ``loaded_at`` set is a heartbeat: it advances the watermark but is excluded from results.
    """
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    reader = spark.readStream.schema(SCHEMAS[table]).options(**options)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def report_dropped_rows(query: StreamingQuery, last_batch_id: int = -1) -> int:
    """Warn about new batches that dropped out-of-order rows, and return the last batch ID seen."""
    for progress in query.recentProgress:
        metrics = progress.observedMetrics.get("arrivals")
        if (
            progress.batchId <= last_batch_id
            or not metrics
            or metrics["earliest"] is None
        ):
            continue
        last_batch_id = progress.batchId
        n_dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        watermark = datetime.fromisoformat(progress.eventTime["watermark"]).timestamp()
        if n_dropped and metrics["earliest"] < watermark:
            log.warning(
                "Batch %d: up to %d groups of rows came after their window had closed. "
                "A file was %d seconds further out of order than disorder_seconds allows.",
                last_batch_id,
                n_dropped,
                watermark - metrics["earliest"],
            )
    return last_batch_id


def monitor_query(query: StreamingQuery, poll_interval_seconds: int = 10) -> None:
    """Block until the query terminates, periodically reporting dropped rows."""
    last_batch_id = -1
    while not query.awaitTermination(poll_interval_seconds):
        last_batch_id = report_dropped_rows(query, last_batch_id)
    report_dropped_rows(query, last_batch_id)


class ArrivalClock:
    """A stream of usable articles, watermarked on ingestion time (``loaded_at``).

    The watermark delay is ``wait_minutes`` plus ``disorder_seconds``. Every input row can advance
    the watermark, even if it is filtered out. Record times never do, so a future-dated article
    cannot close windows early.
    """

    def __init__(
        self,
        news: DataFrame,
        corpus: Corpus,
        disorder_seconds: int,
        wait_minutes: int = 0,
    ):
        self._delay = wait_minutes * 60 + disorder_seconds
        self._arrivals = news.withWatermark("loaded_at", f"{self._delay} seconds")
        # Besides reporting progress, observe() prevents filter pushdown below the watermark.
        earliest = (F.min(F.unix_seconds("loaded_at")) - wait_minutes * 60).alias(
            "earliest"
        )
        observed_df = self._arrivals.observe(
            "arrivals", F.count("*").alias("n_rows"), earliest
        )
        self.articles = corpus.usable(observed_df)

    @classmethod
    def punctual(
        cls, news: DataFrame, corpus: Corpus, disorder_seconds: int
    ) -> "ArrivalClock":
        """Create a clock that drops late articles, so no record time is behind the watermark."""
        clock = cls(news, corpus, disorder_seconds, LATE_AFTER_MINUTES)
        clock.articles = clock.articles.filter(~is_late(LATE_AFTER_MINUTES))
        return clock

    def hours_passed(self) -> DataFrame:
        """Return the watermark implied by each input row, truncated to the ``hour``."""
        watermark = F.timestamp_add("SECOND", F.lit(-self._delay), "loaded_at")
        return self._arrivals.select(F.date_trunc("hour", watermark).alias("hour"))

    def closing_on(self, df: DataFrame, event_time_col: str) -> DataFrame:
        """Set the event-time column, so its groups are finalized when the watermark passes them."""
        watermark_metadata = self._arrivals.schema["loaded_at"].metadata
        return df.drop("loaded_at").withMetadata(event_time_col, watermark_metadata)


def for_each_batch(
    df: DataFrame,
    output_dir: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` may receive a batch more than once."""
    writer = df.writeStream.option(
        "checkpointLocation", checkpoint_location(output_dir, name)
    )
    return writer.foreachBatch(process_batch).start()


def checkpoint_location(output_dir: str, name: str) -> str:
    """Return a job's checkpoint path, kept next to its tables so they can be moved together."""
    return f"{output_dir}/checkpoints/{name}"


def replay(
    job: StreamJob,
    corpus: Corpus,
    output_spec: TableSpec,
    output_dir: str | None = None,
    delivery_hours: int | None = None,
    table: str = "news",
) -> DataFrame:
    """Replay a table through a streaming job in ingestion order, and return the output table.

    Each ``delivery_hours`` interval is one micro-batch, and a final heartbeat closes any open
    windows. An interrupted replay resumes where it stopped. Raises ``ValueError`` if the source
    table has changed since the replay began, because the watermark cannot move backwards.
    """
    spark = corpus.spark
    base_dir = resolve_output_folder(corpus.spark, output_dir)
    replay_dir = SharedPath(spark, f"{base_dir}/replays/{output_spec.name}")
    staging_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"
    source_df = corpus.table(table)
    load_seconds = F.unix_seconds("loaded_at")
    n_rows, start, end = source_df.agg(
        F.count(load_seconds), F.min(load_seconds), F.max(load_seconds)
    ).first()
    fingerprint = f"{n_rows} rows from {start} to {end}"
    if not input_dir.exists():
        batch_hours = delivery_hours or _estimate_batch_hours(
            n_rows, end - start if n_rows else 0
        )
        _write_replay_batches(source_df, staging_dir, batch_hours)
        (replay_dir / "extent").write_text(fingerprint)
        input_dir.make_folder()
    elif (replay_dir / "extent").read_text() != fingerprint:
        raise ValueError(
            f"{table} has changed since it was replayed into {base_dir}; use another"
        )
    # Files within a replay batch are unordered, so they must be read in a single micro-batch.
    query = job(
        read_input_stream(spark, str(input_dir), table, max_batch_bytes=None),
        corpus,
        base_dir,
    )
    try:
        query.processAllAvailable()
        for batch_dir in _list_replay_batches(staging_dir):
            (staging_dir / batch_dir).move_to(input_dir / batch_dir)
            query.processAllAvailable()
    finally:
        query.stop()
    return output_spec.at(spark, base_dir).read()


def _estimate_batch_hours(n_rows: int, span_seconds: int) -> int:
    batch_hours = (span_seconds // HOUR + 1) * REPLAY_BATCH_ROWS // max(n_rows, 1)
    return max(1, min(batch_hours, MAX_REPLAY_BATCH_HOURS))


def _write_replay_batches(
    source_df: DataFrame, staging_dir: SharedPath, batch_hours: int
) -> None:
    """Write one directory per ingestion interval, without a shuffle. The last has the heartbeat."""
    heartbeat_df = single_row(source_df.sparkSession).select(
        F.timestamp_seconds(F.lit(MAX_EPOCH_SECONDS)).alias("loaded_at")
    )
    batched_df = source_df.unionByName(
        heartbeat_df, allowMissingColumns=True
    ).withColumn(
        "delivery", F.floor(F.unix_seconds("loaded_at") / (batch_hours * HOUR))
    )
    batched_df.write.partitionBy("delivery").parquet(
        staging_dir.claim(), mode="overwrite"
    )
    *batch_dirs, heartbeat_dir = _list_replay_batches(staging_dir)
    if batch_dirs:
        (staging_dir / heartbeat_dir).move_to(
            staging_dir / batch_dirs[-1] / "heartbeat"
        )


def _list_replay_batches(staging_dir: SharedPath) -> list[str]:
    batch_dirs = [
        name for name in staging_dir.children() if name.startswith("delivery=")
    ]
    return sorted(batch_dirs, key=lambda name: int(name.partition("=")[2]))
