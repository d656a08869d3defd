"""Streaming jobs that update tables incrementally and accept arbitrarily late data.

Their state never expires, so it is kept in the tables rather than in a state store. Each batch is
pre-aggregated in parallel, merged with the existing rows, and tracked so it applies exactly once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone, pooled_sums, tone_sums
from newstone.functions.records import record_day
from newstone.operators.dictionaries import is_effective_at
from newstone.operators.groups import salted_join
from newstone.operators.runs import add_hours
from newstone.session import run_concurrently, materialize
from newstone.settings import WINDOW_HOURS
from newstone.sources import feed
from newstone.sources.inputs import RECORD_FIELDS, SCHEMAS, DataDir
from newstone.sources.tables import WriteDistribution, TableSpec
from newstone.streaming.arrivals import for_each_batch, replay

FEED_REPLAY_HOURS = 12
BOARD_KEY = ["scope", "label"]

FEED_HITS = TableSpec(
    "feed_hits",
    "gkgrecordid string, ticker string, line_id bigint, record_time timestamp, scope string, "
    "tone double, countrycode string, batch bigint",
    partition_by=("batch",),
)
SEEN_RECORDS = TableSpec(
    "seen_records",
    "gkgrecordid string, batch bigint, partition_date date",
    partition_by=("partition_date", "batch"),
)
STREAM_QUARANTINE = TableSpec(
    "stream_quarantine",
    f"{SCHEMAS['feed_lines']}, status string, batch bigint",
    partition_by=("batch",),
)
# ``sums`` has one element per second with hits in the latest 24-hour window (at most 86,401), plus
# one with a null time that aggregates all older hits.
BOARD = TableSpec(
    "company_board",
    "scope string, label string, n_articles bigint, avg_tone double, last_time timestamp, "
    "n_recent bigint, recent_tone double, "
    "sums array<struct<record_time:timestamp,n_articles:bigint,tone_sum:double>>",
    partition_by=("scope",),
)
LIVE_DAILY_TONE = TableSpec(
    "live_daily_tone",
    "record_day date, ticker string, label string, n_articles bigint, tone_sum double",
    partition_by=("record_day",),
    layout=WriteDistribution.ONE_FILE_EACH,
)


def start_feed_hits(lines: DataFrame, corpus: Corpus, folder: str) -> StreamingQuery:
    """Append company hits for each record's first occurrence, and quarantine malformed lines.

    A record ID encodes its date, so deduplication only reads the date partitions in the batch.
    """
    matcher = corpus.matcher(corpus.companies)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        parsed_df = feed.parse_lines(batch_df.dropna(subset="line_id"))
        earliest_line = F.min(F.struct("loaded_at", "line_id", *RECORD_FIELDS[1:]))
        deduped_df = materialize(
            parsed_df.filter(feed.is_record())
            .groupBy("partition_date", "gkgrecordid")
            .agg(earliest_line.alias("line"))
            .select("partition_date", "gkgrecordid", "line.*")
        )
        seen_df = SEEN_RECORDS.at(spark, folder).read_partitions_of(deduped_df)
        new_df = deduped_df.join(
            seen_df.filter(F.col("batch") < batch_id), "gkgrecordid", "left_anti"
        )

        def build_enriched_hits() -> DataFrame:
            hits_df = corpus.with_domain(matcher.hits(corpus.usable(new_df))).select(
                "gkgrecordid",
                "ticker",
                "line_id",
                "record_time",
                "scope",
                "tone",
                "domain",
            )
            lookup_df = corpus.outlet_lookup
            return salted_join(
                materialize(hits_df), lookup_df, ["domain"], "line_id", how="left"
            )

        def write_batch(spec: TableSpec, df: DataFrame) -> None:
            spec.at(spark, folder).replace_partitions(
                df.withColumn("batch", F.lit(batch_id))
            )

        run_concurrently(
            spark,
            lambda: write_batch(FEED_HITS, build_enriched_hits()),
            lambda: write_batch(SEEN_RECORDS, new_df),
            lambda: write_batch(STREAM_QUARANTINE, parsed_df.filter(~feed.is_record())),
        )

    return for_each_batch(lines, folder, FEED_HITS.name, append_batch)


def start_board(news: DataFrame, corpus: Corpus, folder: str) -> StreamingQuery:
    """Maintain each company's mean tone, overall and for the 24 hours up to its latest article."""
    hits_df = corpus.matcher(corpus.companies).hits(corpus.usable(news))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = BOARD.at(batch_df.sparkSession, folder)
        if table.has_applied(str(batch_id)):
            return
        updates_df = materialize(
            batch_df.groupBy(*BOARD_KEY, "record_time").agg(*tone_sums())
        )
        existing_df = table.read()
        updated_keys_df = updates_df.select(BOARD_KEY).distinct()
        prior_sums_df = existing_df.join(
            updated_keys_df, BOARD_KEY, "left_semi"
        ).select(*BOARD_KEY, F.inline("sums"))
        unchanged_df = existing_df.join(updated_keys_df, BOARD_KEY, "left_anti")
        table.commit(
            unchanged_df.unionByName(
                _build_board_rows(prior_sums_df.union(updates_df))
            ),
            [str(batch_id)],
        )

    tones_df = hits_df.select(*BOARD_KEY, "record_time", "tone")
    return for_each_batch(tones_df, folder, BOARD.name, upsert_batch)


def start_daily_tone(news: DataFrame, corpus: Corpus, folder: str) -> StreamingQuery:
    """Maintain daily company totals, matching articles to the dictionary as of ingestion time.

    Edits are reloaded for every batch, so the dictionary can change while the job runs.
    """
    group_cols = ["record_day", "ticker", "label"]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = LIVE_DAILY_TONE.at(batch_df.sparkSession, folder)
        if table.has_applied(str(batch_id)):
            return
        matcher = corpus.matcher(corpus.dictionary_of(corpus.company_history()))
        hits_df = matcher.hits(corpus.usable(batch_df))
        updates_df = materialize(
            hits_df.filter(is_effective_at(F.col("loaded_at")))
            .groupBy(record_day(), "ticker", "label")
            .agg(*tone_sums())
        )
        combined_df = table.read_partitions_of(updates_df).unionByName(updates_df)
        table.commit(
            combined_df.groupBy(*group_cols).agg(*pooled_sums()), [str(batch_id)]
        )

    return for_each_batch(news, folder, LIVE_DAILY_TONE.name, upsert_batch)


def feed_hit_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    delivery_hours: int = FEED_REPLAY_HOURS,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the raw lines through the hit job, and return the hits of deduplicated records."""
    corpus = Corpus(spark, data_dir)
    hits_df = replay(
        start_feed_hits, corpus, FEED_HITS, output_dir, delivery_hours, "feed_lines"
    )
    return hits_df.drop("batch")


def company_board_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    delivery_hours: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the news through the board job, and return the final company board."""
    board_df = replay(
        start_board, Corpus(spark, data_dir), BOARD, output_dir, delivery_hours
    )
    return board_df.drop("sums")


def live_dictionary_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    delivery_hours: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the news with point-in-time dictionary matching, and return daily tone per company."""
    corpus = Corpus(spark, data_dir)
    totals_df = replay(
        start_daily_tone, corpus, LIVE_DAILY_TONE, output_dir, delivery_hours
    )
    return totals_df.withColumn("avg_tone", mean_tone()).drop("tone_sum")


def _build_board_rows(sums_df: DataFrame) -> DataFrame:
    """Aggregate per-second sums by scope and company, compacting those before the recent window."""
    record_time = F.col("record_time")
    latest_time = F.max(record_time).over(Window.partitionBy(BOARD_KEY))
    n_recent = F.sum(F.when(record_time.isNotNull(), F.col("n_articles")))
    recent_tone_sum = F.sum(F.when(record_time.isNotNull(), F.col("tone_sum")))
    return (
        sums_df.withColumn(
            "record_time",
            F.when(record_time >= add_hours(latest_time, -WINDOW_HOURS), record_time),
        )
        .groupBy(*BOARD_KEY, record_time)
        .agg(*pooled_sums())
        .groupBy(BOARD_KEY)
        .agg(
            *pooled_sums(),
            F.max(record_time).alias("last_time"),
            n_recent.alias("n_recent"),
            (recent_tone_sum / n_recent).alias("recent_tone"),
            F.collect_list(F.struct(record_time, "n_articles", "tone_sum")).alias(
                "sums"
            ),
        )
        .withColumn("avg_tone", mean_tone())
        .drop("tone_sum")
    )
