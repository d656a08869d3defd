"""Publish each scheduled run once, using data loaded by its run time. Results are never updated."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newstone.corpus import Corpus
from newstone.functions.numbers import tone_sums
from newstone.operators.gauge import GAUGE_KEY, build_published_gauges
from newstone.operators.posts import build_gauge_posts, build_ranking_posts
from newstone.operators.ranking import (
    RANKING_KEY,
    company_stats,
    build_published_rankings,
    explode_rankings,
)
from newstone.operators.runs import Days, Runs
from newstone.plans.outbox import RUN_KEY
from newstone.session import run_concurrently, materialize
from newstone.sources.catalog import OUTBOX
from newstone.sources.inputs import DataDir
from newstone.sources.tables import TableSpec
from newstone.streaming.arrivals import (
    WATERMARK_DELAY_SECONDS,
    ArrivalClock,
    for_each_batch,
    replay,
)

# These tables hold the full published results. The posts are written to the outbox.
LIVE_GAUGES = TableSpec(
    "live_gauges",
    "as_of timestamp, scope string, gauge double, n_articles bigint, n_keywords bigint, "
    "n_keywords_total bigint, band string, dial double, low_volume boolean, run_month string",
    partition_by=("run_month",),
)
LIVE_RANKINGS = TableSpec(
    "live_rankings",
    "as_of timestamp, scope string, direction string, reason string, headline string, "
    "top_n array<struct<label:string,n_articles:bigint,avg_tone:double,n_domains:bigint>>, "
    "run_month string",
    partition_by=("run_month",),
)


def start_gauges(
    news: DataFrame,
    corpus: Corpus,
    folder: str,
    *,
    days: Days,
    disorder_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Write and post both gauges for each run in ``days`` once the watermark passes the run."""
    runs = corpus.runs(days).gauges()
    settings = corpus.settings
    clock = ArrivalClock(news, corpus, disorder_seconds)
    hits = corpus.matcher(corpus.keywords).hits(clock.articles)

    def build_outputs(
        tones: DataFrame, due_runs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        gauges = materialize(build_published_gauges(tones, due_runs, settings))
        return gauges, build_gauge_posts(gauges, settings)

    aggregates = _aggregate_hits_per_run(clock, hits, runs, [*GAUGE_KEY, "label"])
    return _publish_closed_runs(
        aggregates, runs, build_outputs, LIVE_GAUGES, GAUGE_KEY, folder
    )


def start_rankings(
    news: DataFrame,
    corpus: Corpus,
    folder: str,
    *,
    days: Days,
    disorder_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Write each ranking and its post or skip record once the watermark passes the run."""
    runs = corpus.runs(days).rankings()
    settings = corpus.settings
    clock = ArrivalClock(news, corpus, disorder_seconds)
    hits = corpus.with_domain(corpus.matcher(corpus.companies).hits(clock.articles))

    def build_outputs(
        domain_sums: DataFrame, due_runs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        stats = company_stats(domain_sums).drop("top_domain", "single_source")
        rankings = build_published_rankings(stats, due_runs, settings)
        posts = materialize(build_ranking_posts(rankings, settings))
        return posts, posts

    aggregates = _aggregate_hits_per_run(
        clock, hits, runs, [*RANKING_KEY, "label", "domain"]
    )
    return _publish_closed_runs(
        aggregates, runs, build_outputs, LIVE_RANKINGS, RANKING_KEY, folder
    )


def gauge_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    delivery_hours: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the news through the streaming gauge job and return the published gauges."""
    corpus = Corpus(spark, data_dir)
    job = partial(start_gauges, days=corpus.days)
    published = replay(job, corpus, LIVE_GAUGES, output_dir, delivery_hours)
    return published.drop("band", "dial", "low_volume", "run_month")


def ranking_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    delivery_hours: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the news through the streaming ranking job and return its ranks and skip records."""
    corpus = Corpus(spark, data_dir)
    job = partial(start_rankings, days=corpus.days)
    return explode_rankings(
        replay(job, corpus, LIVE_RANKINGS, output_dir, delivery_hours)
    )


def _aggregate_hits_per_run(
    clock: ArrivalClock, hits: DataFrame, runs: Runs, group_cols: list[str]
) -> DataFrame:
    """Aggregate on-time hits per run, emitting the sums and evicting state when the run closes.

    A heartbeat row with a null label is added for each hour boundary that arrival time passes.
    Heartbeats advance progress for runs with no hits, which would otherwise emit nothing.
    """
    on_time_hits = (
        runs.assign(hits)
        .filter(F.col("loaded_at") <= F.col("as_of"))
        .select(*group_cols, "tone")
    )
    heartbeats = clock.hours_passed().toDF("as_of")
    events = on_time_hits.unionByName(heartbeats, allowMissingColumns=True)
    return clock.closing_on(events, "as_of").groupBy(*group_cols).agg(*tone_sums())


def _publish_closed_runs(
    aggregates: DataFrame,
    runs: Runs,
    build_outputs: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    spec: TableSpec,
    key_cols: Sequence[str],
    folder: str,
) -> StreamingQuery:
    """Append the runs closed by each micro-batch to their table, and their posts to the outbox.

    ``build_outputs`` builds both from the batch's aggregates and the due runs. The table state
    stores the high-water mark of published runs, and appending by key makes retries idempotent.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df = materialize(batch_df)
        table = spec.at(spark, folder)
        as_of_seconds = F.unix_seconds("as_of")
        high_water_mark = table.state().get("reached", -math.inf)
        (max_as_of,) = batch_df.agg(F.max(as_of_seconds)).first()
        if max_as_of is None or max_as_of <= high_water_mark:
            return
        due_runs = runs.grid(spark).filter(
            (as_of_seconds > high_water_mark) & (as_of_seconds <= max_as_of)
        )
        if not due_runs.isEmpty():
            results, posts = build_outputs(batch_df.dropna(subset="label"), due_runs)
            results = results.withColumn("run_month", F.date_format("as_of", "yyyy-MM"))
            run_concurrently(
                spark,
                lambda: table.append_new(results, key_cols),
                lambda: OUTBOX.at(spark, folder).append_new(posts, RUN_KEY),
            )
            table.record_state({"reached": max_as_of})

    return for_each_batch(aggregates, folder, spec.name, publish_batch)
