"""Write a post or skip record to the outbox for every scheduled run."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone, tone_sums
from newstone.operators.dictionaries import GAUGE
from newstone.operators.gauge import build_published_gauges
from newstone.operators.posts import (
    build_gauge_posts,
    filter_publishable,
    build_ranking_posts,
)
from newstone.operators.ranking import RANKING_KEY, build_published_rankings
from newstone.operators.runs import GAUGE_JOB, Days, Runs
from newstone.session import materialize, resolve_output_folder
from newstone.settings import Settings
from newstone.sources.catalog import OUTBOX
from newstone.sources.inputs import DataDir

RUN_KEY = ["as_of", "job_type"]


def scheduled_posts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    rerun: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full posting schedule for ``days`` and return the stored outbox.

    Runs that already have a record are excluded, so an interrupted job resumes where it left off.
    With ``rerun`` they are reprocessed, each overwriting only its own record.
    """
    corpus = Corpus(spark, data_dir)
    outbox = OUTBOX.at(spark, resolve_output_folder(spark, output_dir))
    runs = corpus.runs(days)
    pending_runs = runs.grid(spark)
    if outbox.exists() and not rerun:
        pending_runs = materialize(
            pending_runs.join(outbox.read(), RUN_KEY, "left_anti")
        )
        runs = replace(runs, days=Days.spanned_by(pending_runs, F.to_date("as_of")))
    if not runs.days.is_empty:
        tones = aggregate_run_tones(corpus.all_hits(), runs)
        outbox.replace_partitions(
            _build_outbox_records(tones, pending_runs, corpus.settings)
        )
    return outbox.read()


def read_publishable_posts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the posts to publish from the outbox, excluding skip records."""
    return filter_publishable(OUTBOX.at(spark, output_dir).read())


def get_run_hits(corpus: Corpus, runs: Runs) -> DataFrame:
    """Return the keyword hits for each gauge run and the company hits for each ranking run."""
    return _assign_to_matching_runs(corpus.all_hits(), runs)


def aggregate_run_tones(hits: DataFrame, runs: Runs) -> DataFrame:
    """Aggregate hits from both dictionaries into counts and tone sums per run, scope and label."""
    run_hits = _assign_to_matching_runs(hits, runs)
    return run_hits.groupBy("job_type", *RANKING_KEY, "label").agg(*tone_sums())


def _assign_to_matching_runs(hits: DataFrame, runs: Runs) -> DataFrame:
    matches_job_type = (F.col("job_type") == GAUGE_JOB) == (
        F.col("dictionary") == GAUGE
    )
    return runs.assign(hits).filter(matches_job_type)


def _build_outbox_records(
    tones: DataFrame, pending_runs: DataFrame, settings: Settings
) -> DataFrame:
    is_gauge = F.col("job_type") == GAUGE_JOB
    tones = materialize(tones.join(pending_runs, RUN_KEY, "left_semi"))
    company_tones = tones.filter(~is_gauge).withColumn("avg_tone", mean_tone())
    gauges = build_published_gauges(
        tones.filter(is_gauge), pending_runs.filter(is_gauge), settings
    )
    rankings = build_published_rankings(
        company_tones, pending_runs.filter(~is_gauge), settings
    )
    gauge_posts = build_gauge_posts(gauges, settings)
    return gauge_posts.union(
        build_ranking_posts(rankings, settings).select(gauge_posts.columns)
    )
