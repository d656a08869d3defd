"""Market sentiment gauge jobs: single runs, backfills, reports and posts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.operators import dictionaries
from newstone.operators.gauge import keyword_tones, build_published_gauges
from newstone.operators.posts import build_gauge_posts
from newstone.operators.reports import gauge_reports
from newstone.operators.runs import GAUGE_JOB, Days, Runs
from newstone.plans.lookups import dictionary_audit, replace_outlet_lookup
from newstone.session import run_concurrently, materialize, resolve_output_folder
from newstone.settings import resolve_run_time
from newstone.sources.catalog import GAUGE_REPORTS, OUTBOX
from newstone.sources.inputs import DataDir
from newstone.sources.tables import WriteDistribution, TableSpec

GAUGE_HISTORY = TableSpec(
    "gauge_history",
    "as_of timestamp, scope string, gauge double, band string, dial double, n_articles bigint, "
    "n_keywords bigint, n_keywords_total bigint, low_volume boolean, run_day date",
    partition_by=("run_day",),
    layout=WriteDistribution.ONE_FILE_EACH,
)


def run_keyword_tones(corpus: Corpus, runs: Runs) -> DataFrame:
    """Return the article count and tone of each keyword per gauge run and scope."""
    return keyword_tones(runs.assign(corpus.keyword_hits()))


def displayed_gauges(corpus: Corpus, days: Days | None = None) -> DataFrame:
    """Return the published gauge values for both scopes of every scheduled gauge run."""
    runs = corpus.runs(days).gauges()
    tones = run_keyword_tones(corpus, runs)
    return build_published_gauges(tones, runs.grid(corpus.spark), corpus.settings)


def gauge_run(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute domestic and international media sentiment for the 24 hours up to ``as_of``.

    Validates the dictionaries, refreshes the outlet lookup and reads the two days that overlap the
    window. The JSON report and the post are keyed by run time, so a rerun overwrites them.
    Returns one row per scope.
    """
    corpus, folder = Corpus(spark, data_dir), resolve_output_folder(spark, output_dir)
    as_of = resolve_run_time(as_of, output_dir)
    run = corpus.run_at(as_of, GAUGE_JOB)
    corpus = corpus.within(Days.touched_by(as_of, run.hours))
    dictionaries.enforce_audit_checks(dictionary_audit(spark, data_dir))
    tones, _ = run_concurrently(
        spark,
        lambda: materialize(run_keyword_tones(corpus, run)),
        lambda: replace_outlet_lookup(corpus.table("outlets"), folder),
    )
    run_grid = run.grid(spark)
    settings = corpus.settings
    gauges = build_published_gauges(tones, run_grid, settings)
    reports = gauge_reports(tones, run_grid, settings)
    posts = build_gauge_posts(gauges, settings)
    run_concurrently(
        spark,
        lambda: GAUGE_REPORTS.at(spark, folder).replace_partitions(reports),
        lambda: OUTBOX.at(spark, folder).replace_partitions(posts),
    )
    return gauges.select(
        "scope", "gauge", "band", "n_articles", "n_keywords", "n_keywords_total"
    )


def gauge_backfill(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the gauges for every scheduled run in one pass over the articles.

    Only the runs on ``days`` are overwritten. Returns the full history table.
    """
    history = GAUGE_HISTORY.at(spark, resolve_output_folder(spark, output_dir))
    gauges = displayed_gauges(Corpus(spark, data_dir), days)
    history.replace_partitions(
        gauges.withColumn("run_day", F.to_date("as_of")), days or ()
    )
    return history.read().drop("run_day")


def gauge_report_archive(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive one JSON report per gauge run, so any published value can be audited later.

    A rerun overwrites that run's report. Returns the archive as read back from storage.
    """
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs(days).gauges()
    archive = GAUGE_REPORTS.at(spark, resolve_output_folder(spark, output_dir))
    tones = run_keyword_tones(corpus, runs)
    archive.replace_partitions(gauge_reports(tones, runs.grid(spark), corpus.settings))
    return archive.read().select(
        "as_of",
        "window_hours",
        "min_articles_total",
        "min_articles_per_keyword",
        "tone_winsorize",
        "turkey",
        "g20",
        "per_keyword",
    )


def gauge_post_text(
    spark: SparkSession, data_dir: DataDir, *, days: Days | None = None
) -> DataFrame:
    """Build the post text for every gauge run, including runs with no news."""
    corpus = Corpus(spark, data_dir)
    posts = build_gauge_posts(displayed_gauges(corpus, days), corpus.settings)
    return posts.select("as_of", "post_text")
