"""Jobs that rank companies by news tone: single runs, backfills, reports and posts."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.operators import dictionaries
from newstone.operators.posts import build_ranking_posts
from newstone.operators.ranking import (
    RANKING_KEY,
    company_stats,
    company_tones,
    domain_tones,
    build_published_rankings,
    has_min_articles,
    explode_rankings,
)
from newstone.operators.reports import ranking_report_name, ranking_reports
from newstone.operators.runs import Days, Runs, ranking_job
from newstone.plans.lookups import replace_outlet_lookup
from newstone.session import run_concurrently, materialize, resolve_output_folder
from newstone.settings import DIRECTIONS, SCOPES, Settings, resolve_run_time
from newstone.sources.catalog import OUTBOX, RANKING_REPORTS
from newstone.sources.inputs import DataDir
from newstone.sources.tables import WriteDistribution, Table, TableSpec

log = logging.getLogger(__name__)

# A skipped run is stored as a skip record: a single row with rank 0 and the reason.
RANKING_HISTORY = TableSpec(
    "ranking_history",
    "as_of timestamp, scope string, direction string, rank int, label string, n_articles bigint, "
    "avg_tone double, top_domain string, n_domains bigint, single_source boolean, reason string, "
    "run_day date",
    partition_by=("run_day",),
    layout=WriteDistribution.ONE_FILE_EACH,
)


def run_company_stats(corpus: Corpus, runs: Runs) -> DataFrame:
    """Return the article count, tone and source diversity of each company per ranking run."""
    return company_stats(
        domain_tones(corpus.with_domain(runs.assign(corpus.company_hits())))
    )


def ranking_run(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime | None = None,
    scopes: Sequence[str] = SCOPES,
    directions: Sequence[str] = DIRECTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the top or bottom ten companies by news tone in the 24 hours up to ``as_of``.

    All requested scopes and directions are computed in one pass over the two days that overlap the
    window. Each produces either a JSON report and a post, or a skip record; a rerun overwrites
    them. Logs a warning for companies whose news comes from a single domain.
    """
    jobs = [
        ranking_job(scope, direction) for scope in scopes for direction in directions
    ]
    corpus, folder = Corpus(spark, data_dir), resolve_output_folder(spark, output_dir)
    as_of = resolve_run_time(as_of, output_dir)
    run = corpus.run_at(as_of, *jobs)
    settings = corpus.settings
    corpus = corpus.within(Days.touched_by(as_of, run.hours))
    dictionaries.enforce_audit_checks(
        dictionaries.audit_companies(corpus.table("entities"))
    )
    rankings, _ = run_concurrently(
        spark,
        lambda: materialize(_build_run_rankings(corpus, run)),
        lambda: replace_outlet_lookup(corpus.table("outlets"), folder),
    )
    posts = build_ranking_posts(rankings, settings)
    run_concurrently(
        spark,
        lambda: _log_single_source_warnings(rankings, settings.min_company_articles),
        lambda: _write_reports(
            RANKING_REPORTS.at(spark, folder), rankings, run, settings
        ),
        lambda: OUTBOX.at(spark, folder).replace_partitions(posts),
    )
    return explode_rankings(rankings).drop("as_of")


def ranking_backfill(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the rankings for every scheduled run in one pass over the articles.

    Only the runs on ``days`` are overwritten in the history table, which also stores a skip record
    for each skipped run. Returns all ranked companies in the table.
    """
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs(days).rankings()
    ranking_rows = explode_rankings(_build_run_rankings(corpus, runs))
    history = RANKING_HISTORY.at(spark, resolve_output_folder(spark, output_dir))
    history.replace_partitions(
        ranking_rows.withColumn("run_day", F.to_date("as_of")), days or ()
    )
    return history.read().filter(F.col("reason").isNull()).drop("reason", "run_day")


def ranking_report_archive(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive one JSON report per published ranking, including companies outside the top ten.

    A rerun overwrites that run's report. Returns the archive as read back from storage.
    """
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs(days).rankings()
    archive = RANKING_REPORTS.at(spark, resolve_output_folder(spark, output_dir))
    _write_reports(archive, _build_run_rankings(corpus, runs), runs, corpus.settings)
    return archive.read().select(
        *RANKING_KEY,
        "window_hours",
        "min_articles",
        "tone_winsorize",
        "total_companies_qualified",
        "total_articles",
        "top_n",
        "all_companies",
    )


def ranking_post_text(
    spark: SparkSession, data_dir: DataDir, *, days: Days | None = None
) -> DataFrame:
    """Build the length-limited post text and the headline for every published ranking."""
    corpus = Corpus(spark, data_dir)
    tones = company_tones(corpus.runs(days).rankings().assign(corpus.company_hits()))
    rankings = build_published_rankings(tones, None, corpus.settings)
    posts = build_ranking_posts(rankings, corpus.settings).filter(~F.col("skipped"))
    return posts.select(*RANKING_KEY, "post_text", "headline")


def _build_run_rankings(corpus: Corpus, runs: Runs) -> DataFrame:
    stats = run_company_stats(corpus, runs)
    return build_published_rankings(stats, runs.grid(corpus.spark), corpus.settings)


def _write_reports(
    archive: Table, rankings: DataFrame, runs: Runs, settings: Settings
) -> None:
    """Write the reports and delete the stale report of any run that is now skipped."""
    report_names = runs.grid(archive.spark).select(ranking_report_name())
    partitions = (
        [name for (name,) in report_names.collect()] if archive.exists() else []
    )
    archive.replace_partitions(ranking_reports(rankings, settings), covering=partitions)


def _log_single_source_warnings(rankings: DataFrame, min_articles: int) -> None:
    companies = rankings.select("scope", F.inline("all_companies"))
    flagged = companies.filter(
        has_min_articles(min_articles) & F.col("single_source")
    ).distinct()
    for company in flagged.toLocalIterator():
        log.warning(
            "%s (%s): its %d articles have a single source, %s",
            company.label,
            company.scope,
            company.n_articles,
            company.top_domain,
        )
