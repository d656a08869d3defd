"""Standalone queries for each pipeline stage from raw article to post, over the full history.

Use these to trace a suspicious published metric to its inputs and find where rows were dropped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone
from newstone.operators import articles, coverage, ranking
from newstone.operators.domains import filter_by_country, get_primary_countries
from newstone.operators.gauge import GAUGE_KEY
from newstone.operators.groups import add_empty_groups
from newstone.operators.matching import find_field_mentions
from newstone.operators.posts import filter_publishable
from newstone.operators.ranking import RANKING_KEY
from newstone.operators.runs import Days
from newstone.plans.diagnostics import keyword_coverage
from newstone.plans.gauges import displayed_gauges, run_keyword_tones
from newstone.plans.outbox import get_run_hits, scheduled_posts
from newstone.plans.rankings import run_company_stats
from newstone.settings import DOMESTIC_SCOPE
from newstone.sources.inputs import DataDir

_HIT_COLUMNS = ("gkgrecordid", "ticker", "label", "record_time", "scope", "tone")
_COMPANY_TONE_COLUMNS = (*RANKING_KEY, "label", "n_articles", "avg_tone")


def news_scan(
    spark: SparkSession, data_dir: DataDir, *, as_of: datetime | None = None
) -> DataFrame:
    """Read raw articles, pruning partitions to the window ending at ``as_of`` if it is given."""
    corpus = Corpus(spark, data_dir)
    days = (
        corpus.days
        if as_of is None
        else Days.touched_by(as_of, corpus.settings.window_hours)
    )
    return corpus.table("news").filter(days.holds(F.col("partition_date")))


def partitions_read(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the daily partitions read by each day's runs, with their row counts."""
    corpus = Corpus(spark, data_dir)
    counts_df = (
        corpus.table("news").groupBy("partition_date").agg(F.count("*").alias("n_rows"))
    )
    return corpus.days.assign(counts_df).select("run_day", "partition_date", "n_rows")


def article_times(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each article's record time, or null if its ID contains no timestamp."""
    return Corpus(spark, data_dir).articles.select("gkgrecordid", "record_time")


def article_texts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each article's lowercased search text."""
    return Corpus(spark, data_dir).articles.select("gkgrecordid", "search_text")


def article_tones(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each article's raw scores and the tone parsed from them."""
    return Corpus(spark, data_dir).articles.select("gkgrecordid", "v2tone", "tone")


def article_domains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each article's URL, host and registrable domain."""
    corpus = Corpus(spark, data_dir)
    return corpus.with_domain(corpus.articles).select(
        "gkgrecordid", "url", "host", "domain"
    )


def articles_in_windows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the articles in each scheduled run's window, before tone and theme filtering."""
    corpus = Corpus(spark, data_dir)
    run_articles_df = corpus.runs().assign(corpus.articles)
    return run_articles_df.select(
        "as_of", "job_type", "gkgrecordid", "record_time", "scope"
    )


def trimmed_articles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the articles that remain after dropping null and outlier tones."""
    return articles.trim_tone(Corpus(spark, data_dir).articles).select(
        "gkgrecordid", "tone"
    )


def clamped_articles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the articles with a non-null tone, clamping outliers instead of dropping them."""
    clamped_df = articles.clamp_tone(Corpus(spark, data_dir).articles)
    return clamped_df.select("gkgrecordid", "tone", "capped")


def financial_articles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the articles that pass the financial theme filter."""
    financial_df = articles.filter_financial(Corpus(spark, data_dir).articles)
    return financial_df.select("gkgrecordid", "v2themes")


def scoped_articles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the articles that have an outlet, with the scope derived from its suffix."""
    scoped_df = articles.filter_by_scope(Corpus(spark, data_dir).articles)
    return scoped_df.select("gkgrecordid", "outlet", "scope")


def single_field_matches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return all (article, gauge keyword) pairs that match within a single article field."""
    corpus = Corpus(spark, data_dir)
    return find_field_mentions(corpus.articles, corpus.keywords).select(
        "gkgrecordid", "ticker", "label"
    )


def keyword_hits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the keyword hits used to compute gauges."""
    return Corpus(spark, data_dir).keyword_hits().select(*_HIT_COLUMNS)


def company_hits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the company hits used to compute rankings, for both safe and ambiguous names."""
    return Corpus(spark, data_dir).company_hits().select(*_HIT_COLUMNS)


def confirmed_ambiguous_hits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return mentions of ambiguous names that are confirmed by market context or the ticker."""
    corpus = Corpus(spark, data_dir)
    return corpus.hits_of(corpus.ambiguous_companies).select(*_HIT_COLUMNS)


def hits_per_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per hit and scheduled run that uses it, matching each article only once."""
    corpus = Corpus(spark, data_dir)
    return get_run_hits(corpus, corpus.runs()).select(
        "as_of", "job_type", *_HIT_COLUMNS
    )


def company_dictionary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the ranking dictionary with each name's required context and hit count."""
    corpus = Corpus(spark, data_dir)
    columns = ("kind", "ticker", "label", "pattern", "context_pattern")
    return _with_hit_counts(corpus, corpus.companies.select(*columns))


def leading_companies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the index members on the watchlist, with their gauge keyword hit counts."""
    corpus = Corpus(spark, data_dir)
    return _with_hit_counts(corpus, corpus.leaders)


def keyword_dictionary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the gauge's distinct market terms and leading companies, with their hit counts."""
    corpus = Corpus(spark, data_dir)
    return _with_hit_counts(
        corpus, corpus.keywords.select("kind", "ticker", "label", "pattern")
    )


def major_country_domains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate usable articles by domain for the six major news-producing countries."""
    corpus = Corpus(spark, data_dir)
    domain_stats_df = (
        corpus.with_domain(corpus.usable_articles)
        .groupBy("domain")
        .agg(F.count("*").alias("n_articles"), F.avg("tone").alias("avg_tone"))
    )
    major_country_df = filter_by_country(domain_stats_df, corpus.outlet_lookup)
    return major_country_df.select("domain", "countrycode", "n_articles", "avg_tone")


def outlet_countries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each domain's primary country, as the next lookup refresh would store it."""
    return get_primary_countries(Corpus(spark, data_dir).table("outlets"))


def keyword_tones(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each keyword's mean tone and article count per gauge run and scope."""
    corpus = Corpus(spark, data_dir)
    tones_df = run_keyword_tones(corpus, corpus.runs().gauges())
    return tones_df.select(
        *GAUGE_KEY, "label", mean_tone().alias("tone_avg"), "n_articles"
    )


def keyword_listing(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the keyword tones for both scopes, sorted by run, scope and label."""
    return keyword_tones(spark, data_dir).orderBy(*GAUGE_KEY, "label")


def gauge_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the rounded gauge value and underlying counts per run and scope."""
    return displayed_gauges(Corpus(spark, data_dir)).drop("band", "dial", "low_volume")


def gauge_bands(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each gauge's band and dial position."""
    return displayed_gauges(Corpus(spark, data_dir)).select(
        *GAUGE_KEY, "gauge", "band", "dial"
    )


def gauge_volumes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each gauge's hit count and whether it is too low for a reliable value."""
    return displayed_gauges(Corpus(spark, data_dir)).select(
        *GAUGE_KEY, "n_articles", "low_volume"
    )


def company_statistics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return statistics per ranking run for every company with hits, before any threshold."""
    corpus = Corpus(spark, data_dir)
    stats_df = run_company_stats(corpus, corpus.runs().rankings())
    return stats_df.select(
        *_COMPANY_TONE_COLUMNS, "top_domain", "n_domains", "single_source"
    )


def qualified_company_sources(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top domain and single-source flag for companies that meet the hit threshold."""
    qualified_df = company_statistics(spark, data_dir).filter(
        ranking.has_min_articles()
    )
    return qualified_df.select(
        *RANKING_KEY, "label", "n_articles", "top_domain", "single_source"
    )


def qualified_companies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the companies that meet the hit threshold in each ranking run, regardless of tone."""
    return _company_tones(Corpus(spark, data_dir)).filter(ranking.has_min_articles())


def companies_on_side(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the qualified companies whose tone matches the run's direction."""
    return qualified_companies(spark, data_dir).filter(ranking.matches_direction())


def company_ranks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank companies matching each run's direction, with no top-ten limit, even in skipped runs."""
    return ranking.rank_companies(_company_tones(Corpus(spark, data_dir)))


def top_companies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top ten companies per ranking run, excluding skipped runs."""
    return ranking.top_companies(_company_tones(Corpus(spark, data_dir)))


def ranking_decisions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the skip flag and reason for each ranking run."""
    return _rankings(Corpus(spark, data_dir)).select(*RANKING_KEY, "skipped", "reason")


def ranking_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the number of hits and ranked companies per ranking run."""
    rankings_df = _rankings(Corpus(spark, data_dir))
    return rankings_df.select(
        *RANKING_KEY, "total_articles", "total_companies_qualified"
    )


def publishable_posts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the publishable outbox posts for the full schedule, excluding skip records."""
    return filter_publishable(scheduled_posts(spark, data_dir)).select(
        "run_tag", "job_type", "post_text"
    )


def coverage_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily financial match totals for market terms and for leading companies."""
    return coverage.coverage_totals(keyword_coverage(spark, data_dir))


def companies_covered_abroad(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the leading companies with foreign financial coverage on each day."""
    covered_df = keyword_coverage(spark, data_dir).filter(coverage.is_covered_abroad())
    return covered_df.select("run_day", "label", "with_filter")


def financial_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the financial articles read by each day's diagnostics, per scope."""
    corpus = Corpus(spark, data_dir)
    return coverage.financial_counts(corpus.articles, corpus.days)


def leading_organisations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the organisations most often listed first in domestic financial articles, per day."""
    corpus = Corpus(spark, data_dir)
    domestic_df = articles.filter_by_scope(corpus.articles, [DOMESTIC_SCOPE])
    return coverage.leading_organisations(domestic_df, corpus.days)


def _with_hit_counts(corpus: Corpus, dictionary_df: DataFrame) -> DataFrame:
    entries_df = dictionary_df.withColumn("entry", F.struct("*"))
    hits_by_entry = add_empty_groups(
        corpus.hits_of(entries_df), entries_df, ["entry"]
    ).groupBy("entry")
    return hits_by_entry.agg(F.count("tone").alias("n_hits")).select(
        "entry.*", "n_hits"
    )


def _company_tones(corpus: Corpus) -> DataFrame:
    return ranking.company_tones(corpus.runs().rankings().assign(corpus.company_hits()))


def _rankings(corpus: Corpus) -> DataFrame:
    return ranking.rankings(
        _company_tones(corpus), corpus.runs().rankings().grid(corpus.spark)
    )
