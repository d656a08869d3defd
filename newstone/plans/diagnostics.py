"""Daily coverage diagnostics for the dictionary and the theme filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.literals import single_row
from newstone.functions.numbers import total
from newstone.functions.text import first_item
from newstone.operators import coverage
from newstone.operators.articles import filter_financial, filter_by_scope
from newstone.operators.dictionaries import drop_invalid_patterns
from newstone.operators.matching import find_field_mentions
from newstone.operators.runs import Days
from newstone.session import run_concurrently, materialize, resolve_output_folder
from newstone.settings import DOMESTIC_SCOPE, SCOPES
from newstone.sources.inputs import DataDir
from newstone.sources.tables import WriteDistribution, TableSpec

COMPANY_SAMPLES = TableSpec(
    "company_samples",
    "run_day date, ticker string, pick int, url string, themes_sample string, v2tone string",
    partition_by=("run_day",),
    layout=WriteDistribution.ONE_FILE_EACH,
)
FINANCIAL_SAMPLES = TableSpec(
    "financial_samples",
    "run_day date, pick int, url string, tone_sample string, n_candidates bigint",
    partition_by=("run_day",),
    layout=WriteDistribution.ONE_FILE_EACH,
)
FIELD_COMBINATIONS = TableSpec(
    "field_combinations",
    "run_day date, ticker string, flags string, found_in string, cnt bigint",
    partition_by=("run_day",),
    layout=WriteDistribution.ONE_FILE_EACH,
)


def keyword_coverage(
    spark: SparkSession, data_dir: DataDir, *, days: Days | None = None
) -> DataFrame:
    """Count each gauge keyword's matches per day and scope, with and without the theme filter.

    Keywords with invalid patterns are logged and skipped.
    """
    corpus = Corpus(spark, data_dir)
    keywords = drop_invalid_patterns(corpus.keywords)
    return coverage.keyword_coverage(corpus.articles, keywords, days or corpus.days)


def coverage_diagnostic(
    spark: SparkSession, data_dir: DataDir, *, days: Days | None = None
) -> DataFrame:
    """Build a daily keyword coverage report to identify keywords with no matches.

    The sections are domestic market terms, domestic watchlist companies, watchlist companies with
    foreign coverage, and two domestic totals. All keywords are matched in one pass over the text.
    """
    corpus = Corpus(spark, data_dir)
    days = days or corpus.days
    counts = materialize(keyword_coverage(spark, data_dir, days=days))
    is_domestic = F.col("scope") == DOMESTIC_SCOPE
    is_term = F.col("kind") == "term"
    section = (
        F.when(is_domestic & is_term, "terms_tr")
        .when(is_domestic, "watchlist_tr")
        .when(coverage.is_covered_abroad(), "watchlist_g20")
    )
    keywords = counts.select(
        "run_day",
        section.alias("section"),
        "label",
        "no_filter",
        "with_filter",
        "pct",
        "all_dropped",
    )
    totals = (
        coverage.financial_counts(corpus.articles, days, [DOMESTIC_SCOPE])
        .unionByName(counts.filter(is_domestic & is_term), allowMissingColumns=True)
        .groupBy("run_day", F.lit("totals").alias("section"))
        .agg(
            total("with_filter").alias("terms_tr"),
            total("n_articles").alias("financial_tr"),
        )
        .unpivot(["run_day", "section"], None, "label", "with_filter")
    )
    return keywords.dropna(subset="section").unionByName(
        totals, allowMissingColumns=True
    )


def exploration_diagnostic(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    tickers: Sequence[str] | None = None,
    patterns: Sequence[str] = (),
    scope: str = DOMESTIC_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the organisations most often listed first in each day's domestic financial articles.

    Also writes three tables for manual review: sample articles for the probed companies
    (``tickers`` and ad hoc ``patterns``, or the watchlist by default), sample financial articles,
    and the fields in which the companies matched. Set ``scope`` to use foreign articles instead.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    days = days or corpus.days
    partition_filter = days.with_days_before(1).holds(F.col("partition_date"))
    common_cols = "partition_date", "url", "v2tone"
    probe_mentions = _find_probe_mentions(corpus, tickers, patterns, scope).filter(
        partition_filter
    )
    financial_articles = filter_financial(
        filter_by_scope(corpus.articles, [scope])
    ).filter(partition_filter)
    first_org = first_item("v2organizations").alias("v2organizations")
    mentions, financial = run_concurrently(
        spark,
        lambda: materialize(
            probe_mentions.select(*common_cols, "ticker", "in_field", "v2themes")
        ),
        lambda: materialize(
            financial_articles.select(*common_cols, "financial", first_org)
        ),
    )

    def write_partitions(spec: TableSpec, df: DataFrame) -> None:
        spec.at(spark, folder).replace_partitions(df, covering=days)

    run_concurrently(
        spark,
        lambda: write_partitions(
            COMPANY_SAMPLES, coverage.company_samples(mentions, days)
        ),
        lambda: write_partitions(
            FINANCIAL_SAMPLES, coverage.financial_samples(financial, days)
        ),
        lambda: write_partitions(
            FIELD_COMBINATIONS, coverage.field_combinations(mentions, days)
        ),
    )
    return coverage.leading_organisations(financial, days)


def field_provenance(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    tickers: Sequence[str] | None = None,
    patterns: Sequence[str] = (),
    scope: str = DOMESTIC_SCOPE,
) -> DataFrame:
    """Count each watchlist company's domestic mentions by matched fields, to show which matter.

    Pass ``tickers``, ad hoc ``patterns`` or another ``scope`` to override the defaults.
    """
    corpus = Corpus(spark, data_dir)
    mentions = _find_probe_mentions(corpus, tickers, patterns, scope)
    return coverage.field_combinations(mentions, days or corpus.days)


def company_article_sample(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    tickers: Sequence[str] | None = None,
    patterns: Sequence[str] = (),
    scope: str = DOMESTIC_SCOPE,
) -> DataFrame:
    """Sample five domestic articles, financial or not, per day and watchlist company for review.

    Pass ``tickers``, ad hoc ``patterns`` or another ``scope`` to override the defaults.
    """
    corpus = Corpus(spark, data_dir)
    return coverage.company_samples(
        _find_probe_mentions(corpus, tickers, patterns, scope), days or corpus.days
    )


def financial_article_sample(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    scope: str = DOMESTIC_SCOPE,
) -> DataFrame:
    """Sample ten domestic financial articles per day to spot-check the theme filter."""
    corpus = Corpus(spark, data_dir)
    return coverage.financial_samples(
        filter_by_scope(corpus.articles, [scope]), days or corpus.days
    )


def _find_probe_mentions(
    corpus: Corpus, tickers: Sequence[str] | None, patterns: Sequence[str], scope: str
) -> DataFrame:
    """Find field mentions of companies and ad hoc patterns. An ad hoc pattern is its own ticker."""
    if scope not in SCOPES:
        raise ValueError(f"Scope must be one of {SCOPES}, not {scope!r}")
    if tickers is None and not patterns:
        probes = corpus.leaders.select("ticker", "pattern")
    else:
        companies = corpus.table("entities").filter(
            F.col("ticker").isin(list(tickers or ()))
        )
        if unknown := set(tickers or ()) - {row.ticker for row in companies.collect()}:
            raise ValueError(f"Unknown tickers: {', '.join(sorted(unknown))}")
        ad_hoc_patterns = single_row(corpus.spark).select(
            F.explode(F.lit(list(patterns)))
        )
        probes = companies.select("ticker", "pattern").union(
            ad_hoc_patterns.select("col", "col")
        )
    return find_field_mentions(filter_by_scope(corpus.articles, [scope]), probes)
