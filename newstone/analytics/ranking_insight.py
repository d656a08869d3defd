"""Alternative rankings and diagnostics that explain a company's rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone, pooled_sums, tone_sums
from newstone.operators.bootstrap import bootstrap_rank_probabilities
from newstone.operators.dictionaries import is_effective_at
from newstone.operators.domains import filter_by_country
from newstone.operators.groups import top_n_per_group, island_id
from newstone.operators.matching import hit_values
from newstone.operators.ranking import (
    RANKING_KEY,
    company_stats,
    company_tones,
    domain_tones,
    tone_sort_key,
    has_min_articles,
    source_shares,
    top_companies,
)
from newstone.operators.runs import add_hours
from newstone.session import materialize
from newstone.settings import FOREIGN_SCOPE, MAJOR_COUNTRIES, MAX_DOMAIN_SHARE
from newstone.sources.inputs import DataDir


def six_country_ranking(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    countries: Sequence[str] = MAJOR_COUNTRIES,
) -> DataFrame:
    """Recompute the international rankings using outlets in the major news-producing countries.

    Articles are filtered by their domain's main country, regardless of the outlet's suffix.
    """
    corpus = Corpus(spark, data_dir)
    hits = corpus.with_domain(corpus.company_hits()).withColumn(
        "scope", F.lit(FOREIGN_SCOPE)
    )
    domain_stats = domain_tones(corpus.runs().rankings().assign(hits))
    stats = company_stats(
        filter_by_country(domain_stats, corpus.outlet_lookup, countries),
        RANKING_KEY,
        F.size(F.collect_set("countrycode")).cast("bigint").alias("n_countries"),
    )
    return top_companies(stats).select(
        "as_of", "direction", "rank", "label", "n_articles", "avg_tone", "n_countries"
    )


def point_in_time_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rebuild past rankings with point-in-time members and patterns to avoid look-ahead bias.

    All dictionary versions are matched in one pass, and each run keeps those effective at its time.
    """
    corpus = Corpus(spark, data_dir)
    hits = corpus.hits_of(corpus.dictionary_of(corpus.company_history()))
    effective_hits = (
        corpus.runs().rankings().assign(hits).filter(is_effective_at(F.col("as_of")))
    )
    return top_companies(company_tones(effective_hits)).select(
        *RANKING_KEY, "rank", "label", "n_articles", "avg_tone"
    )


def source_concentration(
    spark: SparkSession, data_dir: DataDir, *, max_share: float = MAX_DOMAIN_SHARE
) -> DataFrame:
    """Flag the companies whose news in a ranking run comes mostly or entirely from one domain."""
    corpus = Corpus(spark, data_dir)
    keys = ["as_of", "scope"]
    hits = (
        corpus.runs()
        .ranking_windows()
        .assign(corpus.with_domain(corpus.company_hits()))
    )
    return (
        source_shares(domain_tones(hits, keys), keys, max_share)
        .filter(has_min_articles())
        .select(
            *keys,
            "label",
            "n_articles",
            "n_domains",
            "main_domain",
            "main_share",
            "concentrated",
            "single_source",
        )
    )


def rank_movement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each top ten with the previous day's, marking companies new, out, up, down or same.

    ``streak`` is the number of consecutive days that a company has been in the ranking.
    """
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs().rankings()
    series_key = ["scope", "direction", "label", F.hour("as_of")]
    streak_window = Window.partitionBy(*series_key, "stay").orderBy("as_of")
    rankings = (
        top_companies(company_tones(runs.assign(corpus.company_hits())))
        .withColumn("stay", island_id(F.unix_date(F.to_date("as_of")), series_key))
        .withColumn("streak", F.row_number().over(streak_window))
    )
    is_current = F.col("age") == 0
    rank_pairs = (
        rankings.withColumn("age", F.explode(F.lit([0, 24])))
        .withColumn("as_of", add_hours("as_of", F.col("age")))
        .filter(runs.days.holds(F.to_date("as_of")))
        .groupBy(*RANKING_KEY, "label")
        .agg(
            F.max(F.when(is_current, F.col("rank"))).alias("rank"),
            F.max(F.when(~is_current, F.col("rank"))).alias("previous_rank"),
            F.max(F.when(is_current, F.col("streak")).otherwise(0)).alias("streak"),
        )
    )
    rank = F.col("rank")
    prev_rank = F.col("previous_rank")
    movement = (
        F.when(prev_rank.isNull(), "new")
        .when(rank.isNull(), "out")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    return rank_pairs.select(
        *RANKING_KEY, "label", rank, prev_rank, movement.alias("movement"), "streak"
    )


def ranking_headlines(
    spark: SparkSession, data_dir: DataDir, *, count: int = 3
) -> DataFrame:
    """Return each ranked company's headlines with the strongest tone in the ranking's direction."""
    corpus = Corpus(spark, data_dir)
    company_key = [*RANKING_KEY, "label"]
    stories = materialize(
        corpus.runs()
        .rankings()
        .assign(corpus.company_hits())
        .groupBy(*company_key, "title")
        .agg(*tone_sums(), F.min("url").alias("url"))
    )
    stats = (
        stories.groupBy(*company_key)
        .agg(*pooled_sums())
        .withColumn("avg_tone", mean_tone())
    )
    headlines = stories.dropna(subset="title").withColumn("title_tone", mean_tone())
    order_by = [tone_sort_key("title_tone"), "title"]
    return (
        top_n_per_group(headlines, company_key, order_by, count, "pick")
        .join(top_companies(stats).select(*company_key, "rank"), company_key)
        .select(
            *RANKING_KEY,
            "rank",
            "pick",
            "label",
            "title",
            "title_tone",
            "n_articles",
            "url",
        )
    )


def ranking_stability(
    spark: SparkSession, data_dir: DataDir, *, draws: int = 1_000, seed: int = 0
) -> DataFrame:
    """Bootstrap each ranking to estimate how often a company stays in it or keeps its rank."""
    corpus = Corpus(spark, data_dir)
    articles = corpus.matcher(corpus.companies).rows_with_hits(corpus.usable_articles)
    labelled = articles.withColumn("labels", F.array_sort(hit_values("label")))
    return bootstrap_rank_probabilities(
        corpus.runs().rankings().assign(labelled), draws, seed
    )
