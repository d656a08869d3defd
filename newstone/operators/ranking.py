"""Company rankings. Once hits are aggregated, a run has at most one row per dictionary label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newstone.functions.numbers import mean_tone, pooled_sums, tone_sums, total
from newstone.operators.groups import add_empty_groups
from newstone.settings import (
    MAX_DOMAIN_SHARE,
    MIN_COMPANY_ARTICLES,
    MIN_RANKED_COMPANIES,
    POSITIVE,
    RANKING_LENGTH,
    Settings,
)

RANKING_KEY = ("as_of", "scope", "direction")


def company_tones(
    hits: DataFrame, by: Sequence[Column | str] = RANKING_KEY
) -> DataFrame:
    """Compute ``n_articles`` and ``avg_tone`` per group and company label."""
    return hits.groupBy(*by, "label").agg(
        F.count("*").alias("n_articles"), F.avg("tone").alias("avg_tone")
    )


def domain_tones(
    hits: DataFrame, by: Sequence[Column | str] = RANKING_KEY
) -> DataFrame:
    """Compute ``n_articles`` and ``tone_sum`` per group, label and domain.

    Distinct domains are counted from these rows, which avoids collecting them into a set.
    """
    return hits.groupBy(*by, "label", "domain").agg(*tone_sums())


def company_stats(
    domain_stats: DataFrame, by: Sequence[str] = RANKING_KEY, *extra_aggs: Column
) -> DataFrame:
    """Roll up ``domain_tones`` to article count, average tone and domain count per group and label.

    ``top_domain`` is the lexicographic maximum, not the most frequent domain; it identifies the
    source of a ``single_source`` company. ``extra_aggs`` are additional aggregates over the
    per-domain rows.
    """
    return (
        domain_stats.groupBy(*by, "label")
        .agg(
            *pooled_sums(),
            F.max("domain").alias("top_domain"),
            F.count("domain").alias("n_domains"),
            *extra_aggs,
        )
        .withColumns(
            {"tone_sum": mean_tone(), "single_source": F.col("n_domains") == 1}
        )
        .withColumnRenamed("tone_sum", "avg_tone")
    )


def source_shares(
    domain_stats: DataFrame, by: Sequence[str], max_share: float = MAX_DOMAIN_SHARE
) -> DataFrame:
    """Return ``company_stats`` with the most frequent domain and its share of the articles.

    ``concentrated`` is true when that share exceeds ``max_share``.
    """
    n_hits = F.when(F.col("domain").isNotNull(), F.col("n_articles"))
    main_domain = F.min_by(
        "domain", F.when(n_hits.isNotNull(), F.struct(-n_hits, "domain"))
    )
    stats = company_stats(
        domain_stats, by, main_domain.alias("main_domain"), F.max(n_hits).alias("most")
    )
    share = F.coalesce("most", F.lit(0)) / F.col("n_articles")
    return stats.withColumns(
        {"main_share": share, "concentrated": share > max_share}
    ).drop("most")


def has_min_articles(min_articles: int = MIN_COMPANY_ARTICLES) -> Column:
    """Return whether a company has enough hits to be ranked."""
    return F.col("n_articles") >= min_articles


def matches_direction() -> Column:
    """Return whether a company's unrounded tone matches the run's direction; zero is positive."""
    return (F.col("avg_tone") >= 0) == (F.col("direction") == POSITIVE)


def tone_sort_key(tone_col: str) -> Column:
    """Return an ascending sort key: highest tone first in positive runs, lowest in negative."""
    return F.when(F.col("direction") == POSITIVE, -F.col(tone_col)).otherwise(
        F.col(tone_col)
    )


def rank_companies(
    stats: DataFrame,
    min_articles: int = MIN_COMPANY_ARTICLES,
    by: Sequence[str] = RANKING_KEY,
) -> DataFrame:
    """Rank the qualified companies matching each run's direction by tone, then by label."""
    window = Window.partitionBy(*by).orderBy(tone_sort_key("avg_tone"), "label")
    candidates = stats.filter(has_min_articles(min_articles) & matches_direction())
    return candidates.withColumn("rank", F.row_number().over(window))


def top_companies(
    stats: DataFrame,
    limit: int = RANKING_LENGTH,
    min_articles: int = MIN_COMPANY_ARTICLES,
    min_companies: int = MIN_RANKED_COMPANIES,
    by: Sequence[str] = RANKING_KEY,
) -> DataFrame:
    """Return each run's top companies, dropping runs with fewer than ``min_companies`` ranked."""
    n_ranked = F.count("*").over(Window.partitionBy(*by))
    return (
        rank_companies(stats, min_articles, by)
        .withColumn("n_ranked", n_ranked)
        .filter((F.col("rank") <= limit) & (F.col("n_ranked") >= min_companies))
        .drop("n_ranked")
    )


def rankings(
    stats: DataFrame,
    scheduled_runs: DataFrame | None = None,
    limit: int = RANKING_LENGTH,
    min_articles: int = MIN_COMPANY_ARTICLES,
    min_companies: int = MIN_RANKED_COMPANIES,
) -> DataFrame:
    """Build one ranking row per run for publishing, including ``scheduled_runs`` with no hits.

    ``total_articles`` counts the hits of ``all_companies``. ``total_companies_qualified`` counts
    the qualified companies matching the run's direction, and ``top_n`` lists the highest ranked.
    A run with fewer than ``min_companies`` of them is ``skipped``, with a ``reason`` and an empty
    ``top_n``.
    """
    company = F.struct(*[name for name in stats.columns if name not in RANKING_KEY])
    sort_struct = F.struct(tone_sort_key("avg_tone"), "label", company.alias("company"))
    is_ranked = has_min_articles(min_articles) & matches_direction()

    def collect_sorted(condition: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(condition, sort_struct)))["company"]

    n_qualified = F.count_if(has_min_articles(min_articles))
    n_ranked = F.count_if(is_ranked)
    reason = F.when(
        n_qualified < min_companies,
        F.format_string("Only %s companies qualified", n_qualified),
    ).when(
        n_ranked < min_companies,
        F.format_string("Only %s companies with %s tone", n_ranked, "direction"),
    )
    return (
        add_empty_groups(stats, scheduled_runs, RANKING_KEY)
        .groupBy(*RANKING_KEY)
        .agg(
            total("n_articles").alias("total_articles"),
            n_ranked.alias("total_companies_qualified"),
            reason.isNotNull().alias("skipped"),
            reason.alias("reason"),
            F.slice(
                collect_sorted(is_ranked),
                1,
                F.when(reason.isNull(), limit).otherwise(0),
            ).alias("top_n"),
            collect_sorted(F.col("label").isNotNull()).alias("all_companies"),
        )
    )


def build_published_rankings(
    stats: DataFrame, scheduled_runs: DataFrame | None, settings: Settings
) -> DataFrame:
    """Build ``rankings`` using the ranking length and thresholds from ``settings``."""
    thresholds = settings.min_company_articles, settings.min_ranked_companies
    return rankings(stats, scheduled_runs, settings.ranking_length, *thresholds)


def explode_rankings(run_rankings: DataFrame) -> DataFrame:
    """Explode ``rankings`` to one row per rank. Skipped runs get one rank 0 row with the reason."""
    exploded = run_rankings.select(*RANKING_KEY, "reason", F.posexplode_outer("top_n"))
    rank = F.coalesce(F.col("pos") + 1, F.lit(0))
    return exploded.select(*RANKING_KEY, rank.alias("rank"), "col.*", "reason")
