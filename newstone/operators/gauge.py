"""Market sentiment gauge: a mean of per-keyword means, so high-volume keywords do not dominate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.functions.display import band, clip_symmetric, round_for_display
from newstone.functions.numbers import mean_tone, tone_sums, total
from newstone.operators.groups import add_empty_groups
from newstone.settings import (
    DIAL_LIMIT,
    MIN_GAUGE_ARTICLES,
    MIN_KEYWORD_ARTICLES,
    TURKISH_TEMPLATES,
    Settings,
    Wording,
)

GAUGE_KEY = ("as_of", "scope")


def keyword_tones(hits: DataFrame, by: Sequence[str] = GAUGE_KEY) -> DataFrame:
    """Compute ``n_articles`` and ``tone_sum`` per group and keyword label."""
    return hits.groupBy(*by, "label").agg(*tone_sums())


def gauges(
    tones: DataFrame,
    expected_groups: DataFrame | None = None,
    by: Sequence[str] = GAUGE_KEY,
    min_articles: Column | int = MIN_KEYWORD_ARTICLES,
) -> DataFrame:
    """Compute the unrounded gauge and its counts per group from ``keyword_tones`` output.

    Every group in ``expected_groups`` gets a row, with a null gauge and zero counts if it has no hits.
    """
    return (
        add_empty_groups(tones, expected_groups, by)
        .groupBy(*by)
        .agg(*gauge_aggregates(min_articles))
    )


def gauge_aggregates(min_articles: Column | int = MIN_KEYWORD_ARTICLES) -> list[Column]:
    """Return gauge aggregates. Keywords below ``min_articles`` count in the volume, not the mean."""
    has_min_articles = F.col("n_articles") >= min_articles
    return [
        F.avg(F.when(has_min_articles, mean_tone())).alias("gauge"),
        total("n_articles").alias("n_articles"),
        F.count_if(has_min_articles).alias("n_keywords"),
        F.count("label").alias("n_keywords_total"),
    ]


def compute_gauge_variants(
    hits: DataFrame,
    expected_groups: DataFrame,
    variant_tones: Mapping[str, Column],
    min_articles: int = MIN_KEYWORD_ARTICLES,
) -> DataFrame:
    """Compute ``gauge_<name>`` and ``n_<name>`` for each variant in a single pass.

    ``variant_tones`` maps each variant to its tone expression, which is null for excluded hits.
    """
    keyword_aggs, run_aggs = [], []
    for name, tone in variant_tones.items():
        count_col, mean_col = f"n_{name}", f"gauge_{name}"
        keyword_aggs += [F.count(tone).alias(count_col), F.avg(tone).alias(mean_col)]
        eligible_mean = F.when(F.col(count_col) >= min_articles, F.col(mean_col))
        run_aggs += [
            total(count_col).alias(count_col),
            F.avg(eligible_mean).alias(mean_col),
        ]
    stats = hits.groupBy(*GAUGE_KEY, "label").agg(*keyword_aggs)
    return (
        add_empty_groups(stats, expected_groups, GAUGE_KEY)
        .groupBy(*GAUGE_KEY)
        .agg(*run_aggs)
    )


def with_display_columns(
    gauge_rows: DataFrame,
    min_volume: int = MIN_GAUGE_ARTICLES,
    wording: Wording = TURKISH_TEMPLATES,
) -> DataFrame:
    """Round each gauge, then add its ``band``, its ``dial`` value and a ``low_volume`` flag."""
    return gauge_rows.withColumn("gauge", round_for_display("gauge")).withColumns(
        {
            "band": band(F.col("gauge"), wording),
            "dial": clip_symmetric(F.col("gauge"), DIAL_LIMIT),
            "low_volume": F.col("n_articles") < min_volume,
        }
    )


def build_published_gauges(
    tones: DataFrame, expected_groups: DataFrame, settings: Settings
) -> DataFrame:
    """Build display-ready gauges for the runs in ``expected_groups`` using the given settings."""
    raw_gauges = gauges(
        tones, expected_groups, min_articles=settings.min_keyword_articles
    )
    return with_display_columns(
        raw_gauges, settings.min_gauge_articles, settings.wording
    )
