"""Alternative gauge definitions for sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import pooled_sums, tone_sums, total
from newstone.operators.articles import (
    clamp_tone,
    filter_financial,
    tone_within,
    trim_tone,
)
from newstone.operators.domains import with_country
from newstone.operators.gauge import (
    GAUGE_KEY,
    gauge_aggregates,
    compute_gauge_variants,
    gauges,
)
from newstone.operators.groups import add_empty_groups
from newstone.operators.matching import Matcher
from newstone.operators.ranking import domain_tones
from newstone.operators.runs import in_window
from newstone.session import materialize
from newstone.sources.inputs import DataDir

UNKNOWN_COUNTRY = "unknown"


def capped_tone_gauge(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare a gauge that caps outlier tones with the standard gauge, which drops them."""
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs().gauges()
    hits = Matcher(corpus.keywords).hits(clamp_tone(filter_financial(corpus.articles)))
    variants = {
        "all": F.col("tone"),
        "dropped": F.when(~F.col("capped"), F.col("tone")),
    }
    return compute_gauge_variants(runs.assign(hits), runs.grid(spark), variants).select(
        *GAUGE_KEY,
        F.col("gauge_all").alias("gauge_capped"),
        "gauge_dropped",
        F.col("n_all").alias("n_articles"),
        (F.col("n_all") - F.col("n_dropped")).alias("n_capped"),
    )


def late_arrival_restatement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each published gauge with its value restated to include late-arriving articles.

    ``published`` uses the articles loaded by run time, ``rerun`` uses all articles in the window,
    and ``complete`` also includes articles stored in date partitions that the window does not read.
    """
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs().gauges()
    tone = F.col("tone")
    is_on_time = F.col("loaded_at") <= F.col("as_of")
    variants = {
        "published": F.when(in_window() & is_on_time, tone),
        "rerun": F.when(in_window(), tone),
        "complete": tone,
    }
    hits = runs.assign(corpus.keyword_hits(), misfiled=True)
    return compute_gauge_variants(hits, runs.grid(spark), variants).select(
        *GAUGE_KEY,
        *[f"{metric}_{name}" for metric in ("n", "gauge") for name in variants],
    )


def gauge_parameter_sweep(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    window_hours: Sequence[int] = (6, 24, 72),
    tone_limits: Sequence[int] = (5, 10, 15),
    min_articles: Sequence[int] = (1, 3, 10),
) -> DataFrame:
    """Recompute the gauge history over a grid of three parameters, matching keywords only once.

    Hits are pre-aggregated by the smallest window and tone limit that include them, so only the
    partial sums are replicated to the larger parameter values.
    """
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs().gauges()
    articles = trim_tone(filter_financial(corpus.articles), max(tone_limits))
    hits = runs.assign(Matcher(corpus.keywords).hits(articles), max(window_hours))
    min_window = F.coalesce(
        *[F.when(in_window(hours), hours) for hours in sorted(window_hours)]
    )
    min_limit = F.coalesce(
        *[F.when(tone_within(limit), limit) for limit in sorted(tone_limits)]
    )
    grouped_hits = hits.groupBy(
        *GAUGE_KEY, "label", min_window.alias("shortest"), min_limit.alias("tightest")
    )

    def explode_values(values: Sequence[int]) -> Column:
        return F.explode(F.lit(sorted(set(values))))

    def expand_param_grid(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("window_hours", explode_values(window_hours))
            .withColumn("tone_limit", explode_values(tone_limits))
            .withColumn("min_articles", explode_values(min_articles))
        )

    group_cols = [*GAUGE_KEY, "window_hours", "tone_limit", "min_articles"]
    tones = (
        expand_param_grid(grouped_hits.agg(*tone_sums()))
        .filter(F.col("shortest") <= F.col("window_hours"))
        .filter(F.col("tightest") <= F.col("tone_limit"))
        .groupBy(*group_cols, "label")
        .agg(*pooled_sums())
    )
    run_grid = expand_param_grid(runs.grid(spark))
    return gauges(tones, run_grid, group_cols, F.col("min_articles")).drop(
        "n_keywords_total"
    )


def distinct_story_gauge(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the gauge over deduplicated stories, so that reprints count once.

    Hits are deduplicated by title, falling back to the record id when the title is null.
    """
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs().gauges()
    fallback_id = F.when(F.col("title").isNull(), F.col("gkgrecordid"))
    keyword_stats = (
        runs.assign(corpus.keyword_hits())
        .groupBy(*GAUGE_KEY, "label", "title", fallback_id)
        .agg(F.count("*").alias("n_hits"), F.avg("tone").alias("tone"))
        .groupBy(*GAUGE_KEY, "label")
        .agg(F.sum("n_hits").alias("n_hits"), *tone_sums())
    )
    return (
        add_empty_groups(keyword_stats, runs.grid(spark), GAUGE_KEY)
        .groupBy(*GAUGE_KEY)
        .agg(total("n_hits").alias("n_hits"), *gauge_aggregates())
        .select(
            *GAUGE_KEY,
            "gauge",
            F.col("n_hits").alias("n_articles"),
            F.col("n_articles").alias("n_stories"),
            "n_keywords",
        )
    )


def country_gauge(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the gauge per run and country, mapping domains to countries via the outlet lookup.

    Hits whose domain has no primary country are grouped under ``unknown``.
    """
    corpus = Corpus(spark, data_dir)
    hits = corpus.with_domain(corpus.keyword_hits())
    per_domain = domain_tones(corpus.runs().gauges().assign(hits), ["as_of"])
    enriched = materialize(
        with_country(per_domain, corpus.outlet_lookup).fillna(
            {"countrycode": UNKNOWN_COUNTRY}
        )
    )
    keys = ["as_of", "countrycode"]
    gauge_df = gauges(enriched.groupBy(*keys, "label").agg(*pooled_sums()), by=keys)
    counts = enriched.groupBy(*keys).agg(F.count_distinct("domain").alias("n_domains"))
    return gauge_df.join(counts, keys).select(
        *keys, "gauge", "n_articles", "n_domains", "n_keywords"
    )
