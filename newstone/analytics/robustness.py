"""Sensitivity of published results to late-arriving data, duplicates and small samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone, pooled_sums, tone_sums
from newstone.functions.text import null_if_empty
from newstone.operators.gauge import compute_gauge_variants
from newstone.operators.ranking import (
    RANKING_KEY,
    tone_sort_key,
    has_min_articles,
    top_companies,
)
from newstone.session import materialize
from newstone.sources.inputs import DataDir


def arrival_delay_profile(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    wait_minutes: Sequence[int] = (0, 15, 30, 60, 180, 1_440),
) -> DataFrame:
    """Measure gauge completeness and error by publication delay, to help choose how long to wait.

    For each scope and wait time, returns the share of the runs' hits that had arrived by then, and
    the mean and maximum absolute error of the gauges against their final values.
    """
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs().gauges()
    delay = F.unix_micros("loaded_at") - F.unix_micros("as_of")
    tones = {
        str(wait): F.when(delay <= wait * 60_000_000, F.col("tone"))
        for wait in wait_minutes
    }
    gauges = compute_gauge_variants(
        runs.assign(corpus.keyword_hits()),
        runs.grid(spark),
        tones | {"final": F.col("tone")},
    )

    def build_wait_metrics(wait: str) -> Column:
        return F.struct(
            F.lit(int(wait)).alias("wait_minutes"),
            F.col(f"n_{wait}").alias("n_arrived"),
            F.abs(F.col(f"gauge_{wait}") - F.col("gauge_final")).alias("error"),
        )

    return (
        gauges.select(
            "scope", "n_final", F.inline(F.array(*map(build_wait_metrics, tones)))
        )
        .groupBy("scope", "wait_minutes")
        .agg(
            F.try_divide(F.sum("n_arrived"), F.sum("n_final")).alias("arrived_share"),
            F.avg("error").alias("mean_error"),
            F.max("error").alias("max_error"),
        )
    )


def redelivery_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each ranking with a version deduplicated by page.

    A page is identified by its URL, falling back to the record ID. Returns the companies in either
    ranking, so a null ``page_rank`` marks a company that is ranked only because of duplicates.
    """
    corpus = Corpus(spark, data_dir)
    company_key = [*RANKING_KEY, "label"]
    stats = materialize(
        corpus.runs()
        .rankings()
        .assign(corpus.company_hits())
        .groupBy(*company_key, F.coalesce(null_if_empty(F.col("url")), "gkgrecordid"))
        .agg(*tone_sums())
        .groupBy(*company_key)
        .agg(
            F.count("*").alias("n_pages"),
            F.avg(mean_tone()).alias("page_tone"),
            *pooled_sums(),
        )
        .withColumn("avg_tone", mean_tone())
    )
    # Round the mean of means so that floating-point noise between runs does not break ties.
    page_stats = stats.withColumns(
        {"n_articles": F.col("n_pages"), "avg_tone": F.round("page_tone", 9)}
    )
    ranks = (
        top_companies(stats)
        .select(*company_key, "rank")
        .join(
            top_companies(page_stats).select(
                *company_key, F.col("rank").alias("page_rank")
            ),
            company_key,
            "full",
        )
    )
    return ranks.join(stats, company_key).select(
        *company_key,
        "rank",
        "page_rank",
        "n_articles",
        "n_pages",
        "avg_tone",
        "page_tone",
    )


def ranking_support(
    spark: SparkSession, data_dir: DataDir, *, prior_hits: int = 5
) -> DataFrame:
    """Re-rank each ranked company by a Bayesian average that discounts small samples.

    Small samples are far more likely to produce extreme means. ``steady_tone`` adds
    ``prior_hits`` pseudo-observations at the run's mean tone to every company, and ``steady_rank``
    is its rank by that smoothed tone among all eligible companies.
    """
    corpus = Corpus(spark, data_dir)
    run_window = Window.partitionBy(*RANKING_KEY)
    run_mean = F.sum("tone_sum").over(run_window) / F.sum("n_articles").over(run_window)
    smoothed_tone = (F.col("tone_sum") + prior_hits * run_mean) / (
        F.col("n_articles") + prior_hits
    )
    rank_window = run_window.orderBy(tone_sort_key("steady_tone"), "label")
    stats = (
        corpus.runs()
        .rankings()
        .assign(corpus.company_hits())
        .groupBy(*RANKING_KEY, "label")
        .agg(*tone_sums())
        .withColumns({"avg_tone": mean_tone(), "steady_tone": smoothed_tone})
        .filter(has_min_articles())
        .withColumn("steady_rank", F.row_number().over(rank_window))
    )
    return top_companies(stats).select(
        *RANKING_KEY,
        "rank",
        "label",
        "n_articles",
        "avg_tone",
        "steady_tone",
        "steady_rank",
    )
