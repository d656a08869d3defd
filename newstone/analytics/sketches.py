"""Approximate aggregations using mergeable sketches whose size does not grow with the input."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.records import record_day
from newstone.functions.text import list_names
from newstone.operators.articles import filter_financial, filter_by_scope, tone_within
from newstone.session import materialize, resolve_output_folder
from newstone.sources.inputs import DataDir
from newstone.sources.tables import WriteDistribution, TableSpec

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# The count error of a frequent-items sketch tracking m items is at most this factor * total / m.
FREQUENT_ITEMS_ERROR = 3.5
TRACKED_NAMES = 100_000
# The largest frequent-items sketch that Spark supports.
MAX_TRACKED_NAMES = 1_000_000

REACH_SUMMARIES = TableSpec(
    "reach_summaries",
    "label string, record_day date, n_articles bigint, domains binary, urls binary",
    partition_by=("record_day",),
    layout=WriteDistribution.ONE_FILE_EACH,
)


def approx_company_reach(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    span_days: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each company's distinct domain and URL counts over a rolling window.

    HyperLogLog sketches are stored per company and day, and windows are computed from those alone.
    """
    corpus = Corpus(spark, data_dir)
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), REGISTER_BITS
        ).alias(f"{name}s")
        for name in ("domain", "url")
    ]
    summary_table = REACH_SUMMARIES.at(spark, resolve_output_folder(spark, output_dir))
    summary_table.replace(
        corpus.with_domain(corpus.company_hits())
        .groupBy("label", record_day())
        .agg(F.count("*").alias("n_articles"), *sketches)
    )
    reach = rolling_reach(summary_table.read(), span_days)
    return reach.filter(corpus.days.holds(F.col("record_day")))


def rolling_reach(summaries: DataFrame, span_days: int) -> DataFrame:
    """Merge stored daily sketches over a window of ``span_days`` ending on each ``record_day``."""
    window_ends = F.sequence("record_day", F.date_add("record_day", span_days - 1))
    windowed_summaries = summaries.withColumn("record_day", F.explode(window_ends))
    return windowed_summaries.groupBy("label", "record_day").agg(
        F.sum("n_articles").alias("n_articles"),
        F.hll_sketch_estimate(F.hll_union_agg("domains")).alias("approx_domains"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("approx_urls"),
    )


def approx_tone_quantiles(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate daily tone percentiles of financial news, to evaluate the tone limit and bands."""
    articles = filter_financial(
        filter_by_scope(Corpus(spark, data_dir).articles)
    ).dropna(subset="tone")
    values = F.percentile_approx(
        "tone", [percent / 100 for percent in percents], RANK_ACCURACY
    )
    daily_stats = articles.groupBy("partition_date", "scope").agg(
        F.lit(list(percents)).alias("pct"),
        values.alias("tone_value"),
        F.count("*").alias("n_rows"),
        F.count_if(~tone_within()).alias("n_extreme"),
    )
    percentiles = F.inline(F.arrays_zip("pct", "tone_value"))
    return daily_stats.select(
        "partition_date", "scope", percentiles, "n_rows", "n_extreme"
    )


def approx_frequent_names(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    min_share: float = 0.01,
    max_error: float = 0.0025,
    tracked: int = TRACKED_NAMES,
) -> DataFrame:
    """Find the names that occur in at least ``min_share`` of a scope's financial articles.

    The count error is at most ``max_error`` of the articles, so names just below the threshold may
    be included. The long tail is never shuffled: each task sends one sketch of ``tracked`` names.
    If articles have too many names for that size to meet the error bound, the pass is retried with
    a larger sketch. Raises ``ValueError`` if the required size exceeds ``MAX_TRACKED_NAMES``.
    """
    articles = filter_financial(filter_by_scope(Corpus(spark, data_dir).articles))
    names = articles.select("scope", F.posexplode_outer(list_names("allnames")))
    scope_stats = materialize(
        names.groupBy("scope").agg(
            F.call_function(
                "approx_top_k", "col", F.lit(tracked), F.lit(tracked)
            ).alias("top"),
            F.count_if(F.zeroifnull("pos") == 0).alias("n_scope"),
            F.count("col").alias("n_names"),
        )
    )
    (names_per_article,) = scope_stats.agg(
        F.max(F.col("n_names") / F.col("n_scope"))
    ).first()
    # Double the size required by the error bound to leave a margin on both sides of the threshold.
    required_size = math.ceil(
        2 * FREQUENT_ITEMS_ERROR * (names_per_article or 0) / max_error
    )
    if required_size > MAX_TRACKED_NAMES:
        raise ValueError(
            f"An error of {max_error} needs a sketch of {required_size} names; allow more"
        )
    if required_size > tracked:
        return approx_frequent_names(
            spark,
            data_dir,
            min_share=min_share,
            max_error=max_error,
            tracked=required_size,
        )
    return (
        scope_stats.select("scope", F.inline("top"), "n_scope")
        .toDF("scope", "name", "approx_rows", "n_scope")
        .dropna()
        .filter(F.col("approx_rows") >= (min_share - max_error) * F.col("n_scope"))
    )
