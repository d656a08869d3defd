"""Attribution, lead-lag and uncertainty analyses for the gauge."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.literals import single_row
from newstone.functions.numbers import mean_tone, pooled_sums, varies
from newstone.functions.records import record_hour
from newstone.operators.bootstrap import bootstrap_gauge_intervals
from newstone.operators.gauge import GAUGE_KEY, keyword_tones
from newstone.operators.groups import add_empty_groups
from newstone.operators.matching import Matcher, hit_values
from newstone.operators.runs import add_hours
from newstone.session import materialize
from newstone.settings import DOMESTIC_SCOPE, MIN_KEYWORD_ARTICLES
from newstone.sources.inputs import DataDir

MIN_CORRELATED_HOURS = 3


def outlet_influence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute leave-one-out gauges per outlet to identify influential sources.

    Excluding an outlet only affects the keywords it covered, so its sums are subtracted from those
    keyword totals instead of recomputing the gauge for each outlet.
    """
    corpus = Corpus(spark, data_dir)
    hits = corpus.runs().gauges().assign(corpus.keyword_hits())
    outlet_tones = materialize(keyword_tones(hits, [*GAUGE_KEY, "outlet"]))
    run_window = Window.partitionBy(*GAUGE_KEY)
    keyword_stats = (
        outlet_tones.groupBy(*GAUGE_KEY, "label")
        .agg(*pooled_sums())
        .withColumn(
            "mean", F.when(F.col("n_articles") >= MIN_KEYWORD_ARTICLES, mean_tone())
        )
        .withColumn("sum_of_means", F.sum("mean").over(run_window))
        .withColumn("n_means", F.count("mean").over(run_window))
        .withColumnsRenamed({"n_articles": "n_all", "tone_sum": "sum_all"})
    )
    n_others = F.col("n_all") - F.col("n_articles")
    sum_others = F.col("sum_all") - F.col("tone_sum")
    mean_others = F.when(
        n_others >= MIN_KEYWORD_ARTICLES, F.try_divide(sum_others, n_others)
    )
    n_remaining = F.max("n_means") - F.count("mean") + F.count(mean_others)
    sum_remaining = F.max("sum_of_means") + F.sum(
        F.zeroifnull(mean_others) - F.zeroifnull("mean")
    )
    return (
        outlet_tones.join(keyword_stats, [*GAUGE_KEY, "label"])
        .groupBy(*GAUGE_KEY, "outlet")
        .agg(
            F.sum("n_articles").alias("n_articles"),
            F.try_divide(F.max("sum_of_means"), F.max("n_means")).alias("gauge"),
            F.try_divide(sum_remaining, n_remaining).alias("gauge_without"),
            n_remaining.alias("n_keywords_without"),
        )
    )


def gauge_change_causes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decompose each run-over-run gauge change into per-keyword contributions.

    Each keyword with enough articles contributes its mean tone divided by the number of such
    keywords, so contributions sum to the gauge and deltas sum to its change since the previous run.
    """
    corpus = Corpus(spark, data_dir)
    runs = corpus.runs().gauges()
    scope_window = Window.partitionBy("scope").orderBy("as_of")
    # Each run is the current side of its own comparison (except the first run) and the previous
    # side of the next run's comparison.
    has_previous = F.lag("as_of").over(scope_window).isNotNull()
    compared_at = F.array(
        F.when(has_previous, F.col("as_of")), F.lead("as_of").over(scope_window)
    )
    comparisons = runs.grid(spark).select(*GAUGE_KEY, compared_at.alias("compared_at"))
    contributions = (
        keyword_tones(runs.assign(corpus.keyword_hits()))
        .filter(F.col("n_articles") >= MIN_KEYWORD_ARTICLES)
        .withColumn(
            "share", mean_tone() / F.count("*").over(Window.partitionBy(*GAUGE_KEY))
        )
        .join(comparisons, list(GAUGE_KEY))
        .select(
            "scope", "label", "share", F.posexplode("compared_at").alias("age", "as_of")
        )
        .filter(F.col("as_of").isNotNull())
    )
    current, previous = (
        F.max(F.when(F.col("age") == age, F.col("share"))) for age in (0, 1)
    )
    status = (
        F.when(previous.isNull(), "entered")
        .when(current.isNull(), "left")
        .otherwise("stayed")
    )
    return contributions.groupBy(*GAUGE_KEY, "label").agg(
        status.alias("status"),
        F.zeroifnull(current).alias("contribution"),
        F.zeroifnull(previous).alias("previous_contribution"),
        (F.zeroifnull(current) - F.zeroifnull(previous)).alias("delta"),
    )


def scope_lead_lag(
    spark: SparkSession, data_dir: DataDir, *, max_lag: int = 12
) -> DataFrame:
    """Compute the lagged cross-correlation between domestic and foreign hourly market tone.

    A peak at a positive lag means that domestic media lead. Hours without news are not imputed.
    """
    corpus = Corpus(spark, data_dir)
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag_hours")
    is_domestic = F.col("scope") == DOMESTIC_SCOPE
    tone = F.col("tone")
    foreign_hour = add_hours(
        "record_hour", F.when(is_domestic, F.col("lag_hours")).otherwise(0)
    )
    pairs = (
        Matcher(corpus.keywords)
        .rows_with_hits(corpus.usable_articles)
        .groupBy("scope", record_hour())
        .agg(F.avg(tone).alias("tone"))
        .select("*", lags)
        .groupBy("lag_hours", foreign_hour.alias("hour_abroad"))
        .agg(
            F.max(F.when(is_domestic, tone)).alias("home"),
            F.max(F.when(~is_domestic, tone)).alias("abroad"),
        )
        .dropna()
    )
    is_defined = (
        (F.count("home") >= MIN_CORRELATED_HOURS) & varies("home") & varies("abroad")
    )
    pearson = F.try_divide(
        F.covar_pop("home", "abroad"), F.stddev_pop("home") * F.stddev_pop("abroad")
    )
    all_lags = single_row(spark).select(lags)
    return (
        add_empty_groups(pairs, all_lags, ["lag_hours"])
        .groupBy("lag_hours")
        .agg(
            F.count("home").alias("n_pairs"),
            F.when(is_defined, pearson).alias("correlation"),
        )
    )


def gauge_confidence_interval(
    spark: SparkSession, data_dir: DataDir, *, draws: int = 1_000, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval per gauge to separate real changes from noise."""
    corpus = Corpus(spark, data_dir)
    articles = Matcher(corpus.keywords).rows_with_hits(corpus.usable_articles)
    labelled = articles.withColumn("labels", F.array_sort(hit_values("label")))
    return bootstrap_gauge_intervals(
        corpus.runs().gauges().assign(labelled), draws=draws, seed=seed
    )
