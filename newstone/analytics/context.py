"""Impact and accuracy of the context rule that disambiguates company names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.patterns import java_regex
from newstone.operators.dictionaries import market_context_pattern
from newstone.operators.groups import (
    prefilter_by_keys,
    sample_per_group,
    add_empty_groups,
)
from newstone.operators.matching import Matcher, hit_values
from newstone.operators.reviews import MENTION_KEY, get_majority_verdicts
from newstone.session import materialize
from newstone.sources.inputs import DataDir


def context_filter_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each ambiguous name's mentions by context rule outcome and compare their mean tones.

    A mention is confirmed by market terms, confirmed by its ticker alone, or rejected. A name that
    contains its own ticker is always confirmed, which shows up as a large ``n_ticker_only``.
    """
    corpus = Corpus(spark, data_dir)
    market_regex = java_regex(market_context_pattern(corpus.table("context_terms")))
    matcher = Matcher(corpus.ambiguous_companies.withColumn("wording", market_regex))
    is_confirmed = F.col("confirmed")
    tone = F.col("tone")
    is_market_match = is_confirmed & F.regexp_like("search_text", "wording")
    mentions = matcher.mentions(corpus.usable_articles).select(
        "ticker", tone, is_confirmed, is_market_match.alias("by_wording")
    )
    return (
        add_empty_groups(mentions, corpus.ambiguous_companies, ["ticker"])
        .groupBy("ticker")
        .agg(
            F.count(is_confirmed).alias("n_named"),
            F.count_if("by_wording").alias("n_market"),
            (F.count_if(is_confirmed) - F.count_if("by_wording")).alias(
                "n_ticker_only"
            ),
            F.count_if(~is_confirmed).alias("n_rejected"),
            F.avg(F.when(is_confirmed, tone)).alias("kept_tone"),
            F.avg(F.when(~is_confirmed, tone)).alias("rejected_tone"),
        )
    )


def context_rule_accuracy(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Evaluate the name and context rule against analyst verdicts for each company.

    Reviewed records are deduplicated by record id, and no article filters are applied.
    """
    corpus = Corpus(spark, data_dir)
    verdicts = materialize(
        get_majority_verdicts(corpus.table("mention_reviews")).join(
            corpus.table("entities"), "ticker", "semi"
        )
    )
    record_hits = (
        Matcher(corpus.companies)
        .annotate(prefilter_by_keys(corpus.articles, verdicts, "gkgrecordid"))
        .select("gkgrecordid", F.explode_outer(hit_values("ticker")).alias("hit"))
        .groupBy("gkgrecordid")
        .agg(F.collect_set("hit").alias("hits"))
    )
    predicted = F.array_contains("hits", F.col("ticker"))
    actual = F.col("verdict")
    true_pos = F.count_if(predicted & actual)
    return (
        verdicts.join(record_hits, "gkgrecordid")
        .groupBy("ticker")
        .agg(
            true_pos.alias("true_pos"),
            F.count_if(predicted & ~actual).alias("false_pos"),
            F.count_if(~predicted & actual).alias("false_neg"),
            F.count_if(~predicted & ~actual).alias("true_neg"),
            F.try_divide(true_pos, F.count_if(predicted)).alias("rule_precision"),
            F.try_divide(true_pos, F.count_if(actual)).alias("rule_recall"),
        )
    )


def review_sample(
    spark: SparkSession, data_dir: DataDir, *, count: int = 20, seed: int = 0
) -> DataFrame:
    """Sample unreviewed mentions of ambiguous names, stratified by ticker and rule outcome.

    Records are deduplicated first, so each is equally likely to be sampled within its stratum.
    """
    corpus = Corpus(spark, data_dir)
    group_cols = ["ticker", "stratum"]
    candidates = materialize(
        Matcher(corpus.ambiguous_companies)
        .mentions(corpus.usable_articles)
        .groupBy(*MENTION_KEY)
        .agg(
            F.when(F.bool_or("confirmed"), "confirmed")
            .otherwise("rejected")
            .alias("stratum")
        )
        .join(
            corpus.table("mention_reviews").select(*MENTION_KEY).distinct(),
            MENTION_KEY,
            "anti",
        )
    )
    stratum_sizes = candidates.groupBy(*group_cols).agg(
        F.count("*").alias("n_candidates")
    )
    sample = sample_per_group(candidates, group_cols, count, seed).join(
        stratum_sizes, group_cols
    )
    return sample.select(*group_cols, "pick", "gkgrecordid", "n_candidates")
