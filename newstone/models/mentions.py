"""Disambiguate company mentions with a classifier trained on analysts' verdicts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.text import list_names, lowered, distinct_words
from newstone.models import linear
from newstone.operators.matching import Matcher
from newstone.operators.reviews import MENTION_KEY, get_majority_verdicts
from newstone.session import materialize, resolve_output_folder
from newstone.settings import DEFAULT_TRAINING_END
from newstone.sources.inputs import DataDir
from newstone.sources.tables import WriteDistribution, TableSpec

log = logging.getLogger(__name__)

MENTION_MODEL = "mention_disambiguation"
MENTION_QUALITY = TableSpec(
    "mention_quality",
    "method string, n_cases bigint, auc double, precision double, recall double",
    file_format="json",
    layout=WriteDistribution.AS_IS,
)


def mention_disambiguation_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    training_end: datetime = DEFAULT_TRAINING_END,
    penalty: float = 5,
    hash_buckets: int = linear.HASH_BUCKETS,
    tolerance: float = linear.TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each ambiguous mention refers to the company.

    Trains on reviewed mentions before ``training_end`` and scores all mentions from then on. Saves
    the model and a metrics table that compares it with the context rule on the held-out verdicts.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    mentions = materialize(
        build_mention_features(corpus.articles, corpus.ambiguous_companies).join(
            get_majority_verdicts(corpus.table("mention_reviews")), MENTION_KEY, "left"
        )
    )
    in_training_period = F.col("record_time") < training_end
    train_df = (
        mentions.filter(in_training_period)
        .select("tokens", F.col("verdict").alias("target"))
        .dropna()
    )
    model = linear.train_classifier(
        train_df, linear.FitConfig(penalty, hash_buckets, tolerance)
    )
    linear.save_model(spark, model, folder, MENTION_MODEL)

    scored = linear.with_probability(model, mentions.filter(~in_training_period))
    metrics_table = MENTION_QUALITY.at(spark, folder)
    metrics_table.replace(evaluate_held_out(scored))
    log.info(
        "The quality of the model and of the context rule is in %s", metrics_table.path
    )
    return scored.select(*MENTION_KEY, "confirmed", "verdict", "probability")


def build_mention_features(
    articles: DataFrame, ambiguous_companies: DataFrame
) -> DataFrame:
    """Return one row of feature ``tokens`` per timestamped record and ambiguous name it mentions.

    Repeated deliveries of a record are deduplicated, preferring a confirmed one.
    """
    themes = list_names(lowered("v2themes"))
    theme_prefixes = F.transform(themes, lambda theme: F.substring_index(theme, "_", 1))
    tokens = F.concat(
        linear.categorical_tokens(
            ticker=F.col("ticker"),
            confirmed=F.col("confirmed"),
            financial=F.col("financial"),
            scope=F.col("scope"),
        ),
        linear.prefixed_tokens("theme", themes),
        linear.prefixed_tokens("family", theme_prefixes),
        linear.prefixed_tokens("word", distinct_words("title")),
    )
    return (
        Matcher(ambiguous_companies)
        .mentions(articles.dropna(subset="record_time"))
        .groupBy(*MENTION_KEY, "record_time")
        .agg(F.max(F.struct("confirmed", tokens.alias("tokens"))).alias("delivery"))
        .select(*MENTION_KEY, "record_time", "delivery.*")
    )


def evaluate_held_out(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, precision and recall for the model and the context rule.

    Mentions are grouped by score rounded to four decimals to limit the number of ROC curve points.
    """
    scores = scored.dropna(subset="verdict").select(
        "verdict",
        F.round("probability", 4).alias("model"),
        F.col("confirmed").cast("double").alias("context_rule"),
    )
    n_true = F.col("n_true")
    n_false = F.col("n_false")
    predicted_positive = F.col("score") >= 0.5
    negatives_below = (
        F.sum(n_false).over(Window.partitionBy("method").orderBy("score")) - n_false / 2
    )
    true_positives = F.sum(F.when(predicted_positive, n_true).otherwise(0))
    return (
        scores.unpivot("verdict", None, "method", "score")
        .groupBy("method", "score")
        .agg(
            F.count_if("verdict").alias("n_true"),
            F.count_if(~F.col("verdict")).alias("n_false"),
        )
        .withColumn("beaten", negatives_below)
        .groupBy("method")
        .agg(
            F.sum(n_true + n_false).alias("n_cases"),
            F.try_divide(
                F.sum(n_true * F.col("beaten")),
                F.sum(n_true).cast("double") * F.sum(n_false),
            ).alias("auc"),
            F.try_divide(
                true_positives, F.sum(F.when(predicted_positive, n_true + n_false))
            ).alias("precision"),
            F.try_divide(true_positives, F.sum(n_true)).alias("recall"),
        )
    )
