"""Models that impute missing fields for articles that would otherwise be filtered out."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.display import clip_symmetric
from newstone.functions.text import list_names, lowered, distinct_words
from newstone.models import linear
from newstone.operators.articles import tone_within
from newstone.session import resolve_output_folder
from newstone.settings import DEFAULT_TRAINING_END, TONE_LIMIT
from newstone.sources.inputs import DataDir

RELEVANCE_MODEL = "financial_relevance"
TONE_MODEL = "missing_tone"


def financial_relevance_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    training_end: datetime = DEFAULT_TRAINING_END,
    penalty: float = 5,
    hash_buckets: int = linear.HASH_BUCKETS,
    tolerance: float = linear.TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a financial relevance classifier for articles that lack themes.

    Features are title words, entity names and outlet. Training uses articles with themes from
    before ``training_end``, labelled by the theme filter. Returns every article from
    ``training_end`` onwards with its predicted probability and the filter's label, if any.
    """
    has_themes = F.size(list_names("v2themes")) > 0
    articles = Corpus(spark, data_dir).articles.withColumn(
        "financial", F.when(has_themes, F.col("financial"))
    )
    in_training_period = F.col("record_time") < training_end
    train_df = articles.filter(in_training_period & has_themes).select(
        _text_tokens().alias("tokens"), F.col("financial").alias("target")
    )
    model = linear.train_classifier(
        train_df, linear.FitConfig(penalty, hash_buckets, tolerance)
    )
    linear.save_model(
        spark, model, resolve_output_folder(spark, output_dir), RELEVANCE_MODEL
    )
    scored = score_relevance(model, articles.filter(~in_training_period))
    return scored.select("gkgrecordid", "financial", "probability")


def score_relevance(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """Add the ``probability`` that each normalised article is financial, without using themes."""
    tokenised = articles.withColumn("tokens", _text_tokens())
    return linear.with_probability(model, tokenised).drop("tokens")


def missing_tone_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    penalty: float = 20,
    hash_buckets: int = linear.HASH_BUCKETS,
    tolerance: float = linear.TOLERANCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute missing tone from each article's words, themes, outlet and day, and save the model.

    Records whose id ends in 0 are held out of training and also returned, with their actual tone,
    so that prediction error can be measured.
    """
    articles = Corpus(spark, data_dir).articles.dropna(subset="record_time")
    is_held_out = F.col("gkgrecordid").endswith("0")
    train_df = articles.filter(tone_within() & ~is_held_out).select(
        _tone_tokens().alias("tokens"), F.col("tone").alias("target")
    )
    model = linear.train_regressor(
        train_df, linear.FitConfig(penalty, hash_buckets, tolerance)
    )
    linear.save_model(
        spark, model, resolve_output_folder(spark, output_dir), TONE_MODEL
    )
    inference_df = articles.filter(
        F.col("tone").isNull() | (tone_within() & is_held_out)
    )
    return predict_tone(model, inference_df).select(
        "gkgrecordid", "tone", "predicted_tone"
    )


def predict_tone(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """Add ``predicted_tone``, clipped to the tone limit, to normalised articles.

    Existing tone scores are not used as features.
    """
    scored = linear.with_prediction(
        model, articles.withColumn("tokens", _tone_tokens())
    )
    return scored.select(
        *articles.columns,
        clip_symmetric(F.col("prediction"), TONE_LIMIT).alias("predicted_tone"),
    )


def _entity_names() -> Column:
    return list_names(
        lowered(F.concat_ws(";", "v2persons", "v2organizations", "allnames"))
    )


def _text_tokens() -> Column:
    return F.concat(
        linear.prefixed_tokens("word", distinct_words("title")),
        linear.prefixed_tokens("name", _entity_names()),
        linear.categorical_tokens(outlet=F.col("outlet")),
    )


def _tone_tokens() -> Column:
    day = F.to_date("record_time")
    return F.concat(
        _text_tokens(),
        linear.prefixed_tokens("theme", list_names("v2themes")),
        linear.categorical_tokens(
            day=day, scope=F.col("scope"), scope_day=F.concat_ws(" ", "scope", day)
        ),
    )
