"""Identify domestic outlets that publish under a foreign domain."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import total
from newstone.models.linear import TOLERANCE, MAX_ITERATIONS, with_probability
from newstone.operators.domains import with_country
from newstone.session import run_concurrently, materialize
from newstone.settings import DOMESTIC_COUNTRY
from newstone.sources.inputs import DataDir

# Turkish letters that are not in the English alphabet.
DOMESTIC_LETTERS_PATTERN = "[çğıöşüÇĞİÖŞÜ]"


def domestic_outlet_model(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    min_rows: int = 3,
    n_folds: int = 3,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Estimate the probability that each domain without the domestic suffix is domestic.

    A domain's features are the fraction of its articles that were translated, and the fractions of
    words with Turkish letters in its titles, person names and organisation names. Predictions are
    out-of-fold: domains are hashed into folds and scored by a model trained on the other folds, so
    a domain's own lookup entry never leaks into its score.
    """
    corpus = Corpus(spark, data_dir)
    signals = [
        F.col("gkgrecordid").contains("-T").cast("double"),
        *[
            _domestic_word_share(field)
            for field in ("title", "v2persons", "v2organizations")
        ],
    ]
    # Additive smoothing keeps the features of small domains away from 0 and 1.
    smoothed_means = F.array(
        *[(total(col) + 0.5) / (F.count(col) + 1) for col in signals]
    )
    profiles = (
        corpus.with_domain(corpus.articles)
        .groupBy("domain")
        .agg(F.count("*").alias("n_rows"), smoothed_means.alias("traits"))
        .filter(F.col("n_rows") >= min_rows)
        .filter(~F.col("domain").endswith(corpus.settings.home_suffix))
    )
    domains = materialize(
        with_country(profiles, corpus.outlet_lookup).withColumns(
            {
                "is_domestic": F.col("countrycode") == DOMESTIC_COUNTRY,
                "fold": F.pmod(F.xxhash64("domain"), n_folds),
            }
        )
    )
    # One neutral example per class gives a probability of 0.5 if the other folds have no labels.
    neutral = spark.range(2, numPartitions=1).select(
        F.lit([0.5] * len(signals)), F.col("id") == 1
    )

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        features = array_to_vector(F.col("traits")).alias("features")
        labelled = (
            domains.filter(~in_fold)
            .select("traits", "is_domestic")
            .dropna()
            .union(neutral)
        )
        train_df = labelled.select(
            features, F.col("is_domestic").cast("double").alias("label")
        )
        estimator = LogisticRegression(
            regParam=0.01, maxIter=MAX_ITERATIONS, tol=tolerance
        )
        return with_probability(
            estimator.fit(train_df), domains.filter(in_fold).select("*", features)
        )

    scored = run_concurrently(
        spark, *[partial(score_fold, fold) for fold in range(n_folds)]
    )
    return reduce(DataFrame.union, scored).select(
        "domain", "n_rows", "is_domestic", "probability"
    )


def _domestic_word_share(field: str) -> Column:
    n_domestic_words = F.regexp_count(
        field, F.lit(rf"{DOMESTIC_LETTERS_PATTERN}\p{{L}}*")
    )
    return F.try_divide(n_domestic_words, F.regexp_count(field, F.lit(r"\p{L}+")))
