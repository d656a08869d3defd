"""Linear models that use feature hashing, so model size is independent of vocabulary size."""

from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.functions.literals import single_row
from newstone.session import materialize
from newstone.sources.files import SharedPath

HASH_BUCKETS = 2**18
TOLERANCE = 1e-4
# Spark requires an iteration limit. This one is high enough that only the tolerance ends training.
MAX_ITERATIONS = 2**31 - 1
# Floating-point sums across partitions vary between runs, so round predictions for reproducibility.
PREDICTION_DECIMALS = 6


@dataclass(frozen=True)
class FitConfig:
    """Hyperparameters for training a linear model.

    ``penalty`` is the L2 regularisation strength. ``hash_buckets`` is the number of hashed
    features, ideally several times the number of common tokens. The optimiser stops when the
    relative change in the loss or its gradient is below ``tolerance``.
    """

    penalty: float
    hash_buckets: int = HASH_BUCKETS
    tolerance: float = TOLERANCE


def prefixed_tokens(prefix: str, values: Column) -> Column:
    """Convert an array to ``prefix=value`` tokens, keeping different feature groups distinct."""
    return F.transform(values, lambda value: F.concat_ws("=", F.lit(prefix), value))


def categorical_tokens(**columns: Column) -> Column:
    """Build one ``name=value`` token per scalar column; a null value produces just the name."""
    tokens = [
        F.concat_ws("=", F.lit(name), col.cast("string"))
        for name, col in columns.items()
    ]
    return F.array(*tokens)


def train_classifier(train_df: DataFrame, config: FitConfig) -> PipelineModel:
    """Train a logistic regression that predicts a boolean ``target`` from ``tokens``.

    One blank example per class is added, so that a small or single-class training set still gives
    finite odds, and an empty one predicts a probability of 0.5.
    """
    train_df = _with_blank_examples(train_df, [0.0, 1.0])
    return _train(
        LogisticRegression(regParam=config.penalty / train_df.count()), train_df, config
    )


def train_regressor(train_df: DataFrame, config: FitConfig) -> PipelineModel:
    """Train a ridge regression of ``target`` on ``tokens``; with no examples it predicts 0."""
    train_df = _with_blank_examples(train_df, [-1.0, 1.0])
    n_rows, target_stddev = train_df.agg(F.count("*"), F.stddev_samp("target")).first()
    estimator = LinearRegression(
        regParam=config.penalty * target_stddev / n_rows, solver="l-bfgs"
    )
    return _train(estimator, train_df, config)


def with_probability(model: Model, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` from a trained classifier."""
    probability = F.round(vector_to_array(F.col("probability"))[1], PREDICTION_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias("probability"))


def with_prediction(model: Model, df: DataFrame) -> DataFrame:
    """Add the ``prediction`` from a trained regressor."""
    prediction = F.round("prediction", PREDICTION_DECIMALS)
    return model.transform(df).select(*df.columns, prediction.alias("prediction"))


def save_model(
    spark: SparkSession, model: PipelineModel, folder: str, name: str
) -> None:
    """Save a model under ``name``, overwriting any previous version."""
    model.write().overwrite().save(SharedPath(spark, f"{folder}/models/{name}").claim())


def load_model(folder: str, name: str) -> PipelineModel:
    """Load a saved model for scoring new articles."""
    return PipelineModel.load(f"{folder}/models/{name}")


def _with_blank_examples(train_df: DataFrame, targets: list[float]) -> DataFrame:
    blank_df = single_row(train_df.sparkSession).select(
        F.array(), F.explode(F.lit(targets))
    )
    return materialize(train_df.select("tokens", F.col("target").cast("double"))).union(
        blank_df
    )


def _train(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    config: FitConfig,
) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=config.hash_buckets,
        binary=True,
    )
    estimator.setParams(
        labelCol="target",
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=config.tolerance,
    )
    return PipelineModel([hashing_tf, estimator.fit(hashing_tf.transform(train_df))])
