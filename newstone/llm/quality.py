"""Document quality classifier trained by positive-unlabelled (PU) learning.

The corpus is modelled as a mixture of positive (high-quality) documents, which resemble the trusted
ones, and negative ones. The negative risk is then the loss on the corpus minus the positives'
contribution, and training minimises it while clamping it at zero (Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator", 2017). The positive fraction, or class prior, is
estimated first (Garg et al., "Mixture proportion estimation and PU learning", 2021).

The risk is convex for a logistic model, so Newton's method converges in a few iterations. Each is
one pass over all stored feature vectors, with no sampling, and tasks emit only partial sums.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import inf, log, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.llm.arrays import binary_column, flat_bytes, sigmoid, softplus
from newstone.llm.documents import text_or_empty
from newstone.llm.text_profiles import N_FEATURES, extract_features
from newstone.llm.workspace import Workspace, configure_session
from newstone.operators.groups import HotKeys

THRESHOLD = 0.5
# One weight per feature, plus the bias.
N_WEIGHTS = N_FEATURES + 1

# Placeholder prior for the ranking models used to estimate the true class prior.
_RANKING_PRIOR = 0.5
_SCORE_BINS = 256
_BIAS_PENALTY_SHARE = 0.01
_BISECTIONS = 16


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for class prior estimation, regularisation and convergence.

    Overestimating the prior lets low-quality documents pass, while underestimating it only scales
    all scores down. So unless ``prior`` is set, training uses ``caution`` times the estimate's
    lower bound at the given ``confidence`` level. The L2 regularisation strength is ``penalty``
    plus the reciprocal of the number of trusted texts. Training stops when the predicted decrease
    in risk is below ``tolerance``.
    """

    prior: float | None = None
    confidence: float = 0.9
    caution: float = 0.95
    penalty: float = 0.001
    tolerance: float = 0.0001

    def __post_init__(self):
        if not (self.prior is None or 0 < self.prior <= 1) or self.tolerance <= 0:
            raise ValueError(
                "A prior must be above 0 and at most 1, and the tolerance above 0"
            )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic model with feature ``weights`` (bias last) and a given or estimated ``prior``."""

    weights: np.ndarray
    prior: float

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        configure_session()

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            # Unlike a matrix product, a row-wise sum is independent of row position in the batch.
            return pa.array(
                sigmoid(
                    (_with_bias(extract_features(texts)) * self.weights).sum(axis=1)
                )
            )

        return predict_proba(text_or_empty(text))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with each document's predicted quality.

        The score depends only on the text, so duplicate rows are kept and get the same score. An
        existing ``score`` column is overwritten, and empty input yields empty output.
        """
        return documents.withColumn("score", self.probability("text"))

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return documents.filter(self.probability("text") >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the positive labels outside the holdout set, then score every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(documents, labels.filter(~is_held_out() & (F.col("quality") == 1)))
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train(
    documents: DataFrame,
    trusted: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Fit a model on all documents, using those with a ``doc_id`` in ``trusted`` as positives.

    Trusted documents should be a random sample of the positive class. Texts are deduplicated, and
    a text is trusted if any of its duplicates is. Null text is treated as empty, and there is no
    length limit. Null or unmatched trusted ids are ignored, as are extra columns. With no trusted
    documents, the prior is 0 and every text scores close to 0.
    """
    with Workspace(configure_session(documents.sparkSession)) as workspace:
        examples = workspace.store(_build_training_examples(documents, trusted))
        if examples.filter(F.col("trusted")).isEmpty():
            return QualityModel(np.append(np.zeros(N_FEATURES), -30.0), 0.0)
        prior = training_prior = settings.prior
        initial_weights = np.zeros((1, N_WEIGHTS))
        if prior is None:
            # Use out-of-fold scores: each fold is scored by the model trained on the other.
            fold_weights = _fit_folds(
                examples, np.zeros((2, N_WEIGHTS)), _RANKING_PRIOR, settings
            )
            prior, lower_bound = estimate_prior(
                _histograms(examples, fold_weights[::-1]), settings.confidence
            )
            training_prior, initial_weights = (
                settings.caution * lower_bound,
                fold_weights.mean(axis=0, keepdims=True),
            )
        [weights] = _fit_folds(examples, initial_weights, training_prior, settings)
    return QualityModel(weights, prior)


def estimate_prior(histograms: np.ndarray, confidence: float) -> tuple[float, float]:
    """Estimate the class prior and its lower bound from score histograms of trusted and all texts.

    Above a threshold that only positives reach, the fraction of all texts divided by the fraction
    of trusted texts equals the prior. The chosen threshold minimises this ratio's upper bound.
    """
    sample_sizes = histograms.sum(axis=1, keepdims=True)
    tail_fractions = np.cumsum(histograms[:, ::-1], axis=1) / sample_sizes
    trusted_tail, corpus_tail = tail_fractions[:, tail_fractions[0] > 0]
    margin = np.sqrt(log(4 / (1 - confidence)) / (2 * sample_sizes)).sum()
    best = np.argmin((corpus_tail + margin) / trusted_tail)
    return float(corpus_tail[best] / trusted_tail[best]), float(
        corpus_tail[best] / (trusted_tail[best] + margin)
    )


def loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the logistic loss and its derivatives, treating every example as negative.

    Returns the Hessian with three extra rows: the gradient, the loss repeated in every column, and
    the feature sums. The last feature is the bias, so its sum is the example count.
    """
    logits = features @ weights
    probabilities = sigmoid(logits)
    scaled = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
    loss = np.full(len(weights), softplus(logits).sum())
    return np.vstack(
        [scaled.T @ scaled, probabilities @ features, loss, features.sum(axis=0)]
    )


@dataclass(frozen=True, eq=False)
class QuadraticApproximation:
    """Second-order Taylor approximation of a function around the current weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def after(self, step: np.ndarray) -> float:
        return self.value + (self.gradient + self.hessian @ step / 2) @ step


@dataclass(frozen=True, eq=False)
class Risk:
    """Regularised positive risk (``good``) and the unbiased estimate of negative risk (``bad``)."""

    good: QuadraticApproximation
    bad: QuadraticApproximation

    @classmethod
    def of(
        cls, sums: np.ndarray, weights: np.ndarray, prior: float, penalty: float
    ) -> "Risk":
        """Build the risk from the ``loss_sums`` of the trusted texts and of all texts."""
        n_trusted, n_texts = sums[:, -1, -1]
        positive_terms = prior * sums[0] / n_trusted
        negative_terms = sums[1] / n_texts - positive_terms
        l2_penalties = np.full(len(weights), penalty + 1 / n_trusted)
        l2_penalties[-1] *= _BIAS_PENALTY_SHARE
        # The loss for a positive label equals the loss for a negative label minus the logit.
        positive_risk = QuadraticApproximation(
            positive_terms[-2, 0]
            - positive_terms[-1] @ weights
            + l2_penalties @ weights**2 / 2,
            positive_terms[-3] - positive_terms[-1] + l2_penalties * weights,
            positive_terms[:-3] + np.diag(l2_penalties),
        )
        return cls(
            positive_risk,
            QuadraticApproximation(
                negative_terms[-2, 0], negative_terms[-3], negative_terms[:-3]
            ),
        )

    @property
    def value(self) -> float:
        return self.good.value + max(self.bad.value, 0)

    def after(self, step: np.ndarray) -> float:
        return self.good.after(step) + max(self.bad.after(step), 0)

    def newton_step(self) -> np.ndarray:
        """Return the Newton step, down-weighting the negative risk if it would fall below zero."""

        def solve_step(negative_weight: float) -> np.ndarray:
            hessian = self.good.hessian + negative_weight * self.bad.hessian
            return -np.linalg.solve(
                hessian, self.good.gradient + negative_weight * self.bad.gradient
            )

        low, high = 0.0, 1.0
        if self.bad.after(solve_step(high)) < 0:
            for _ in range(_BISECTIONS):
                middle = (low + high) / 2
                low, high = (
                    (middle, high)
                    if self.bad.after(solve_step(middle)) > 0
                    else (low, middle)
                )
        return solve_step(high)


class NewtonOptimiser:
    """Backtracking Newton's method; the caller evaluates the loss at each ``trial`` until done."""

    def __init__(self, start: np.ndarray, prior: float, settings: TrainingSettings):
        self.weights = self.trial = start
        self.is_done = False
        self._prior, self._settings = prior, settings
        self._risk: Risk | None = None

    def advance(self, sums: np.ndarray) -> None:
        """Accept the trial and compute a new step if the risk decreased, else halve the step."""
        if self.is_done or not sums[0].any():
            self.is_done = True
            return
        risk = Risk.of(sums, self.trial, self._prior, self._settings.penalty)
        if risk.value < (self._risk.value if self._risk else inf):
            self.weights, self._risk = self.trial, risk
            step = risk.newton_step()
        else:
            step = (self.trial - self.weights) / 2
        self.trial = self.weights + step
        self.is_done = (
            self._risk.value - self._risk.after(step) < self._settings.tolerance
        )


def _build_training_examples(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return one row per distinct feature vector (``profile``), with its ``trusted`` label.

    ``draw`` is a hash used for fold assignment. Rows with a hot or null ``doc_id`` are spread
    across tasks to avoid join skew.
    """

    @F.arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * N_FEATURES
        return binary_column(extract_features(texts).ravel(), offsets).cast(pa.binary())

    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    labels = trusted.select(doc_id, F.lit(True).alias("trusted")).distinct()
    return (
        HotKeys.of(documents.groupBy(doc_id).count(), "doc_id")
        .join(
            documents.select(doc_id, encode_features(text_or_empty()).alias("profile")),
            labels,
            "left",
        )
        .groupBy("profile")
        .agg(
            (F.count("trusted") > 0).alias("trusted"),
            F.xxhash64("profile").alias("draw"),
        )
    )


def _fit_folds(
    examples: DataFrame,
    initial_weights: np.ndarray,
    prior: float,
    settings: TrainingSettings,
) -> np.ndarray:
    """Split the examples into one fold per row of ``initial_weights`` and fit a model on each."""
    optimisers = [NewtonOptimiser(start, prior, settings) for start in initial_weights]
    while not all(optimiser.is_done for optimiser in optimisers):
        fold_sums = _losses(
            examples, np.array([optimiser.trial for optimiser in optimisers])
        )
        for optimiser, sums in zip(optimisers, fold_sums):
            optimiser.advance(sums)
    return np.array([optimiser.weights for optimiser in optimisers])


def _losses(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    return _aggregate_by_fold(examples, weights, loss_sums, (N_WEIGHTS + 3, N_WEIGHTS))


def _histograms(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    def compute_histogram(features: np.ndarray, fold_weights: np.ndarray) -> np.ndarray:
        return np.histogram(sigmoid(features @ fold_weights), _SCORE_BINS, (0, 1))[0]

    return _aggregate_by_fold(examples, weights, compute_histogram, (_SCORE_BINS,)).sum(
        axis=0
    )


def _aggregate_by_fold(
    examples: DataFrame,
    weights: np.ndarray,
    statistic_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic_fn`` over the trusted texts and all texts of each fold, using its weights.

    Partial sums are shuffled and merged by row index, so the driver collects only the final totals.
    """
    shape = (len(weights), 2, *shape)
    n_rows, width = prod(shape[:-1]), shape[-1]
    schema = "row long, sums binary"

    def to_record_batch(sums: np.ndarray) -> pa.RecordBatch:
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        values = binary_column(
            sums[nonzero_rows].ravel(), np.arange(len(nonzero_rows) + 1) * width
        )
        return pa.record_batch({"row": nonzero_rows, "sums": values.cast(pa.binary())})

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((n_rows, width))
        for batch in batches:
            np.add.at(
                sums, batch["row"].to_numpy(), _to_matrix(batch["sums"], "f8", width)
            )
        return sums

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = _with_bias(_to_matrix(batch["profile"], "<f2", N_FEATURES))
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            folds = batch["draw"].to_numpy() % len(weights)
            for fold, fold_weights in enumerate(weights):
                sums[fold, 0] += statistic_fn(
                    features[(folds == fold) & is_trusted], fold_weights
                )
                sums[fold, 1] += statistic_fn(features[folds == fold], fold_weights)
        yield to_record_batch(sums.reshape(n_rows, width))

    partial_sums = examples.mapInArrow(aggregate_partition, schema).repartition("row")
    totals = partial_sums.mapInArrow(
        lambda batches: iter([to_record_batch(merge_sums(batches))]), schema
    )
    return merge_sums(totals.toArrow().to_batches()).reshape(shape)


def _to_matrix(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    return flat_bytes(column)[0].view(dtype).reshape(-1, width)


def _with_bias(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
