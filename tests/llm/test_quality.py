import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newstone.llm.quality import (
    NewtonOptimiser,
    Risk,
    TrainingSettings,
    _build_training_examples,
    estimate_prior,
    is_held_out,
    loss_sums,
    quality_scores,
    train,
)
from newstone.llm.text_profiles import N_FEATURES, extract_features
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)


def generate_mixed_quality_texts(
    n_texts: int, good_share: float
) -> tuple[list[str], list[bool]]:
    """Generate labelled texts: synthetic prose (good) or one repeated uppercase word (bad)."""
    rng = random.Random(0)
    words = generate_text(0, 500).split()
    is_good = [rng.random() < good_share for _ in range(n_texts)]
    texts = [
        " ".join(
            rng.choices(
                words if good else [f"{words[i % 500].upper()}!"], k=20 + i % 97
            )
        )
        for i, good in enumerate(is_good)
    ]
    return texts, is_good


def ids(spark, values: list[int | None]):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


def reference_risk(weights, trusted, unlabelled, prior: float, penalty: float) -> float:
    """Compute the non-negative positive-unlabelled risk from its definition, plus the L2 penalty."""

    def logistic_loss(features: np.ndarray, sign: int) -> float:
        return np.log1p(np.exp(-sign * features @ weights)).mean()

    negative_risk = logistic_loss(unlabelled, -1) - prior * logistic_loss(trusted, -1)
    l2_term = weights[:-1] @ weights[:-1] + 0.01 * weights[-1] ** 2
    return (
        prior * logistic_loss(trusted, +1)
        + max(negative_risk, 0)
        + (penalty + 1 / len(trusted)) * l2_term / 2
    )


def generate_two_clusters() -> list[np.ndarray]:
    """Generate trusted and unlabelled points, with 60% of the latter from the trusted cluster."""
    points = np.random.default_rng(0).normal(size=(1300, 4))
    points[900:, 0] -= 5
    points[:, -1] = 1
    return np.split(points, [300])


def fit_weights(
    groups: list[np.ndarray], prior: float, settings: TrainingSettings
) -> np.ndarray:
    optimiser = NewtonOptimiser(np.zeros(groups[0].shape[1]), prior, settings)
    while not optimiser.is_done:
        optimiser.advance(
            np.array([loss_sums(group, optimiser.trial) for group in groups])
        )
    return optimiser.weights


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "a a",
        "a",
        "a b\r\na b\n",
        "ß",
    ]
    batch_features = extract_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), N_FEATURES) and not batch_features[0].any()
    )
    assert batch_features.min() >= 0 and batch_features.max() <= 1
    assert (
        batch_features
        == np.vstack([extract_features(pa.array([text])) for text in texts])
    ).all()


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.95])
def test_optimiser_minimises_reference_risk(prior):
    groups = generate_two_clusters()
    settings = TrainingSettings(tolerance=1e-9)
    weights = fit_weights(groups, prior, settings)
    risk = Risk.of(
        np.array([loss_sums(group, weights) for group in groups]), weights, prior, 0.001
    )
    assert risk.value == pytest.approx(reference_risk(weights, *groups, prior, 0.001))
    for step in np.random.default_rng(1).normal(0, 0.01, (200, 4)):
        perturbed_risk = reference_risk(weights + step, *groups, prior, 0.001)
        assert (
            perturbed_risk == pytest.approx(risk.after(step), abs=1e-5)
            and perturbed_risk > risk.value - 1e-5
        )
    # With an overestimated prior, the unbiased risk estimate would keep falling far below zero.
    assert risk.bad.value > -1e-3 and (prior < 0.9 or risk.bad.value < 1e-3)


def test_prior_is_estimated_from_ratio_above_positive_only_threshold():
    trusted_histogram = [0, 1000, 3000, 6000]
    corpus_histogram = [50_000, 23_000, 9000, 18_000]
    prior, lower_bound = estimate_prior(
        np.array([trusted_histogram, corpus_histogram]), 0.9
    )
    assert prior == pytest.approx(0.3) and 0.29 < lower_bound < prior


@pytest.mark.parametrize("good_share", [0.25, 0.8])
def test_estimates_prior_and_filters_bad_texts_without_negative_labels(
    spark, good_share
):
    texts, is_good = generate_mixed_quality_texts(3000, good_share)
    documents = make_documents_df(
        spark, [*enumerate(texts), *[(-1, texts[is_good.index(False)])] * 1500]
    )
    model = train(documents, ids(spark, [n for n in range(0, 3000, 3) if is_good[n]]))
    assert model.prior == pytest.approx(good_share, abs=0.05)
    retained_ids = {row.doc_id for row in model.keep_good(documents).collect()}
    assert (
        np.mean([(n in retained_ids) == good for n, good in enumerate(is_good)]) > 0.98
    )


def test_distributed_fit_matches_in_memory_fit(spark):
    texts, is_good = generate_mixed_quality_texts(600, 0.7)
    trusted_ids = [n for n in range(0, 600, 2) if is_good[n]]
    settings = TrainingSettings(prior=0.6)
    features = np.column_stack([extract_features(pa.array(texts)), np.ones(600)])
    groups = [np.unique(group, axis=0) for group in (features[trusted_ids], features)]
    model = train(
        make_documents_df(spark, list(enumerate(texts))),
        ids(spark, trusted_ids),
        settings,
    )
    assert model.weights == pytest.approx(fit_weights(groups, 0.6, settings), abs=1e-8)


def test_held_out_accuracy_is_independent_of_held_out_and_negative_labels(
    spark, sample_dir, output_dir
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    ground_truth = dict(zip(labels["doc_id"], labels["quality"]))
    rows = sorted(quality_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and ground_truth.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9

    modified_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.nullifzero("quality")
    )
    modified_labels = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", modified_quality
    )
    modified_labels.write.parquet(f"{output_dir}/labels.parquet")
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    documents.write.parquet(f"{output_dir}/documents.parquet")
    rescored_rows = sorted(quality_scores(spark, output_dir).collect())
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in rows]
    )


@pytest.mark.parametrize("trusted", [[], [None, 99], [4], [1, 4, 4, 5, 8, None]])
def test_scores_edge_case_rows_with_few_or_no_trusted_ids(spark, trusted):
    documents = make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    model = train(documents, ids(spark, trusted))
    result = model.score(documents)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows, scores = result.collect(), {}
    assert len(rows) == len(EDGE_CASE_ROWS) and (model.prior > 0) == (4 in trusted)
    assert all(
        0 <= scores.setdefault(row.text or "", row.score) == row.score <= 1
        for row in rows
    )


def test_empty_input(spark):
    assert (
        train(make_documents_df(spark, []), ids(spark, [1]))
        .score(make_documents_df(spark, []))
        .collect()
        == []
    )


def test_trusted_flags_are_preserved_for_skewed_ids(spark):
    bucket = F.col("id") % 3
    doc_id = F.when(bucket == 0, -1).when(bucket == 1, F.col("id")).alias("doc_id")
    texts = F.lit(["One id for all.", "Each of these has an id of its own.", "no id"])
    documents = spark.range(15_000, numPartitions=4).select(
        doc_id, texts[bucket].alias("text")
    )
    for trusted_ids, expected in ([-1, None], 1), ([-1, 4], 2), ([None], 0):
        trusted_df = spark.createDataFrame(
            [(trusted_id,) for trusted_id in trusted_ids], "doc_id int"
        )
        trusted_flags = [
            row.trusted
            for row in _build_training_examples(documents, trusted_df).collect()
        ]
        assert (len(trusted_flags), sum(trusted_flags)) == (3, expected)
