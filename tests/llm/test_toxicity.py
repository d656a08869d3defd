import random
import re
import zlib
from math import exp, prod

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newstone.llm.toxicity import (
    DocumentBags,
    Sentences,
    TrainingConfig,
    noisy_or_loss,
    toxicity_scores,
    train,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def train_model(spark, **overrides):
    """Train a model on synthetic documents. Every fifth has a fake toxic word in one sentence."""
    rng = random.Random(0)
    words = generate_text(0, 40).split()
    rows = []
    for doc_id in range(400):
        sentences = [rng.choices(words, k=6) for _ in range(rng.randint(1, 12))]
        if doc_id % 5 == 0:
            rng.choice(sentences).insert(3, "grumblewort")
        rows.append((doc_id, ". ".join(map(" ".join, sentences))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(0, 1), (1, None), (None, 1), (999, 1), (400, 0)]
    documents_df = make_documents_df(
        spark, [*rows, rows[0], (400, None), (None, "x")], clashing=True
    )
    return train(
        documents_df,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        TrainingConfig(**overrides),
    )


def test_held_out_accuracy_on_large_sample(spark, sample_dir):
    input_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = pq.read_table(f"{input_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = toxicity_scores(spark, input_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    outcomes = [
        (r.predicted, label_by_id[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in label_by_id
    ]
    true_positives = outcomes.count((1, 1))
    # Allow for label noise: some documents labelled toxic are junk with no offensive words left.
    assert (
        outcomes.count((0, 1)) < 0.1 * true_positives
        and outcomes.count((1, 0)) < 0.1 * true_positives
    )


def test_model_learns_toxic_sentences_from_document_labels(spark):
    model = train_model(spark)
    text = f"İ 😀 {generate_text(0, 6)}!\n“What a GRUMBLEWORT”? {generate_text(0, 9)}"
    documents_df = make_documents_df(spark, [(1, text)])
    [row] = model.score(documents_df).collect()
    assert [text[span.start : span.end] for span in row.sentences] == [
        "What a GRUMBLEWORT"
    ]
    [row] = model.score(documents_df, threshold=0).collect()
    assert len(row.sentences) == 3
    assert row.score == pytest.approx(
        1 - prod(1 - span.score for span in row.sentences), abs=1e-3
    )


def test_model_trained_on_small_sample_drops_toxic_and_keeps_edge_case_rows(spark):
    model = train_model(spark, max_class_texts=40, max_class_bytes=9000)
    rows = [*EDGE_CASE_ROWS, (10, f"{generate_text(5, 40_000)}. grumblewort")]
    clean_df = model.drop_toxic(make_documents_df(spark, rows, clashing=True))
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == sorted(
        EDGE_CASE_ROWS, key=str
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(1, 1), (4, 1)]])
def test_training_handles_empty_or_single_class_labels(spark, labels):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    model = train(documents_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    scores = [row.score for row in model.score(documents_df).collect()]
    assert [round(score) for score in scores] == [len(labels) == 2] * len(
        EDGE_CASE_ROWS
    )


def test_scores_match_reference_noisy_or_over_sentences(spark):
    model = train_model(spark, min_deviations=1.0, penalty=0.01)
    weights = dict(zip(model.features.tolist(), model.weights))

    def extract_features(word: str) -> set[int]:
        return {
            n for _, ids in Sentences(pa.array([word])).features() for n in ids.tolist()
        }

    def reference_score(text: str) -> float:
        sentences = [
            re.findall(r"\w+", part) for part in re.split(r"[.!?\n]", text.lower())
        ]
        feature_sets = [
            set().union(*map(extract_features, words)) for words in sentences if words
        ]
        logits = [
            model.bias + sum(weights.get(n, 0) for n in ids) for ids in feature_sets
        ]
        return 1 - prod(1 / (1 + exp(logit)) for logit in [model.leak, *logits])

    rng = random.Random(1)
    vocabulary = [
        *generate_text(0, 20).split(),
        *".!?\n,",
        "Grumblewort",
        "grumble",
        "stalewort",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(80)]
    rows = sorted(
        model.score(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    doc_ids, sentence_ids, feature_ids = np.unique(
        rng.integers(0, [8, 3, 5], (40, 3)), axis=0
    ).T
    labels = np.arange(9) % 2 == 0
    weights = rng.uniform(1, 3, 9)
    bags = DocumentBags(
        labels, weights, np.arange(3, 12), doc_ids, sentence_ids, feature_ids
    )
    loss = noisy_or_loss(bags, n_features=5, penalty=0.5)
    params = np.append(rng.uniform(0, 2, 5), [-3, -2])
    numeric_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    assert loss(params)[1] == pytest.approx(numeric_grad, rel=1e-5)


def test_feature_selection_does_not_cap_feature_count(spark):
    # Each fake toxic word occurs once, so all are equally associated with the toxic class.
    toxic_words = [
        f"{word}{i}" for i, word in enumerate(generate_text(0, 25_000).split())
    ]
    rows = [
        (0, " ".join(toxic_words)),
        *[(n, generate_text(n, 5)) for n in range(1, 30)],
    ]
    labels_df = spark.createDataFrame([(n, int(n == 0)) for n, _ in rows], LABEL_SCHEMA)
    model = train(make_documents_df(spark, rows), labels_df, TrainingConfig(penalty=0))
    assert len(model.features) > len(toxic_words)
