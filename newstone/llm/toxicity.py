"""Toxicity classification with multiple-instance learning: document labels, sentence-level model.

Each sentence gets a toxicity probability from its words. A document is toxic if any sentence is,
so its score is the noisy-OR of those probabilities. Training on document labels learns word-level
weights, which lets the model also locate the toxic sentences.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.llm.arrays import (
    BYTE_PREFIX_MASKS,
    GOLDEN_GAMMA,
    changes,
    distinct,
    flat_bytes,
    list_column,
    owners,
    splitmix64_mix,
    sigmoid,
    softplus,
    span_hashes,
    true_runs,
    sliding_uint64_view,
)
from newstone.llm.documents import (
    result_column,
    expand_results,
    unused_column_name,
    text_or_empty,
)
from newstone.llm.workspace import Workspace, configure_session

THRESHOLD = 0.3

# Features are whole words plus their prefixes and suffixes of these byte lengths, so that
# inflections and compounds share features.
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
SUFFIX_BYTES = (4, 6)
_FILTER_BITS = 20

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_END = np.array([chr(byte) in ".!?\n" for byte in range(256)])


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, feature selection and regularisation settings for training.

    Each class is hash-sampled to at most ``max_class_texts`` distinct texts and
    ``max_class_bytes``, then reweighted to its original size. Features that are overrepresented in
    the toxic class by at least ``min_deviations`` standard errors are fitted, and the L1
    ``penalty`` determines which of them keep a nonzero weight.
    """

    max_class_texts: int = 10_000
    max_class_bytes: int = 64 * 1024 * 1024
    min_deviations: float = 3.0
    penalty: float = 0.5
    tolerance: float = 0.002


@dataclass(frozen=True)
class DocumentBags:
    """Labelled documents represented as sparse bags of sentences.

    ``labels``, ``weights`` and ``n_sentences`` have one entry per document. ``document``,
    ``sentence`` and ``feature`` have one entry per feature occurrence, sorted in that order.
    Sentences without features are interchangeable, so they are only counted.
    """

    labels: np.ndarray
    weights: np.ndarray
    n_sentences: np.ndarray
    document: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Noisy-OR model: sorted feature ids, weights, sentence bias and leak (empty-text logit)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def assess(self, text: Column | str, threshold: float = THRESHOLD) -> Column:
        """Return a struct of the text's ``score`` and its ``sentences`` at or above the threshold.

        Each sentence has ``start`` and ``end`` offsets in code points, and a ``score``. Null texts
        and texts without words get only the small baseline score from the leak term.
        """
        configure_session()

        @F.arrow_udf(
            "score double, sentences array<struct<start:long,end:long,score:double>>"
        )
        def assess_texts(texts: pa.Array) -> pa.Array:
            sentences = Sentences.lowered(texts)
            sent_idx, feat_idx = sentences.occurrences(self.features)
            logits = self.bias + np.bincount(
                sent_idx, self.weights[feat_idx], len(sentences.text)
            )
            hazard = np.bincount(
                sentences.text, softplus(logits), len(texts)
            ) + softplus(self.leak)
            spans = _find_toxic_spans(texts, sentences.text, sigmoid(logits), threshold)
            return pa.StructArray.from_arrays(
                [-np.expm1(-hazard), spans], ["score", "sentences"]
            )

        return assess_texts(F.make_valid_utf8(text_or_empty(text)))

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and the toxic ``sentences`` to every row.

        Scores depend only on the text, so duplicate rows are kept and get the same score. Existing
        columns with those two names are overwritten. Empty input produces empty output.
        """
        scored = documents.withColumn(
            unused_column_name(documents), self.assess("text", threshold)
        )
        result = result_column(scored)
        return expand_results(
            scored, score=result["score"], sentences=result["sentences"]
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return documents.filter(self.assess("text", threshold)["score"] < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(documents, labels.filter(~is_held_out()))
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.to_json("sentences").alias("offending_sentences"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% split held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Labels that contain a null or have no matching document are ignored. Texts are deduplicated,
    and a text is toxic if at least half of its labels are toxic. Null texts are treated as empty.
    If there are no toxic examples, the model scores every text near 0.
    """
    with Workspace(configure_session(documents.sparkSession)) as workspace:
        sample, class_weights = _sample_training_texts(
            documents, labels, config, workspace
        )
        vocabulary = _select_toxic_features(sample, config)
        bags = _collect_bags(sample, vocabulary, class_weights)
    if not bags.labels.any():
        return ToxicityModel(vocabulary[:0], np.zeros(0), -30.0, -30.0)
    weights, bias, leak = fit_noisy_or(
        bags, len(vocabulary), config.penalty, config.tolerance
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias, leak)


def _sample_training_texts(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    workspace: Workspace,
) -> tuple[DataFrame, np.ndarray]:
    """Return a sample of distinct labelled texts and the class weights (inverse sampling rates)."""
    text = text_or_empty()
    texts = documents.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("draw")
    )
    labelled = workspace.store(
        texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .join(labels.select("doc_id", F.col("toxic").cast("double")).dropna(), "doc_id")
        .groupBy("draw", "size")
        .agg((F.avg("toxic") >= 0.5).alias("toxic"), F.min("doc_id").alias("doc_id"))
    )
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    class_samples, class_weights = [], []
    for label in (False, True):
        is_eligible = (F.col("toxic") == label) & (
            F.col("size") <= config.max_class_bytes
        )
        candidates = (
            labelled.filter(is_eligible)
            .orderBy("draw")
            .limit(config.max_class_texts)
            .toArrow()
        )
        class_samples.append(
            candidates.filter(
                np.cumsum(candidates["size"].to_numpy()) <= config.max_class_bytes
            )
        )
        class_weights.append(class_sizes.get(label, 0) / max(len(class_samples[-1]), 1))
    sampled_keys = documents.sparkSession.createDataFrame(
        pa.concat_tables(class_samples)
    )
    sample = texts.join(F.broadcast(sampled_keys), ["doc_id", "draw"]).select(
        "draw", "toxic", F.make_valid_utf8("text").alias("text")
    )
    return workspace.store(sample.distinct()), np.array(class_weights)


def _select_toxic_features(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the sorted ids of features that are significantly overrepresented in toxic texts."""
    toxic_rate = sample.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return np.zeros(0, np.uint64)
    n_texts = F.sum("n_texts")
    n_toxic = F.sum("n_toxic")
    z_score = (n_toxic - toxic_rate * n_texts) / F.sqrt(
        toxic_rate * (1 - toxic_rate) * n_texts
    )
    is_twice_as_common = n_toxic / toxic_rate >= 2 * (n_texts - n_toxic) / (
        1 - toxic_rate
    )
    toxic_features = (
        sample.mapInArrow(_count_features, "feature long, n_texts long, n_toxic long")
        .groupBy("feature")
        .agg(F.when(is_twice_as_common, z_score).alias("deviations"))
        .filter(F.col("deviations") >= config.min_deviations)
        .select("feature")
    )
    return np.sort(toxic_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per batch, overall and among toxic texts."""
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for text_idx, ids in Sentences.lowered(batch["text"]).features_per_text():
            ids, toxic_ids = np.sort(ids), np.sort(ids[is_toxic[text_idx]])
            starts = np.flatnonzero(changes(ids))
            yield pa.record_batch(
                {
                    "feature": ids[starts].view(np.int64),
                    "n_texts": np.diff(starts, append=len(ids)),
                    "n_toxic": np.diff(
                        np.searchsorted(toxic_ids, ids[starts]), append=len(toxic_ids)
                    ),
                }
            )


def _collect_bags(
    sample: DataFrame, vocabulary: np.ndarray, class_weights: np.ndarray
) -> DocumentBags:
    """Collect the vocabulary's occurrences in the size-limited sample to the driver."""

    @F.arrow_udf("n_sentences long, sentence array<long>, feature array<long>")
    def encode_bags(texts: pa.Array) -> pa.Array:
        sentences = Sentences.lowered(texts)
        sent_idx, feat_idx = sentences.occurrences(vocabulary)
        sentence_offsets = np.searchsorted(sentences.text, np.arange(len(texts) + 1))
        offsets = np.searchsorted(sent_idx, sentence_offsets)
        return pa.StructArray.from_arrays(
            [
                np.diff(sentence_offsets),
                list_column(sent_idx, offsets),
                list_column(feat_idx, offsets),
            ],
            ["n_sentences", "sentence", "feature"],
        )

    bags_df = sample.withColumn("bag", encode_bags("text")).select(
        "draw", "toxic", "bag.*"
    )
    table = bags_df.toArrow().sort_by("draw")
    labels = table["toxic"].to_numpy().astype(bool)
    sent_idx, feat_idx = (
        table[name].combine_chunks() for name in ("sentence", "feature")
    )
    return DocumentBags(
        labels=labels,
        weights=class_weights[labels.astype(int)],
        n_sentences=table["n_sentences"].to_numpy(),
        document=owners(sent_idx.value_lengths().to_numpy()),
        sentence=sent_idx.flatten().to_numpy(),
        feature=feat_idx.flatten().to_numpy(),
    )


def _find_toxic_spans(
    texts: pa.Array, text_idx: np.ndarray, scores: np.ndarray, threshold: float
) -> pa.Array:
    """Return each text's sentence spans that score at or above the threshold.

    Offsets refer to the original text, before lowercasing.
    """
    is_toxic = scores >= threshold
    has_toxic_sentence = np.zeros(len(texts), bool)
    has_toxic_sentence[text_idx[is_toxic]] = True
    start, end = Sentences(texts.filter(has_toxic_sentence)).spans()
    span_mask = is_toxic[has_toxic_sentence[text_idx]]
    spans = pa.StructArray.from_arrays(
        [start[span_mask], end[span_mask], scores[is_toxic]], ["start", "end", "score"]
    )
    return list_column(
        spans, np.searchsorted(text_idx[is_toxic], np.arange(len(texts) + 1))
    )


class Sentences:
    """A batch of texts tokenised into words and sentences.

    Sentences are runs of words delimited by ``.``, ``!``, ``?``, ``。`` or a line feed.
    ``text`` maps each sentence to its text index, and ``of_word`` each word to its sentence index.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._bounds = data, bounds = flat_bytes(texts)
        in_word = _IS_WORD_BYTE[data]
        is_terminator = _IS_SENTENCE_END[data]
        # Match the UTF-8 prefixes of general (E2 80) and CJK (E3 80) punctuation.
        punct_starts = np.flatnonzero((data[:-2] | 1 == 0xE3) & (data[1:-1] == 0x80))
        in_word[punct_starts[:, None] + np.arange(3)] = False
        is_terminator[punct_starts] = (data[punct_starts] == 0xE3) & (
            data[punct_starts + 2] == 0x82
        )
        self._starts, self._lengths = true_runs(in_word, bounds)
        is_sentence_start = np.zeros(len(self._starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(self._starts, np.flatnonzero(is_terminator))
        ] = True
        is_sentence_start[np.searchsorted(self._starts, bounds)] = True
        self._first_words = np.flatnonzero(is_sentence_start)
        self.of_word = owners(np.diff(self._first_words))
        self.text = (
            np.searchsorted(bounds, self._starts[self._first_words[:-1]], "right") - 1
        )

    @classmethod
    def lowered(cls, texts: pa.Array) -> "Sentences":
        """Lowercase and tokenise the texts for feature extraction."""
        return cls(pc.utf8_lower(texts))

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's code point offsets in its text, from first word to last."""
        last_words = self._first_words[1:] - 1
        byte_offsets = np.stack(
            [
                self._bounds[self.text],
                self._starts[self._first_words[:-1]],
                self._starts[last_words] + self._lengths[last_words],
            ]
        )
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return start - text_start, end - text_start

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sentence indices and 64-bit feature ids for each feature type."""
        starts, lengths = self._starts, self._lengths
        yield self.of_word, splitmix64_mix(span_hashes(self._data, starts, lengths))
        byte_windows = sliding_uint64_view(self._data)
        for affix_type, size in enumerate(PREFIX_BYTES + SUFFIX_BYTES, 1):
            word_idx = np.flatnonzero(lengths > size)
            offsets = starts[word_idx]
            if affix_type > len(PREFIX_BYTES):
                offsets += lengths[word_idx] - size
            salt = np.uint64(affix_type * int(GOLDEN_GAMMA) % 2**64)
            yield self.of_word[word_idx], splitmix64_mix(
                (byte_windows[offsets] & BYTE_PREFIX_MASKS[size]) + salt
            )

    def features_per_text(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and feature ids for each feature type, deduplicated per text."""
        for sent_idx, ids in self.features():
            text_idx = self.text[sent_idx]
            for text_features in np.split(ids, np.flatnonzero(changes(text_idx))[1:]):
                text_features.sort()
            is_first = changes(text_idx, ids)
            yield text_idx[is_first], ids[is_first]

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (sentence, feature) index pairs for a sorted ``vocabulary``."""
        shift = np.uint64(64 - _FILTER_BITS)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[vocabulary >> shift] = True
        pairs = []
        for sent_idx, ids in self.features():
            candidates = np.flatnonzero(prefilter[(ids >> shift).view(np.int64)])
            feat_idx = np.searchsorted(vocabulary[:-1], ids[candidates])
            in_vocabulary = vocabulary[feat_idx] == ids[candidates]
            pairs.append(
                sent_idx[candidates[in_vocabulary]] << 32 | feat_idx[in_vocabulary]
            )
        pairs = distinct(np.concatenate(pairs))
        return pairs >> 32, pairs & 0xFFFFFFFF


def noisy_or_loss(
    bags: DocumentBags, n_features: int, penalty: float
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Build a function that maps ``[*weights, bias, leak]`` to the loss and its gradient.

    A document is clean only if every sentence and the leak term are, so its hazard, -log P(clean),
    is the sum of softplus(logit) over them. The loss is the weighted log loss plus ``penalty``
    times the sum of the weights.
    """
    is_sentence_start = changes(bags.document, bags.sentence)
    sent_idx = np.cumsum(is_sentence_start) - 1
    doc_idx = bags.document[is_sentence_start]
    n_documents = len(bags.labels)
    n_featureless = bags.n_sentences - np.bincount(doc_idx, minlength=n_documents)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-2]
        bias = parameters[-2]
        leak = parameters[-1]
        logits = bias + np.bincount(sent_idx, weights[bags.feature], len(doc_idx))
        hazard = np.bincount(doc_idx, softplus(logits), n_documents)
        hazard = hazard + n_featureless * softplus(bias) + softplus(leak)
        p_toxic = -np.expm1(-hazard)
        loss = bags.weights @ np.where(bags.labels, -np.log(p_toxic), hazard)
        d_hazard = bags.weights * np.where(bags.labels, 1 - 1 / p_toxic, 1)
        d_logits = d_hazard[doc_idx] * sigmoid(logits)
        gradient = np.concatenate(
            [
                np.bincount(bags.feature, d_logits[sent_idx], n_features) + penalty,
                [
                    d_logits.sum() + d_hazard @ n_featureless * sigmoid(bias),
                    d_hazard.sum() * sigmoid(leak),
                ],
            ]
        )
        return loss + penalty * weights.sum(), gradient

    return loss_and_gradient


def fit_noisy_or(
    bags: DocumentBags, n_features: int, penalty: float, tolerance: float
) -> tuple[np.ndarray, float, float]:
    """Fit and return the non-negative feature weights, the sentence bias and the leak logit.

    Minimises ``noisy_or_loss`` with Adam until the relative improvement over 50 steps is at most
    ``tolerance``.
    """
    loss_and_gradient = noisy_or_loss(bags, n_features, penalty)
    parameters = np.append(np.zeros(n_features), [-6.0, -6.0])
    lower_bounds = np.append(np.zeros(n_features), [-14.0, -14.0])
    first_moment, second_moment = np.zeros((2, len(parameters)))
    prev_loss = np.inf
    for step in count(1):
        loss, gradient = loss_and_gradient(parameters)
        if step % 50 == 0:
            if not prev_loss - loss > tolerance * max(loss, 1):
                return parameters[:-2], float(parameters[-2]), float(parameters[-1])
            prev_loss = loss
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        # An epsilon of 1 damps updates to rare features, so common ones fit the labels first.
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1)
        )
        parameters = np.maximum(parameters - 0.2 * update, lower_bounds)
