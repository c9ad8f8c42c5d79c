"""A toxicity classifier using subword embeddings and a linear softmax (Joulin et al., 2017).

A word's vector is the sum of the embeddings of its character n-grams and of the word itself. Word
vectors are averaged per text and fed to a softmax layer to predict the label. A misspelling not
seen in training therefore still shares most of its embeddings with the intended word.

The embeddings and softmax are trained jointly on a bounded sample. Scoring needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from labelgraph.llm import arrays
from labelgraph.llm.frames import limit_arrow_batch_size
from labelgraph.operators.joins import attach
from labelgraph.runtime import materialize

BUCKETS = 1 << 22
SHORTEST_GRAM, LONGEST_GRAM = 3, 5
WORDS_PER_BATCH = 10_000
# One word in a few dozen is enough to make a text toxic. Scaling the average by this factor keeps
# the embeddings near unit magnitude, which suits the optimizer's step size.
GAIN = 30.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Each label contributes at most `sample_rows` distinct texts and `sample_bytes` in total. A
    subword gets an embedding if it is at least `min_lift` times as frequent in toxic texts as in
    clean ones and its G statistic reaches `min_evidence` (or half the maximum, in a tiny sample).
    All other embeddings stay zero, which prevents overfitting to rare words.
    """

    sample_rows: int = 4000
    sample_bytes: int = 16 << 20
    min_lift: float = 2.0
    min_evidence: float = 15.0
    dimensions: int = 8
    steps: int = 300
    learning_rate: float = 0.1
    weight_decay: float = 1e-5
    seed: int = 0


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    return arrays.split_words(pc.utf8_lower(texts), trim=string.punctuation)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash for each whole word and each n-gram of `<word>`."""
    word_indices = np.arange(len(words))
    char_to_word = np.repeat(word_indices, pc.utf8_length(words).to_numpy() + 2)
    delimited = "<" + "><".join(words.to_numpy(zero_copy_only=False)) + ">"
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    rows = [word_indices]
    hashes = [arrays.hash_strings(words)]
    ngram_hashes = code_points.astype(np.uint64) * arrays.GOLDEN
    for n in range(2, LONGEST_GRAM + 1):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[n - 1 :]) * arrays.GOLDEN
        if n >= SHORTEST_GRAM:
            within_word = char_to_word[: len(ngram_hashes)] == char_to_word[n - 1 :]
            rows.append(char_to_word[n - 1 :][within_word])
            hashes.append(ngram_hashes[within_word])
    return np.concatenate(rows), np.concatenate(hashes)


def _iter_subword_matrices(words: pa.Array) -> Iterator[SparseMatrix]:
    """Yield one matrix per batch of words; their sum is the full word-by-bucket matrix."""
    for start in range(0, max(len(words), 1), WORDS_PER_BATCH):
        rows, hashes = _hash_subwords(words[start : start + WORDS_PER_BATCH])
        yield SparseMatrix(
            start + rows, arrays.below(hashes, BUCKETS), 1.0, (len(words), BUCKETS)
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the second logit minus the first."""
    return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


class ToxicityModel(NamedTuple):
    """Embeddings of the selected subword buckets, plus the clean/toxic softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def margins(self) -> np.ndarray:
        """Return each embedding's toxic margin. The layer is linear, so it can precede averaging."""
        return GAIN * self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bucket_margins = np.zeros(BUCKETS, np.float32)
        bucket_margins[self.buckets] = self.margins()
        scores = np.zeros(len(texts))
        for block in arrays.block_slices(texts):
            words = _tokenize(texts[block])
            word_margins = sum(
                subwords.times(bucket_margins)
                for subwords in _iter_subword_matrices(words.distinct)
            )
            total = np.bincount(
                words.owners(), word_margins[words.index], len(words.per_text)
            )
            margin = (
                total / np.maximum(words.per_text, 1) + self.biases[1] - self.biases[0]
            )
            scores[block] = _sigmoid(margin) * (words.per_text > 0)
        return scores

    def score(self, text: Column) -> Column:
        """Apply `predict` to a text column as an Arrow UDF."""
        predict_udf = arrow_udf(lambda texts: pa.array(self.predict(texts)), "double")
        return predict_udf(make_valid_utf8(text))


ALL_CLEAN_MODEL = ToxicityModel(
    np.zeros(0, int), np.zeros((0, 1)), np.zeros((1, 2)), np.array([2, -2])
)


def _compute_uniqueness_weights(words: arrays.TokenizedTexts) -> np.ndarray:
    """Weight each text so that a group of near-duplicates counts roughly as one text.

    The weight is the mean inverse frequency of the text's word trigrams, sampling 25% by hash.
    """
    trigram_hashes = np.zeros(len(words.index), np.uint64)
    for shift in range(3):
        trigram_hashes += np.roll(words.index, shift).view(np.uint32)
        trigram_hashes *= arrays.GOLDEN
    is_sampled = trigram_hashes < 2**62
    text_indices = words.owners()[is_sampled]
    n_texts = len(words.per_text)
    _, codes, counts = np.unique(
        trigram_hashes[is_sampled], return_inverse=True, return_counts=True
    )
    inverse_freq_sums = np.bincount(text_indices, 1 / counts[codes], n_texts)
    return (inverse_freq_sums + 1) / (np.bincount(text_indices, minlength=n_texts) + 1)


def _compute_term_frequencies(words: arrays.TokenizedTexts) -> SparseMatrix:
    """Return the text-by-word matrix of term frequencies, normalized by text length."""
    n_words = len(words.distinct)
    pairs, counts = np.unique(
        words.owners() * n_words + words.index, return_counts=True
    )
    rows, columns = np.divmod(pairs, max(n_words, 1))
    return SparseMatrix(
        rows, columns, counts / words.per_text[rows], (len(words.per_text), n_words)
    )


def _select_discriminative_buckets(
    term_freqs: SparseMatrix,
    words: pa.Array,
    weights_by_label: list[np.ndarray],
    config: TrainingConfig,
) -> np.ndarray:
    """Select the buckets that are significantly more frequent in toxic texts."""
    doc_freqs_by_label = [
        term_freqs._replace(values=1.0).transposed().times(weight)
        for weight in weights_by_label
    ]
    clean, toxic = np.zeros((2, BUCKETS), np.float32)
    for subwords in _iter_subword_matrices(words):
        for bucket_counts, doc_freqs in zip((clean, toxic), doc_freqs_by_label):
            np.add.at(
                bucket_counts,
                subwords.columns,
                doc_freqs[subwords.rows].astype(np.float32),
            )
    totals = np.array([clean.sum(), toxic.sum()]) + 1
    candidates = np.flatnonzero(toxic > config.min_lift * totals[1] / totals[0] * clean)
    observed = np.stack([clean[candidates], toxic[candidates]])
    expected = np.outer(totals / totals.sum(), observed.sum(axis=0))
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1e-9) / expected)).sum(
        axis=0
    )
    return candidates[
        g_statistic >= min(config.min_evidence, g_statistic.max(initial=0) / 2)
    ]


def _restrict_to_buckets(
    term_freqs: SparseMatrix, all_words: pa.Array, buckets: np.ndarray
) -> tuple[SparseMatrix, SparseMatrix]:
    """Return the text-by-word and word-by-bucket matrices, limited to `buckets` and their words."""
    bucket_mask = np.zeros(BUCKETS, bool)
    bucket_mask[buckets] = True
    word_indices, bucket_ids = np.hstack(
        [
            np.stack([batch.rows, batch.columns])[:, bucket_mask[batch.columns]]
            for batch in _iter_subword_matrices(all_words)
        ]
    )
    words, rows = np.unique(word_indices, return_inverse=True)
    subwords = SparseMatrix(
        rows, buckets.searchsorted(bucket_ids), 1.0, (len(words), len(buckets))
    )
    entry_mask = np.isin(term_freqs.columns, words)
    columns = words.searchsorted(term_freqs.columns[entry_mask])
    shape = (term_freqs.shape[0], len(words))
    return (
        SparseMatrix(
            term_freqs.rows[entry_mask], columns, term_freqs.values[entry_mask], shape
        ),
        subwords,
    )


def loss_gradients(
    model: ToxicityModel,
    term_freqs: SparseMatrix,
    subwords: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> list[np.ndarray]:
    """Return the weighted cross-entropy gradients for the embeddings, weights and biases."""
    margin = (
        term_freqs.times(subwords.times(model.margins()))
        + model.biases[1]
        - model.biases[0]
    )
    errors = (_sigmoid(margin) - labels) * sample_weights
    bucket_grad = GAIN * subwords.transposed().times(
        term_freqs.transposed().times(errors)
    )
    logit_grad = np.outer(bucket_grad, [-1, 1])
    bias_grad = errors.sum() * np.array([-1, 1])
    return [logit_grad @ model.weights.T, model.embeddings.T @ logit_grad, bias_grad]


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Minimise the class-balanced cross-entropy with full-batch Adam.

    If a class is missing or no subword is discriminative, the model predicts every text as clean.
    """
    if len(set(labels)) < 2:
        return ALL_CLEAN_MODEL
    words = _tokenize(texts)
    arrays.release_memory()
    uniqueness = _compute_uniqueness_weights(words)
    term_freqs = _compute_term_frequencies(words)
    weights_by_label = [uniqueness * (labels == label) for label in (0, 1)]
    sample_weights = sum(weight / weight.sum() for weight in weights_by_label) / 2
    buckets = _select_discriminative_buckets(
        term_freqs, words.distinct, weights_by_label, config
    )
    if len(buckets) == 0:
        return ALL_CLEAN_MODEL
    term_freqs, subwords = _restrict_to_buckets(term_freqs, words.distinct, buckets)

    weights = np.random.default_rng(config.seed).normal(0, 0.3, (config.dimensions, 2))
    embeddings = np.zeros((len(buckets), config.dimensions))
    biases = np.zeros(2)
    model = ToxicityModel(buckets, embeddings, weights, biases)
    parameters = [embeddings, weights, biases]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, config.steps + 1):
        gradients = loss_gradients(model, term_freqs, subwords, labels, sample_weights)
        gradients[0] += config.weight_decay * embeddings
        gradients[1] += config.weight_decay * weights
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            parameter -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return model


def sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample whole labelled texts by hash, within the row and byte limits of `config`."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    )
    hashed = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    eligible = hashed.withColumn("size", octet_length("text")).filter(
        col("size").between(1, config.sample_bytes)
    )
    texts = materialize(
        attach(eligible, doc_labels.dropna(), ["doc_id"], "inner")
        .groupBy("text_hash")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.max(c).alias(c) for c in ("toxic", "size")),
        ),
        "labelled",
    )
    clean, toxic = (
        texts.filter(col("toxic") == label)
        .orderBy("text_hash")
        .limit(config.sample_rows)
        for label in (False, True)
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy("text_hash")
    )
    sampled = clean.union(toxic).withColumn(
        "fits", cumulative_bytes <= config.sample_bytes
    )
    return (
        hashed.join(broadcast(sampled.filter("fits")), ["doc_id", "text_hash"])
        .select("text_hash", make_valid_utf8("text").alias("text"), "toxic")
        .distinct()
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the `docs` (`doc_id, text`) that have a match in `labels` (`doc_id, toxic`).

    Null ids, null labels and empty texts are ignored. Duplicate texts count once, and as toxic if
    any of their labels is toxic. The model does not depend on row order or partitioning.
    """
    sample = sample_training_data(docs, labels, config).toArrow().sort_by("text_hash")
    return train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(int), config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the whole `text` is toxic.

    All words are weighted equally regardless of text length, and a text that is null or has no
    words scores 0. Duplicate rows get equal scores, and empty input returns an empty DataFrame.
    An existing `score` column is replaced.
    """
    return limit_arrow_batch_size(docs).withColumn("score", model.score(col("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving duplicates and the input columns."""
    return limit_arrow_batch_size(docs).filter(model.score(col("text")) < threshold)
