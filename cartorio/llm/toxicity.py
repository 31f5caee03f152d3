"""Toxicity classification with averaged subword embeddings and a linear softmax layer.

Follows fastText (Joulin et al. and Bojanowski et al., 2017). Each word is represented as a bag of character n-grams,
so unseen misspellings share embeddings with words from the training data.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartorio.llm.arrays import (
    GOLDEN_RATIO,
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    count_values,
)
from cartorio.llm.training import (
    filter_binary_labels,
    sample_labelled_texts,
    split_into_model_batches,
    predict_column,
)
from cartorio.llm.words import hash_strings, split_words

SUBWORD_LENGTHS = range(3, 7)
_BUCKET_BITS = 22

# Pad each bag with this many zero vectors so that one spurious n-gram cannot dominate a very short text.
_PADDING = 256

# A subword gets an embedding if its frequency ratio between the labels exceeds _LEAST_RATIO. Counts are smoothed with
# neutral pseudocounts and capped per text, so neither noise nor a single text can make a subword look discriminative.
_LEAST_RATIO = 3
_NEUTRAL_SIGHTINGS = 8
_SIGHTINGS_PER_TEXT = 3

_RATE = 0.1
_WEIGHT_DECAY = 1e-7
_ADAM_DECAYS = (0.9, 0.95)

# Class prior: non-toxic texts are assumed to be ten times as common as toxic ones.
_PRIOR_COUNTS = 1, 0.1


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, hash bucket) for each word and its character n-grams, including boundary markers."""
    data, offsets = get_string_buffers(vocabulary)
    code_points = np.frombuffer(
        np.insert(data, offsets, ord(" ")).tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    is_boundary = code_points == ord(" ")
    char_to_word = np.cumsum(is_boundary, dtype=np.int32) - 1
    word_indices = [np.arange(len(vocabulary), dtype=np.int32)]
    hashes = [hash_strings(vocabulary)]
    rolling_hashes = code_points * GOLDEN_RATIO
    for length in range(2, SUBWORD_LENGTHS.stop):
        rolling_hashes = (
            rolling_hashes[:-1] + code_points[length - 1 :]
        ) * GOLDEN_RATIO
        if length in SUBWORD_LENGTHS:
            start_words = char_to_word[: len(rolling_hashes)]
            in_one_word = start_words == char_to_word[length - 2 : -1]
            word_indices.append(start_words[in_one_word])
            hashes.append(rolling_hashes[in_one_word])
    return np.concatenate(word_indices), np.concatenate(
        [(chunk >> 64 - _BUCKET_BITS).astype(np.int32) for chunk in hashes]
    )


class _SubwordBags(NamedTuple):
    """A sparse (text, embedding row) matrix of subword counts (``count``) and relative frequencies (``share``)."""

    text: np.ndarray
    row: np.ndarray
    share: np.ndarray
    count: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array, row_of_bucket: np.ndarray) -> _SubwordBags:
        """Build bags from texts. Subwords without an embedding count towards a text's length as zero vectors."""
        words = split_words(pc.utf8_lower(texts))
        word_indices, buckets = _hash_subwords(words.vocabulary)
        lengths = (
            row_sums(np.bincount(word_indices)[words.codes], words.offsets) + _PADDING
        )
        rows = row_of_bucket.take(buckets)
        word_indices = word_indices[rows >= 0]
        rows = rows[rows >= 0]
        rows = rows[np.argsort(word_indices, kind="stable")]
        rows_per_word = np.bincount(word_indices, minlength=len(words.vocabulary))
        occurrence_rows = rows[
            concat_ranges(
                lengths_to_offsets(rows_per_word)[words.codes],
                rows_per_word[words.codes],
            )
        ]
        packed_keys, counts = count_values(
            np.repeat(lengths_to_row_indices(words.counts), rows_per_word[words.codes])
            << 32
            | occurrence_rows
        )
        return cls(
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            counts / lengths[packed_keys >> 32],
            counts,
            len(texts),
        )

    @classmethod
    def stacked(cls, batches: list[_SubwordBags]) -> _SubwordBags:
        starts = lengths_to_offsets([batch.size for batch in batches])
        columns = zip(
            *(
                (batch.text + start, batch.row, batch.share, batch.count)
                for batch, start in zip(batches, starts)
            )
        )
        return cls(*map(np.concatenate, columns), starts[-1])

    def average(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of ``table`` for each text."""
        return np.column_stack(
            [
                np.bincount(self.text, self.share * values[self.row], self.size)
                for values in table.T
            ]
        )

    def spread(self, gradients: np.ndarray, num_rows: int) -> np.ndarray:
        """Backpropagate gradients through ``average`` to its input table."""
        return np.column_stack(
            [
                np.bincount(self.row, self.share * values[self.text], num_rows)
                for values in gradients.T
            ]
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class SubwordClassifier(NamedTuple):
    """An embedding table and a linear output layer. In ``row_of_bucket``, -1 denotes the zero vector."""

    row_of_bucket: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: _SubwordBags) -> np.ndarray:
        """Return class probabilities. Both layers are linear, so projecting first leaves fewer columns to average."""
        return _softmax(bags.average(self.embeddings @ self.weights) + self.bias)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        return pa.array(
            self.probabilities(_SubwordBags.of(texts, self.row_of_bucket))[:, 1]
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null, empty and wordless texts use only the bias."""
        return predict_column(self, text, "double")


def _select_discriminative_buckets(
    texts: pa.Array, labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets and their log-ratio margins. The rest would only fit noise."""
    all_buckets = np.arange(1 << _BUCKET_BITS, dtype=np.int32)
    counts = np.zeros((2, len(all_buckets)), np.float32)
    for label in (0, 1):
        for batch in split_into_model_batches(texts.filter(labels == label), 1 << 19):
            bags = _SubwordBags.of(batch, all_buckets)
            np.add.at(
                counts[label],
                bags.row,
                np.minimum(bags.count, _SIGHTINGS_PER_TEXT).astype(np.float32),
            )
    observed_buckets = np.flatnonzero(counts.sum(axis=0))
    totals = counts.sum(axis=1, keepdims=True) + 1
    rates = counts[:, observed_buckets] / totals + _NEUTRAL_SIGHTINGS / totals.sum()
    log_ratios = np.abs(np.log(rates[1] / rates[0]))
    top_indices = np.argsort(-log_ratios, kind="stable")[:max_buckets]
    top_indices = top_indices[log_ratios[top_indices] > np.log(_LEAST_RATIO)]
    return observed_buckets[top_indices], log_ratios[top_indices] - np.log(_LEAST_RATIO)


def _train_with_adam(
    model: SubwordClassifier,
    bags: _SubwordBags,
    labels: np.ndarray,
    row_scales: np.ndarray,
    epochs: int,
) -> None:
    """Train both layers jointly with Adam on class-balanced cross-entropy, with weight decay.

    A larger value in ``row_scales`` gives that embedding a higher learning rate and less weight decay.
    """
    parameters = (model.embeddings, model.weights, model.bias)
    scales = (row_scales[:, None], 1, 1)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in _ADAM_DECAYS
    )
    targets = np.eye(2)[labels]
    sample_weights = 0.5 / np.bincount(labels)[labels, None]
    for step in range(1, epochs + 1):
        errors = (model.probabilities(bags) - targets) * sample_weights
        row_gradients = bags.spread(errors, len(model.embeddings))
        gradients = (
            row_gradients @ model.weights.T
            + _WEIGHT_DECAY * model.embeddings / scales[0] ** 2,
            model.embeddings.T @ row_gradients + _WEIGHT_DECAY * model.weights,
            errors.sum(axis=0),
        )
        step_size = (
            _RATE
            * (1 - step / epochs)
            * np.sqrt(1 - _ADAM_DECAYS[1] ** step)
            / (1 - _ADAM_DECAYS[0] ** step)
        )
        for param, scale, gradient, first_moment, second_moment in zip(
            parameters, scales, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_DECAYS[1]) * (gradient**2 - second_moment)
            param -= step_size * scale * first_moment / (np.sqrt(second_moment) + 1e-12)


def fit_subword_classifier(
    texts: pa.Array,
    labels: np.ndarray,
    dimensions: int = 16,
    max_subwords: int = 1 << 15,
    epochs: int = 300,
) -> SubwordClassifier:
    """Fit on texts labelled 0 or 1. If either class is missing, every text scores the smoothed rate of label 1."""
    (buckets, margins), rng = _select_discriminative_buckets(
        texts, labels, max_subwords
    ), np.random.default_rng(0)
    row_of_bucket = np.full(1 << _BUCKET_BITS, -1, np.int32)
    row_of_bucket[buckets] = np.arange(len(buckets))
    class_counts = np.bincount(labels, minlength=2)
    embeddings = np.zeros((len(buckets), dimensions))
    weights = rng.normal(size=(dimensions, 2))
    model = SubwordClassifier(
        row_of_bucket, embeddings, weights, np.log(class_counts + _PRIOR_COUNTS)
    )
    if class_counts.all():
        bags = _SubwordBags.stacked(
            [
                _SubwordBags.of(batch, row_of_bucket)
                for batch in split_into_model_batches(texts)
            ]
        )
        _train_with_adam(model, bags, labels, margins / margins.max(initial=1), epochs)
    return model


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    bytes_per_label: int = 12 << 20,
    **settings,
) -> SubwordClassifier:
    """Train a classifier from ``labels`` (doc_id, label), where 1 means toxic.

    The training set comes from ``sample_labelled_texts``, subject to the per-label row and byte limits. Labels other
    than 0 and 1 are ignored, and duplicate texts count once. Without labelled texts, nothing is classified as toxic.
    ``settings`` are passed to ``fit_subword_classifier``.
    """
    sample = sample_labelled_texts(
        docs, filter_binary_labels(labels), rows_per_label, bytes_per_label
    )
    return fit_subword_classifier(sample.texts, sample.labels, **settings)


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return (doc_id, score) for every row, including duplicates and null ids. The score depends only on the text."""
    return docs.select("doc_id", model.score(col("text")).alias("score"))
