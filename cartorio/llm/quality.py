"""Document quality scoring with k-nearest neighbours in a latent semantic space (LSA; Deerwester et al., 1990)."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartorio.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    mix64,
    lengths_to_row_indices,
    find_run_offsets,
    count_values,
)
from cartorio.llm.training import (
    LabelledSample,
    filter_binary_labels,
    sample_labelled_texts,
    split_into_model_batches,
    predict_column,
)
from cartorio.llm.words import VISIBLE, hash_ngrams, hash_strings, split_words

_MATMUL_BLOCK_ROWS = 256

_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[list(string.ascii_lowercase.encode()) + list(range(128, 256))] = ord("a")
_SHAPE_OF_BYTE[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPE_OF_BYTE[list(string.digits.encode())] = ord("0")


def _compute_token_shapes(tokens: pa.Array) -> pa.Array:
    """Collapse runs of uppercase letters, other letters, digits and identical symbols: "Hello!!" becomes "Aa!"."""
    data, offsets = get_string_buffers(tokens)
    char_classes = _SHAPE_OF_BYTE[data]
    run_starts = find_run_offsets(
        char_classes, lengths_to_row_indices(np.diff(offsets))
    )[:-1]
    return to_binary_array(
        char_classes[run_starts], np.searchsorted(run_starts, offsets)
    )


def _count_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct term hashes and a sparse document-term matrix as (text index, term index, count) arrays.

    A text's terms are its raw tokens, their shapes, a log-scale length bucket, and a repetition feature that is
    counted once for each repeat of a word trigram.
    """
    words = split_words(texts, VISIBLE)
    text_indices = np.arange(len(texts))
    trigrams, trigram_counts = hash_ngrams(mix64(words.codes), words.counts, 3)
    unique_trigram_rows = (
        count_values(
            lengths_to_row_indices(trigram_counts) << 40
            | (trigrams >> 24).view(np.int64)
        )[0]
        >> 40
    )
    repeat_counts = trigram_counts - np.bincount(
        unique_trigram_rows, minlength=len(texts)
    )
    feature_groups = (
        hash_strings(words.vocabulary),
        mix64(hash_strings(_compute_token_shapes(words.vocabulary))),
        mix64(np.frexp(words.counts)[1]),
        np.zeros(1, np.uint64),
    )
    hashes, term_indices = np.unique(
        np.concatenate(feature_groups), return_inverse=True
    )
    token_terms, shape_terms, length_terms, repeat_term = np.split(
        term_indices, np.cumsum(list(map(len, feature_groups)))[:-1]
    )
    row_keys = lengths_to_row_indices(words.counts) << 32
    occurrences = (
        row_keys | token_terms[words.codes],
        row_keys | shape_terms[words.codes],
        (text_indices << 32 | length_terms)[words.counts > 0],
        lengths_to_row_indices(repeat_counts) << 32 | repeat_term,
    )
    packed_keys, counts = count_values(np.concatenate(occurrences))
    return hashes, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _build_tfidf_matrix(
    texts: pa.Array, terms: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Build one L2-normalized TF-IDF row per text over the sorted ``terms``, using ``sqrt(count) * idf``."""
    hashes, rows, term_indices, counts = _count_terms(texts)
    in_vocabulary = np.isin(hashes, terms)[term_indices]
    columns = np.searchsorted(terms, hashes)[term_indices]
    matrix = np.zeros((len(texts), len(terms)))
    matrix[rows[in_vocabulary], columns[in_vocabulary]] = np.sqrt(counts[in_vocabulary])
    return _l2_normalize_rows(matrix * idf)


class KNNClassifier(NamedTuple):
    """A k-nearest neighbours classifier over LSA embeddings.

    ``terms``, ``rarity`` (IDF) and ``projection`` define the embedding. ``vectors`` holds the labelled training
    embeddings, and ``weights`` the number of documents that each represents.
    """

    terms: np.ndarray
    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector, or as a zero vector if all its terms are out of vocabulary."""
        return _l2_normalize_rows(
            _build_tfidf_matrix(texts, self.terms, self.rarity) @ self.projection
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the fraction of each vector's nearest neighbours with label 1, weighted by exact cosine similarity."""
        similarities = (vectors @ self.vectors.T).astype(np.float32)
        kth_index = max(len(self.vectors) - self.neighbours, 0)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[
            :, kth_index : kth_index + 1
        ]
        rows, neighbour_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity, 1e-6)
        )
        votes = similarities[rows, neighbour_indices] * self.weights[neighbour_indices]
        positive_votes, total_votes = (
            np.bincount(rows, weights, len(vectors))
            for weights in (votes * self.labels[neighbour_indices], votes)
        )
        return positive_votes / np.maximum(total_votes, 1e-12)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the k-NN score for each text."""
        blocks = np.array_split(self.embed(texts), len(texts) // _MATMUL_BLOCK_ROWS + 1)
        return pa.array(np.concatenate(list(map(self.vote, blocks))))

    def score(self, text: Column) -> Column:
        """Return a column with the k-NN score of the full text. All ties with the k-th neighbour are included.

        Null texts, empty texts and texts with no similar training example score 0.
        """
        return predict_column(self, text, "double")


def fit_knn_classifier(
    sample: LabelledSample,
    max_terms: int = 1024,
    dimensions: int = 64,
    neighbours: int = 15,
) -> KNNClassifier:
    """Fit the classifier using a truncated SVD of the sample's TF-IDF matrix over its ``max_terms`` most common terms."""
    batches = split_into_model_batches(sample.texts)
    terms, doc_freqs = count_values(
        np.concatenate(
            [
                hashes[term_indices]
                for hashes, _, term_indices, _ in map(_count_terms, batches)
            ]
        )
    )
    top_indices = np.sort(np.argsort(-doc_freqs, kind="stable")[:max_terms])
    terms, idf = terms[top_indices], np.log1p(
        len(sample.texts) / doc_freqs[top_indices]
    )
    gram_matrix = sum(
        matrix.T @ matrix
        for matrix in (_build_tfidf_matrix(batch, terms, idf) for batch in batches)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    projection = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    model = KNNClassifier(
        terms, idf, projection, np.empty(0), sample.labels, sample.weights(), neighbours
    )
    return model._replace(vectors=np.vstack(list(map(model.embed, batches))))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    bytes_per_label: int = 10 << 20,
    **settings,
) -> KNNClassifier:
    """Train a quality classifier from ``labels`` (doc_id, label), where 1 means high quality.

    ``sample_labelled_texts`` draws the training sample within ``rows_per_label`` and ``bytes_per_label``, which also
    limit the broadcast size. Labels other than 0 and 1 are ignored, and duplicate texts count once. With no labelled
    texts, every score is 0. ``settings`` are passed to ``fit_knn_classifier``.
    """
    sample = sample_labelled_texts(
        docs, filter_binary_labels(labels), rows_per_label, bytes_per_label
    )
    return fit_knn_classifier(sample, **settings)


def score_quality(docs: DataFrame, model: KNNClassifier) -> DataFrame:
    """Return (doc_id, score) for every row, including duplicates and null ids. The score depends only on the text."""
    return docs.select("doc_id", model.score(col("text")).alias("score"))
