"""Word n-gram sets and MinHash LSH band hashes for a batch of texts."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartorio.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_run_offsets,
)
from cartorio.llm.words import hash_ngrams, hash_strings, split_words


class LSHBanding(NamedTuple):
    """A MinHash signature layout of ``bands`` x ``rows``. Two sets are a candidate pair if any full band matches."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LSHBanding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one hash per set and band. All sets must be non-empty."""
        ngrams_uint32 = ngrams.astype(np.uint32)
        permuted = np.empty_like(ngrams_uint32)
        seeds = mix64(np.arange(self.bands * self.rows)).reshape(self.bands, self.rows)
        hashes = np.repeat(seeds[:, :1], len(offsets) - 1, axis=1)
        for (band, _), seed in np.ndenumerate(seeds):
            np.multiply(ngrams_uint32, seed.astype(np.uint32) | 1, out=permuted)
            permuted += (seed >> 32).astype(np.uint32)
            hashes[band] = hashes[band] * GOLDEN_RATIO + np.minimum.reduceat(
                permuted, offsets[:-1]
            )
        return hashes.T


def compute_ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, and the per-text offsets.

    Case and ASCII punctuation are ignored. A text with fewer than ``n`` words produces a single n-gram. A text with
    no words is hashed as a whole, so it only matches identical texts.
    """
    words = split_words(pc.utf8_lower(texts))
    ngrams, counts = hash_ngrams(
        hash_strings(words.vocabulary)[words.codes], words.counts, n
    )
    offsets = lengths_to_offsets(counts)
    rows_without_words = np.flatnonzero(words.counts == 0)
    ngrams[offsets[rows_without_words]] = hash_strings(texts.take(rows_without_words))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        ngrams[start:end].sort()
    unique_indices = find_run_offsets(ngrams, lengths_to_row_indices(counts))[:-1]
    return ngrams[unique_indices], np.searchsorted(unique_indices, offsets)
