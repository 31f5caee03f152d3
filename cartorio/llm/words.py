"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartorio.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    get_string_buffers,
    mix64,
    concat_ranges,
    row_sums,
)


def build_byte_mask(ascii_chars: str) -> np.ndarray:
    """Build a byte lookup table that is true for ``ascii_chars`` and for all non-ASCII bytes."""
    return np.array([byte > 127 or chr(byte) in ascii_chars for byte in range(256)])


LETTERS = build_byte_mask(string.ascii_letters)
ALPHANUMERIC = build_byte_mask(string.ascii_letters + string.digits)
VISIBLE = build_byte_mask(string.ascii_letters + string.digits + string.punctuation)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray = ALPHANUMERIC
) -> TokenizedTexts:
    """Split non-null texts into words, defined as maximal runs of the bytes in ``word_byte_mask``."""
    data, text_offsets = get_string_buffers(texts)
    is_word_byte = np.frombuffer(
        data.tobytes().translate(word_byte_mask.tobytes()), bool
    )
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[text_offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_data = data[is_word_byte]
    words = to_binary_array(
        word_data,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = get_string_buffers(strings)
    return mix64(
        row_sums(mix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets)
    )


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and the n-gram count per text. A text with fewer than ``n`` words is one n-gram."""
    padded_lengths = np.maximum(word_counts, n)
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    ngram_hashes = padded
    for shift in range(1, n):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO + padded[shift:]
    return (
        mix64(ngram_hashes[concat_ranges(starts, padded_lengths - n + 1)]),
        padded_lengths - n + 1,
    )
