"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartorio.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    row_sums,
    chunk_by_text_bytes,
)

_CHUNK_BYTES = 1 << 20
_WORDS_PER_CALL = 64

# Bytes that never start a whitespace character in UTF-8.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)

# The pre-tokenizer regex splits only at whitespace and between letters, digits and punctuation. These splits can be
# inferred from a word's bytes unless it has an apostrophe or non-ASCII other than these Latin, Cyrillic and Han letters.
_NEEDS_SPLITTING_REGEX = r"'|[^\x00-\x7F\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}\x{4E00}-\x{9FA5}]"
_UNSPLIT_BYTE_CLASSES = (
    [*string.ascii_letters.encode(), *range(128, 256)],
    string.digits.encode(),
    string.punctuation.encode(),
)

# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def get_token_id_dtype(tokenizer_json: str) -> np.dtype:
    """Return the smallest unsigned integer dtype that fits every token id."""
    return np.min_scalar_type(
        max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether the tokenizer is byte-level and always starts a token at a space before a visible character."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model.get("type") == "BPE"
        and not model.get("ignore_merges")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            or not token["content"].isascii()
            for token in config["added_tokens"]
        )
    )


def _find_cross_boundary_pairs(model: dict) -> np.ndarray:
    """Build a lookup table of byte pairs that are adjacent in some token but may be split by the pre-tokenizer."""
    is_printable = np.isin(np.arange(256), _PRINTABLE_BYTES)
    byte_to_symbol = np.where(
        is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
    )
    unknown_symbol = byte_to_symbol.max() + 1
    vocab_symbols = np.minimum(
        np.frombuffer(" ".join(model["vocab"]).encode("utf-32-le"), "<u4"),
        unknown_symbol,
    )
    in_token = np.zeros((unknown_symbol + 1, unknown_symbol + 1), bool)
    in_token[vocab_symbols[:-1], vocab_symbols[1:]] = True
    cross_boundary_pairs = in_token[np.ix_(byte_to_symbol, byte_to_symbol)]
    for byte_class in _UNSPLIT_BYTE_CLASSES:
        cross_boundary_pairs[np.ix_([ord(" "), *byte_class], [*byte_class])] = False
    return cross_boundary_pairs


def _needs_splitting(words: pa.Array, cross_boundary_pairs: np.ndarray) -> np.ndarray:
    """Flag words whose token ids may depend on the pre-tokenizer regex, alone or when followed by another word."""
    data, offsets = get_string_buffers(words)
    next_bytes = np.roll(data, -1)
    next_bytes[offsets[1:] - 1] = ord(" ")
    is_ambiguous = pc.match_substring_regex(
        words.cast(pa.string()), _NEEDS_SPLITTING_REGEX
    ).to_numpy(zero_copy_only=False)
    return is_ambiguous | row_sums(cross_boundary_pairs[data, next_bytes], offsets)


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` that flags each space before a visible character."""
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[spaces] = _IS_NON_SPACE_LEAD_BYTE[data[1:][spaces]]
    return is_word_start


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each word, preserving every byte. Return the words and each text's word offsets."""
    data, text_offsets = get_string_buffers(texts)
    is_boundary = _mark_word_starts(data)
    is_boundary[text_offsets] = True
    # The last byte of a text does not start a word, regardless of how the next text begins.
    is_boundary[text_offsets[1:][np.diff(text_offsets) > 1] - 1] = False
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _deduplicate_words(
    chunks: Iterable[pa.Array],
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct words across all chunks, plus each chunk's indices into them and per-text word offsets."""
    split_chunks = list(map(_split_into_words, chunks))
    distinct = pa.concat_arrays(
        [words.dictionary for words, _ in split_chunks]
    ).dictionary_encode()
    global_indices = distinct.indices.to_numpy()
    chunk_starts = lengths_to_offsets(
        [len(words.dictionary) for words, _ in split_chunks]
    )
    encoded_chunks = [
        (global_indices[start:][words.indices.to_numpy()], word_offsets)
        for (words, word_offsets), start in zip(split_chunks, chunk_starts)
    ]
    return distinct.dictionary, encoded_chunks


class BatchEncoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer encodes words independently, so each distinct word in a batch is encoded only once. The
    pre-tokenizer regex costs more than the BPE merges, so it is skipped wherever no token could span one of its splits.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core, so extra threads would only use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.bridging = (
            _find_cross_boundary_pairs(config["model"])
            if _encodes_word_by_word(config)
            else None
        )
        del config
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (slice of ``texts``, token ids, per-text offsets into the ids) for each chunk."""
        chunks = list(chunk_by_text_bytes(texts, _CHUNK_BYTES))
        if self.bridging is None:
            yield from ((chunk, *self._encode_each(texts[chunk])) for chunk in chunks)
            return
        words, encoded_chunks = _deduplicate_words(texts[chunk] for chunk in chunks)
        release_memory()
        ids, starts, counts = self._encode_words(words)
        for chunk, (codes, word_offsets) in zip(chunks, encoded_chunks):
            lengths = counts.take(codes)
            yield chunk, ids.take(
                concat_ranges(starts.take(codes), lengths)
            ), lengths_to_offsets(lengths)[word_offsets]

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(list(map(len, id_lists)))

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words, with each word's start offset and token count."""
        ids, (starts, counts), total = (
            [np.empty(0, np.uint32)],
            np.zeros((2, len(words)), np.int32),
            0,
        )
        for chunk in chunk_by_text_bytes(words, _CHUNK_BYTES // 16):
            needs_splitting = _needs_splitting(words[chunk], self.bridging)
            for use_regex in np.unique(needs_splitting).tolist():
                word_indices = chunk.start + np.flatnonzero(
                    needs_splitting == use_regex
                )
                token_ids, offsets = self._encode_together(
                    words.take(word_indices), use_regex
                )
                starts[word_indices], counts[word_indices] = total + offsets[
                    :-1
                ], np.diff(offsets)
                ids.append(token_ids)
                total += len(token_ids)
        return np.concatenate(ids), starts, counts

    def _encode_together(
        self, words: pa.Array, use_regex: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words to reduce overhead, then recover per-word offsets from token byte lengths."""
        data, offsets = get_string_buffers(words)
        can_concatenate = _mark_word_starts(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        can_concatenate[::_WORDS_PER_CALL] = False
        self.tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=use_regex
        )
        ids = self._encode_each(to_binary_array(data, offsets[~can_concatenate]))[0]
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
