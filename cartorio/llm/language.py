"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is parsed greedily, left to right, into the longest phrases that occur in a language's reference text. The
phrase count times the log of the reference length estimates the cross entropy, and the language that minimizes it is
predicted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartorio.llm.arrays import (
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from cartorio.llm.training import LabelledSample, sample_labelled_texts, predict_column
from cartorio.llm.words import LETTERS

UNDETERMINED_LANGUAGE = "und"

# Texts are split into segments of this many bytes for vectorized parsing. Each segment starts a new phrase.
SEGMENT_BYTES = 256

# Normalized text never contains a zero byte, so it is safe to pad segments with it.
_PAD_BYTE = 0
_LETTER_OR_SPACE = np.where(LETTERS, np.arange(256), ord(" ")).astype(np.uint8)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the bytes and lengths."""
    data, offsets = get_string_buffers(pc.utf8_lower(texts))
    data = _LETTER_OR_SPACE.take(data)
    is_space = data == ord(" ")
    follows_space = np.concatenate([[False], is_space])
    follows_space[offsets] = False
    extra_spaces = np.flatnonzero(is_space & follows_space[:-1])
    return np.delete(data, extra_spaces), np.diff(
        offsets - np.searchsorted(extra_spaces, offsets)
    )


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions. Paths from state 0 match exactly the substrings of ``reference``."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def parsing_table(reference: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column mapping and a transition table that starts a new phrase on any missing transition.

    Column 0 represents bytes absent from the reference. The first rows, one per column, are the states in which
    a phrase has just started with that byte. Entries are row offsets into the flattened table.
    """
    transitions = build_suffix_automaton(reference)
    alphabet = sorted(transitions[0])
    width = len(alphabet) + 1
    byte_to_column = np.zeros(256, np.uint8)
    byte_to_column[alphabet] = range(1, width)
    states = [
        {},
        *(transitions[transitions[0][symbol]] for symbol in alphabet),
        *transitions,
    ]
    table = np.tile(np.arange(width, dtype=np.int32), (len(states), 1))
    edges = np.array(
        [
            (row, *transition)
            for row, state in enumerate(states)
            for transition in state.items()
        ],
        np.int32,
    )
    rows, symbols, targets = edges.reshape(-1, 3).T
    table[rows, byte_to_column[symbols]] = targets + width
    return byte_to_column, table * width


def split_into_segments(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded segment of ``SEGMENT_BYTES`` bytes per column, and each text's column offsets."""
    offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
    padded = np.full(offsets[-1] * SEGMENT_BYTES, _PAD_BYTE, np.uint8)
    padded[concat_ranges(offsets[:-1] * SEGMENT_BYTES, lengths)] = data
    return np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T), offsets


def count_phrases(
    segments: np.ndarray, byte_to_column: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Count the longest-match phrases in each segment. A byte absent from the reference counts as its own phrase."""
    states, phrase_counts = np.zeros((2, segments.shape[1]), np.int32)
    for symbols in segments:
        states = table.take(states + byte_to_column.take(symbols))
        phrase_counts += (states < table.shape[1] ** 2) & (symbols != _PAD_BYTE)
    return phrase_counts


class CrossParser(NamedTuple):
    """Language identification model: the sorted languages, each with its ``parsing_table`` and cost per phrase."""

    languages: list[str]
    parsers: list[tuple[np.ndarray, np.ndarray]]
    phrase_costs: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return (lang_pred, score), where score is the top softmax probability over negated normalized phrase counts."""
        language_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            segments, offsets = split_into_segments(
                *normalize_texts(texts.filter(has_letter))
            )
            phrase_counts = np.column_stack(
                [count_phrases(segments, *parser) for parser in self.parsers]
            )
            costs = row_sums(phrase_counts, offsets) * self.phrase_costs
            language_indices[has_letter] = costs.argmin(axis=1)
            scores[has_letter] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
            language_indices
        )
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def identify(self, text: Column) -> Column:
        """Return a (lang_pred, score) struct column for the full text. Ties go to the language that sorts first.

        Null texts and texts without letters get ``UNDETERMINED_LANGUAGE`` with score 0, as do all texts if the model
        has no languages.
        """
        return predict_column(self, text, "lang_pred string, score double")


def fit_cross_parser(sample: LabelledSample) -> CrossParser:
    """Fit a ``CrossParser``, concatenating each language's sample texts to form its reference text."""
    languages = sorted(set(sample.labels))
    references = []
    for language in languages:
        data, lengths = normalize_texts(sample.texts.filter(sample.labels == language))
        references.append(np.insert(data, np.cumsum(lengths), ord("\n")).tobytes())
    phrase_bits = np.log2(list(map(len, references)))
    return CrossParser(
        languages,
        list(map(parsing_table, references)),
        phrase_bits / phrase_bits.max(initial=1),
    )


def train_languages(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 1000,
    bytes_per_label: int = 96 << 10,
) -> CrossParser:
    """Train on language ``labels`` (doc_id, label), using ``sample_labelled_texts`` with the given per-label limits.

    The limits also bound the broadcast size, since an automaton has at most two states per byte of its reference.
    """
    string_labels = labels.select("doc_id", col("label").cast("string"))
    return fit_cross_parser(
        sample_labelled_texts(docs, string_labels, rows_per_label, bytes_per_label)
    )


def identify_languages(docs: DataFrame, model: CrossParser) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every row, including duplicates and null ids, based on the text alone."""
    return docs.select("doc_id", model.identify(col("text")).alias("found")).select(
        "doc_id", "found.*"
    )
