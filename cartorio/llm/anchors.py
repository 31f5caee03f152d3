"""Select content-defined anchors using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is the minimum hash of its k-grams. Identical windows have the same anchor regardless of
position, and adjacent windows usually share one, so a few anchors represent all windows of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cartorio.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_offsets,
)

# Sentinel ``sightings`` value for a run whose windows are known duplicates and need no further comparison.
KNOWN_DUPLICATE = 0


class AnchorRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows that share an anchor, each starting at offset ``first`` in its text.

    ``sightings`` is the number of occurrences of the anchor's k-gram in the run, capped at 2.
    """

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. Each step combines the hashes of two possibly overlapping halves."""
    span = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(
        np.uint64
    )
    while True:
        hashes *= GOLDEN_RATIO
        hashes ^= hashes >> 29
        if span == length:
            return hashes
        step = min(span, length - span)
        hashes = hashes[:-step] * GOLDEN_RATIO + hashes[step:]
        span = span + step


def compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, kgrams_per_window: int
) -> AnchorRuns:
    """Group sliding windows of ``window_size`` bytes into runs by anchor. Each text must be at least one window long.

    Each anchor is selected from ``kgrams_per_window`` k-grams. Runs are capped at ``2 * window_size`` windows.
    """
    hashes = _hash_substrings(data, window_size - kgrams_per_window + 1)
    anchors = _sliding_minimum(hashes, kgrams_per_window)
    ends = offsets[1:] - window_size + 1
    boundaries = np.unique(
        np.concatenate([find_run_offsets(anchors), offsets[:-1], ends])
    )
    split_counts = -(-np.diff(boundaries) // (2 * window_size))
    starts = np.repeat(boundaries[:-1], split_counts) + 2 * window_size * concat_ranges(
        0, split_counts
    )
    window_counts = np.diff(starts, append=boundaries[-1])
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < ends[text_indices]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    text_indices = text_indices[in_bounds]

    kgram_counts = window_counts + kgrams_per_window - 1
    is_anchor = hashes[concat_ranges(starts, kgram_counts)] == np.repeat(
        anchors[starts], kgram_counts
    )
    occurrences = np.diff(
        np.searchsorted(np.flatnonzero(is_anchor), lengths_to_offsets(kgram_counts))
    ).clip(max=2)
    return AnchorRuns(
        text_indices,
        starts - offsets[text_indices],
        window_counts,
        anchors[starts].view(np.int64),
        occurrences,
    )


def deduplicate_runs(
    runs: AnchorRuns, data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Deduplicate byte-identical runs, keeping the first, and append ``KNOWN_DUPLICATE`` runs covering all copies."""
    raw_bytes, first_seen = data.tobytes(), {}
    starts = offsets[runs.text] + runs.first
    byte_ranges = enumerate(
        zip(starts.tolist(), (starts + runs.windows + window_size - 1).tolist())
    )
    canonical_ids = np.array(
        [
            first_seen.setdefault(raw_bytes[start:end], run_id)
            for run_id, (start, end) in byte_ranges
        ]
    )
    duplicate_ids = np.flatnonzero(np.bincount(canonical_ids)[canonical_ids] > 1)
    merged_offsets = find_run_offsets(
        duplicate_ids - np.arange(len(duplicate_ids)), runs.text[duplicate_ids]
    )
    duplicate_runs = AnchorRuns(
        *(column[duplicate_ids[merged_offsets[:-1]]] for column in runs)
    )._replace(
        windows=row_sums(runs.windows[duplicate_ids], merged_offsets),
        sightings=np.full(len(merged_offsets) - 1, KNOWN_DUPLICATE),
    )
    return AnchorRuns(
        *(
            np.append(column[list(first_seen.values())], extra)
            for column, extra in zip(runs, duplicate_runs)
        )
    )
