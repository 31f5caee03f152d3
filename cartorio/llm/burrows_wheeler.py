"""Find repeated windows in a text shard using its Burrows-Wheeler transform (BWT).

The LCP construction follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013). The shard is treated as a cyclic string, so no sentinel is needed.
"""

from __future__ import annotations

import numpy as np

from cartorio.llm.arrays import lengths_to_row_indices, concat_ranges, find_run_offsets


def _stable_sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of unsigned keys, and the sorted keys.

    Indices are packed into the keys when they fit, because sorting values is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & ((1 << index_bits) - 1)).view(np.int64), packed >> index_bits


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all rotations, sorted by at least their first ``depth`` bytes via prefix doubling."""
    keys = np.zeros(len(data), np.uint64)
    key_bits = 32
    prefix_length = 4
    for shift in range(prefix_length):
        keys = keys << 8 | np.roll(data, -shift)
    ranks = np.zeros(len(data), np.uint32)
    rank_bits = len(data).bit_length()
    while True:
        order, keys = _stable_sort_with_indices(keys, key_bits)
        is_new_key = keys[1:] != keys[:-1]
        if prefix_length >= depth or is_new_key.all():
            return order
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(is_new_key, dtype=np.uint32)
        keys = ranks.astype(np.uint64) << rank_bits | np.roll(ranks, -prefix_length)
        key_bits = 2 * rank_bits
        prefix_length = 2 * prefix_length


class _RunLengthBWT:
    """Run-length encoded BWT for backward search. Repeats produce long runs, so wide intervals are cheap to extend."""

    def __init__(self, last_column: np.ndarray) -> None:
        self.edges = find_run_offsets(last_column)
        lengths = np.diff(self.edges)
        self.run_at = lengths_to_row_indices(lengths)
        order, symbols = _stable_sort_with_indices(
            last_column[self.edges[:-1]].astype(np.uint64), 8
        )
        # LF mapping: prepending a run's symbol maps row i of that run to row i + shift.
        self.shift = np.empty_like(lengths)
        self.shift[order] = np.cumsum(lengths[order]) - self.edges[order + 1]
        is_same_symbol = symbols[1:] == symbols[:-1]
        self.next_alike = np.full_like(lengths, len(lengths))
        self.next_alike[order[:-1][is_same_symbol]] = order[1:][is_same_symbol]
        self.previous_alike = np.full_like(lengths, -1)
        self.previous_alike[order[1:][is_same_symbol]] = order[:-1][is_same_symbol]

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the disjoint row intervals of strings w to the sorted intervals of all left extensions cw that occur."""
        first_run = self.run_at[starts]
        last_run = self.run_at[ends - 1]
        runs = concat_ranges(first_run, last_run - first_run + 1)
        interval = lengths_to_row_indices(last_run - first_run + 1)
        is_start = self.previous_alike[runs] < first_run[interval]
        is_end = self.next_alike[runs] > last_run[interval]
        start_runs = runs[is_start]
        end_runs = runs[is_end]
        new_starts = (
            np.maximum(self.edges[start_runs], starts[interval[is_start]])
            + self.shift[start_runs]
        )
        new_ends = (
            np.minimum(self.edges[end_runs + 1], ends[interval[is_end]])
            + self.shift[end_runs]
        )
        return np.sort(new_starts), np.sort(new_ends)


def compute_lcp_array(last_column: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted rotation and its predecessor, capped at ``limit``.

    Iteration k processes intervals of strings of k + 1 bytes. The row after such an interval has an LCP of exactly k,
    unless an earlier iteration already set it. Only intervals that set a new LCP value are extended further.
    """
    bwt = _RunLengthBWT(last_column)
    size = len(last_column)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(limit):
        starts, ends = bwt.extend(starts, ends)
        is_unset = lcp[ends] == limit
        starts, ends = starts[is_unset], ends[is_unset]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions of ``length``-byte windows that occur more than once. No window crosses an offset."""
    suffixes = build_suffix_array(data, length)
    group_ids = np.cumsum(compute_lcp_array(data[suffixes - 1], length) < length)
    is_valid_start = np.zeros(len(data), bool)
    is_valid_start[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    ] = True
    is_window = is_valid_start[suffixes]
    suffixes = suffixes[is_window]
    group_ids = group_ids[is_window]
    return np.sort(suffixes[np.bincount(group_ids)[group_ids] > 1])
