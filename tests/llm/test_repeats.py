import hashlib
import random
import re
import string
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartorio.llm import queries
from cartorio.llm.anchors import compute_anchor_runs
from cartorio.llm.arrays import get_string_buffers
from cartorio.llm.burrows_wheeler import (
    compute_lcp_array,
    find_repeated_windows,
    build_suffix_array,
)
from cartorio.llm.repeats import kept_bytes, kept_text, find_repeated_spans
from cartorio.sources.tables import literal_table
from tests.llm.samples import (
    texts_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
    with_word_changed,
)
from tests.support.compare import assert_rows


def windows(data, length):
    return [data[start : start + length] for start in range(len(data) - length + 1)]


def brute_force_repeated_spans(texts, length):
    window_counts = Counter(
        window for text in texts.values() for window in windows(text.encode(), length)
    )
    spans = {}
    for doc_id, text in texts.items():
        covered = bytearray(len(text.encode()))
        for start, window in enumerate(windows(text.encode(), length)):
            if window_counts[window] > 1:
                covered[start : start + length] = b"x" * length
        spans[doc_id] = [run.span() for run in re.finditer(b"x+", covered)]
    return spans


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=60), st.integers(1, 12))
def test_lcp_array_matches_sorted_rotations(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    suffixes = build_suffix_array(data, limit)
    rotations = [(text[start:] + text * limit)[:limit] for start in suffixes]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert compute_lcp_array(data[suffixes - 1], limit).tolist() == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=1, max_size=25), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_windows_do_not_cross_document_boundaries(texts, length):
    data, offsets = get_string_buffers(pa.array(texts))
    windows_by_pos = dict(
        pair
        for text, offset in zip(texts, offsets)
        for pair in enumerate(windows(text, length), offset)
    )
    window_counts = Counter(windows_by_pos.values())
    assert find_repeated_windows(data, offsets, length).tolist() == [
        pos for pos in windows_by_pos if window_counts[windows_by_pos[pos]] > 1
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=12, max_size=70), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_duplicate_windows_share_a_repeated_anchor(texts, anchor_range):
    window_anchors, anchor_counts = [], Counter()
    for text_index, start, count, anchor, occurrences in zip(
        *compute_anchor_runs(*get_string_buffers(pa.array(texts)), 12, anchor_range)
    ):
        window_anchors += [
            (window, anchor)
            for window in windows(texts[text_index], 12)[start : start + count]
        ]
        anchor_counts[anchor] += occurrences
    assert [window for window, _ in window_anchors] == [
        window for text in texts for window in windows(text, 12)
    ]
    assert len(set(window_anchors)) == len(dict(window_anchors))
    assert all(
        anchor_counts[anchor] > 1
        for (_, anchor), count in Counter(window_anchors).items()
        if count > 1
    )


def test_repeated_spans_match_brute_force(spark, is_large):
    rng = random.Random(10)
    limits = {"max_sightings": 3, "shard_bytes": 2000} if is_large else {}
    passage = generate_text(rng, 30, "bb")
    article = generate_text(rng, 100, "dd")
    exact_window = string.printable[:40]
    texts = [
        *(
            f"{generate_text(rng, rng.randrange(12))} {passage} {generate_text(rng, rng.randrange(12))}"
            for _ in range(40)
        ),
        *(with_word_changed(rng, article, changes) for changes in (0, 0, 1, 8)),
        *(
            f"{generate_text(rng, 25_000)} {passage[:90]}",
            "a" * 70_000,
            "a" * 40,
            "b" * 40,
            "c" * 41,
            "ha " * 50,
        ),
        *(
            f"<{exact_window}>",
            f"({exact_window})",
            f"[{exact_window[:39]}]",
            exact_window[:20],
            exact_window[20:],
        ),
    ]
    rows = with_edge_case_rows(texts)
    span_rows = find_repeated_spans(documents(spark, rows), 40, **limits).collect()
    actual = {row.doc_id: list(map(tuple, row.spans)) for row in span_rows}
    assert actual == {
        doc_id: spans
        for doc_id, spans in brute_force_repeated_spans(texts_by_id(rows), 40).items()
        if spans
    }


def test_empty_input_produces_no_spans(spark):
    assert find_repeated_spans(documents(spark, [])).count() == 0


def test_span_removal_keeps_exact_bytes_or_whole_characters(spark):
    rows = [("aébüc", [{"start": 2, "end": 5}]), ("as is", None), (None, None)]
    spans_df = literal_table(
        spark, rows, "text string, spans array<struct<start: bigint, end: bigint>>"
    )
    result_df = spans_df.select(
        *(
            remove_spans(col("text"), col("spans"))
            for remove_spans in (kept_bytes, kept_text)
        )
    )
    assert list(map(tuple, result_df.collect())) == [
        (b"a\xc3\xbcc", "ac"),
        (b"as is", "as is"),
        (None, None),
    ]


def test_removed_repeats_reports_hash_of_remaining_bytes(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for doc_id, spans in brute_force_repeated_spans(texts, 400).items():
        data = remaining = texts[doc_id].encode()
        for start, end in reversed(spans):
            remaining = remaining[:start] + remaining[end:]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_rows(queries.removed_repeats(spark, small_dir), expected)
