"""Exact substring deduplication of a corpus, following Lee et al. (2022).

A suffix array over the whole corpus would not fit on one machine. Identical windows have identical ``anchors``, so
only the *excerpts* whose anchor occurs more than once need to be shuffled into shards of bounded size. The
Burrows-Wheeler transform of each shard then identifies the repeated windows.

Skewed anchors that are too frequent for one shard are refined instead. Their identical excerpts are deduplicated to
one that counts as two occurrences, and the rest are re-anchored on longer substrings, and finally on whole windows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    shiftleft,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from cartorio.llm.anchors import (
    KNOWN_DUPLICATE,
    AnchorRuns,
    compute_anchor_runs,
    deduplicate_runs,
)
from cartorio.llm.arrays import (
    get_string_buffers,
    chunk_by_size,
    find_run_offsets,
    chunk_by_text_bytes,
)
from cartorio.llm.burrows_wheeler import find_repeated_windows
from cartorio.llm.corpus import get_document_texts
from cartorio.llm.words import VISIBLE
from cartorio.operators.joins import broadcast_if_small, lookup_join, union_all
from cartorio.storage import Save, materialize, saved_steps

_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
_POSITION_COLUMNS = ("doc_id", "start")
_WINDOWS_PER_SLICE = 1 << 16
_CHUNK_BYTES = 1 << 16
_RUNS_PER_BATCH = 1 << 16
_PASSAGES_PER_BATCH = 1 << 13

# Approximate number of adjacent anchors that share a group, and therefore a shard.
_ANCHORS_PER_GROUP = 24


def _slice_texts(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded excerpts (doc_id, start, data) that overlap so each window lies in exactly one."""
    binary_df = texts.select("doc_id", col("text").cast("binary").alias("data")).filter(
        F.length("data") >= length
    )
    starts = explode(
        sequence(lit(0), F.length("data") - length, lit(_WINDOWS_PER_SLICE))
    )
    excerpt = substring("data", col("start") + 1, _WINDOWS_PER_SLICE + length - 1)
    return binary_df.withColumn("start", starts).select(
        "doc_id", col("start").cast("bigint"), excerpt.alias("data")
    )


def _extract_anchor_runs(
    excerpts: DataFrame, length: int, ngrams_per_window: int, fold: bool
) -> DataFrame:
    """Apply ``compute_anchor_runs`` to the excerpts.

    ``fold`` deduplicates the runs, which pays off for frequent anchors because their excerpts are very similar.
    """

    def compute_runs(texts: pa.Array) -> AnchorRuns:
        chunk_runs = []
        for chunk in chunk_by_text_bytes(texts, _CHUNK_BYTES):
            runs = compute_anchor_runs(
                *get_string_buffers(texts[chunk]), length, ngrams_per_window
            )
            chunk_runs.append(runs._replace(text=runs.text + chunk.start))
        runs = AnchorRuns(*map(np.concatenate, zip(*chunk_runs)))
        return (
            deduplicate_runs(runs, *get_string_buffers(texts), length) if fold else runs
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                pc.binary_length(batch["data"]).to_numpy() - length + ngrams_per_window,
                _RUNS_PER_BATCH * ngrams_per_window,
            ):
                text_indices, *columns = compute_runs(batch["data"][chunk])
                positions = batch[chunk].select(_POSITION_COLUMNS).take(text_indices)
                yield pa.record_batch(
                    [*positions.columns, *columns],
                    [*_POSITION_COLUMNS, *AnchorRuns._fields[1:]],
                )

    return excerpts.select(*_POSITION_COLUMNS, "data").mapInArrow(
        process_batches,
        "doc_id bigint, start bigint, first bigint, windows bigint, anchor bigint, sightings bigint",
    )


def _find_candidate_excerpts(
    excerpts: DataFrame,
    runs: DataFrame,
    length: int,
    ngrams_per_window: int,
    max_sightings: int,
    save: Save,
) -> DataFrame:
    """Return the parts of ``excerpts`` whose anchor occurs more than once. Equal anchors share a ``group``.

    An anchor's group is derived from the position of one of its occurrences, so the anchors of a duplicated passage
    share a group and their runs can be merged again. An anchor flagged ``is_frequent`` gets its own group.
    """
    offset_bucket = floor(
        col("first") / (_ANCHORS_PER_GROUP * (ngrams_per_window + 1) // 2)
    )
    position_key = shiftleft(xxhash64(*_POSITION_COLUMNS), 16).bitwiseOR(offset_bucket)
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("sightings").alias("seen"), F.min(position_key).alias("place")
    )
    is_frequent = col("seen") > max_sightings
    group = when(is_frequent, col("anchor")).otherwise(col("place"))
    repeated_anchors = anchor_stats.filter(col("seen") > 1).select(
        "anchor", is_frequent.alias("is_frequent"), group.alias("group")
    )

    group_cols = [*_POSITION_COLUMNS, "group", "is_frequent"]
    gap = (
        col("first")
        + col("windows")
        - F.sum("windows").over(Window.partitionBy(*group_cols).orderBy("first"))
    )
    grouped_runs = (
        lookup_join(
            runs, save(repeated_anchors), ["anchor"], [*_POSITION_COLUMNS, "first"]
        )
        .withColumn("gap", gap)
        .groupBy(*group_cols, "gap")
    )
    merged_runs = save(
        grouped_runs.agg(
            F.min("first").alias("first"), F.sum("windows").alias("windows")
        ).drop("gap")
    )
    data = substring(
        "data",
        (col("first") + 1).cast("int"),
        (col("windows") + length - 1).cast("int"),
    )
    return (
        excerpts.select(*_POSITION_COLUMNS, "data")
        .join(broadcast_if_small(merged_runs), list(_POSITION_COLUMNS))
        .select(
            "doc_id",
            (col("start") + col("first")).alias("start"),
            (col("windows") + length - 1).alias("size"),
            data.alias("data"),
            "group",
            "is_frequent",
        )
    )


def _deduplicate_excerpts(
    excerpts: DataFrame, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Return the excerpts deduplicated by content, and the spans of all duplicated ones, whose windows all repeat."""
    hashed_df = excerpts.withColumn("digest", unhex(sha2("data", 256)))
    first_excerpt = F.min(struct(*excerpts.columns)).alias("one")
    distinct_df = save(
        hashed_df.groupBy("digest").agg(first_excerpt, count("*").alias("copies"))
    )
    duplicates_df = lookup_join(
        hashed_df.drop("data"),
        distinct_df.filter(col("copies") > 1).select("digest"),
        ["digest"],
        _POSITION_COLUMNS,
    )
    return distinct_df.select("one.*"), duplicates_df.select(
        *_POSITION_COLUMNS, (col("start") + col("size")).alias("end")
    )


def _search_shards(excerpts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Hash-partition the excerpts into shards by group and return the spans of the repeated windows."""

    def search_shard(shard: pa.Table) -> pa.Table:
        data, offsets = get_string_buffers(shard["data"].combine_chunks())
        windows = find_repeated_windows(data, offsets, length)
        rows = np.searchsorted(offsets, windows, "right") - 1
        run_offsets = find_run_offsets(windows - np.arange(len(windows)), rows)
        rows = rows[run_offsets[:-1]]
        first_windows = windows[run_offsets[:-1]]
        last_windows = windows[run_offsets[1:] - 1]
        shift = shard["start"].to_numpy()[rows] - offsets[rows]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(rows),
                "start": first_windows + shift,
                "end": last_windows + shift + length,
            }
        )

    num_shards = (excerpts.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    sharded_df = excerpts.select(
        *_POSITION_COLUMNS,
        "data",
        pmod(xxhash64("group"), lit(num_shards)).alias("shard"),
    )
    return sharded_df.groupBy("shard").applyInArrow(search_shard, _SPAN_SCHEMA)


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("opens", col("start") > prev_max_end).withColumn(
        "run", count_if("opens").over(doc_window)
    )
    merged_spans = with_run_ids.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = 400,
    max_sightings: int = 256,
    shard_bytes: int = 1 << 18,
) -> DataFrame:
    """Find the byte ranges covered by substrings of ``min_length`` UTF-8 bytes that occur more than once.

    Returns (doc_id, spans) for documents with repeats. Spans are maximal, sorted (start, end) ranges with an
    exclusive end. Every occurrence counts, including overlapping ones and those within one document, but none crosses
    a document boundary. ``max_sightings`` and ``shard_bytes`` limit the work per task and never affect the result.

    Documents are read with ``get_document_texts``. Null, empty and short texts have no spans, long texts are searched
    in full, and empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    max_ngrams = min_length - max(min_length // 6, 1) + 1
    start = col("start") + col("first")
    is_known_duplicate = col("sightings") == KNOWN_DUPLICATE
    end = start + col("windows") + min_length - 1
    with saved_steps(docs.sparkSession) as save:
        pending, shard_inputs, spans = (
            _slice_texts(get_document_texts(docs), min_length),
            [],
            [],
        )
        for ngrams_per_window in sorted(
            {max_ngrams, math.isqrt(max_ngrams), 1}, reverse=True
        ):
            runs = save(
                _extract_anchor_runs(
                    pending,
                    min_length,
                    ngrams_per_window,
                    fold=ngrams_per_window < max_ngrams,
                )
            )
            spans.append(
                runs.filter(is_known_duplicate).select(
                    "doc_id", start.alias("start"), end.alias("end")
                )
            )
            candidates = save(
                _find_candidate_excerpts(
                    pending,
                    runs.filter(~is_known_duplicate),
                    min_length,
                    ngrams_per_window,
                    max_sightings,
                    save,
                )
            )
            shard_inputs.append(candidates.filter(~col("is_frequent")))
            pending = candidates.filter("is_frequent")
            if pending.isEmpty():
                break
            pending, duplicate_spans = _deduplicate_excerpts(pending, save)
            spans.append(duplicate_spans)
        spans.append(
            _search_shards(union_all([*shard_inputs, pending]), min_length, shard_bytes)
        )
        return materialize(_merge_spans(union_all(spans)))


def _iter_word_windows(
    data: np.ndarray, num_words: int, length: int
) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) of each window of ``num_words`` words that is shorter than ``length`` bytes."""
    boundaries = np.flatnonzero(np.diff(VISIBLE[data], prepend=False, append=False))
    ends = boundaries[2 * num_words - 1 :: 2]
    starts = boundaries[: 2 * len(ends) : 2]
    is_short = ends - starts < length
    return zip(starts[is_short].tolist(), ends[is_short].tolist())


def _hash_short_passages(texts: DataFrame, num_words: int, length: int) -> DataFrame:
    """Return (doc_id, start, end, digest) for each window that ``_iter_word_windows`` finds in the texts."""

    def iter_passages(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, bytes]]:
        data, offsets = get_string_buffers(batch["text"])
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), np.split(data, offsets[1:-1])
        ):
            for start, end in _iter_word_windows(text, num_words, length):
                yield doc_id, start, end, hashlib.blake2b(
                    text[start:end], digest_size=16
                ).digest()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(iter_passages(batch), _PASSAGES_PER_BATCH):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*rows)],
                    [*_POSITION_COLUMNS, "end", "digest"],
                )

    return texts.mapInArrow(process_batches, f"{_SPAN_SCHEMA}, digest binary")


def repeated_passages(docs: DataFrame, min_length: int, min_words: int) -> DataFrame:
    """Extend ``find_repeated_spans`` with every repeated sequence of ``min_words`` words, regardless of byte length.

    Words are maximal runs of visible characters, and sequences match if their bytes are identical. Only sequences
    too short for ``find_repeated_spans`` are compared here, using a 128-bit digest.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    long_spans = find_repeated_spans(docs, min_length).select("doc_id", inline("spans"))
    with saved_steps(docs.sparkSession) as save:
        passages = save(
            _hash_short_passages(get_document_texts(docs), min_words, min_length)
        )
        repeated_digests = save(
            passages.groupBy("digest").count().filter(col("count") > 1).select("digest")
        )
        short_spans = lookup_join(
            passages, repeated_digests, ["digest"], _POSITION_COLUMNS
        ).select(*_POSITION_COLUMNS, "end")
        return materialize(_merge_spans(union_all([long_spans, short_spans])))


def _remove_spans(
    text: Column, spans: Column, join_segments: Callable[[list[bytes]], bytes]
) -> Column:
    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = []
        for data, text_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            boundaries = [
                0,
                *(offset for span in text_spans or () for offset in span.values()),
                None,
            ]
            cleaned_texts.append(
                data
                and join_segments(
                    [
                        data[start:end]
                        for start, end in zip(boundaries[::2], boundaries[1::2])
                    ]
                )
            )
        return pa.array(cleaned_texts, pa.binary())

    # Avoid sending texts without spans to the Python worker.
    data = text.cast("binary")
    return coalesce(
        arrow_udf(strip_spans, "binary")(when(spans.isNotNull(), data), spans), data
    )


def kept_bytes(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which may be null."""
    return _remove_spans(text, spans, b"".join)


def kept_text(text: Column, spans: Column) -> Column:
    """Return ``kept_bytes`` as valid UTF-8, also dropping any character that a span only partly covers."""
    return _remove_spans(
        text,
        spans,
        lambda segments: "".join(
            segment.decode(errors="ignore") for segment in segments
        ).encode(),
    ).cast("string")
