"""Pack tokenized documents into training sequences using first-fit decreasing within hash-partitioned groups."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from cartorio.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    release_memory,
    chunk_by_text_bytes,
)
from cartorio.llm.corpus import get_document_texts
from cartorio.llm.tokenizing import BatchEncoder, get_token_id_dtype

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_ENCODE_CHUNK_BYTES = 32 << 20


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset in that bin. Items are placed longest first, with ties in input order.

    The bins are the leaves of a tournament tree. Each node stores the maximum free space in its subtree, so a single
    root-to-leaf traversal finds the first bin that fits.
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = lengths_to_row_indices(piece_counts)
    starts = concat_ranges(0, piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "token_ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize every document, append ``end_id``, and pack the tokens into sequences of at most ``sequence_length``.

    Returns one row per piece: (doc_id, start, length, doc_tokens, token_ids, sequence_id, offset), with token ids
    encoded as little-endian uint32. Documents are split only at multiples of ``sequence_length``. A seeded hash
    partitions the pieces into independently packed groups of about ``group_bytes`` of text, which avoids skew from
    large sources, duplicates or long documents.

    Documents are selected by ``get_document_texts``. An empty document becomes the single token ``end_id``, pieces of
    equal length are placed in (doc_id, start) order, and empty input returns no rows.
    """
    texts = get_document_texts(docs)
    n_groups = (
        texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // group_bytes + 1
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    shuffle_dtype = np.promote_types(
        get_token_id_dtype(tokenizer_json.value), np.min_scalar_type(end_id)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_by_text_bytes(batch["text"], _ENCODE_CHUNK_BYTES)
        ):
            release_memory()
            encoder = encoder or BatchEncoder(tokenizer_json.value)
            for chunk, token_ids, offsets in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(
                    token_ids.astype(shuffle_dtype), offsets[1:], end_id
                )
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    sequence_length,
                )
        del encoder
        release_memory()

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = pieces["length"].to_numpy()
        bins, offsets = first_fit_decreasing(lengths, sequence_length)
        token_ids = (
            get_string_buffers(pieces["token_ids"].combine_chunks())[0]
            .view(shuffle_dtype)
            .astype(TOKEN_ID_DTYPE)
        )
        return (
            pieces.drop_columns(["token_ids", "group"])
            .append_column(
                "token_ids", to_binary_array(token_ids, lengths_to_offsets(lengths))
            )
            .append_column("sequence_id", pa.array(bins * n_groups + key[0].as_py()))
            .append_column("offset", pa.array(offsets))
            .take(np.lexsort([offsets, bins]))
        )

    pieces = texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )
    grouped = pieces.withColumn(
        "group", pmod(xxhash64(lit(seed), "doc_id", "start"), lit(n_groups))
    )
    return grouped.groupBy("group").applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, doc_ids, offsets, token_ids), padded to ``sequence_length``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        token_ids,
        sequence_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            padded_ids.alias("token_ids"),
        )
    )
