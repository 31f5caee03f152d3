import json
import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartorio.llm import queries
from cartorio.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from cartorio.llm.tokenizing import BatchEncoder
from tests.llm.samples import texts_by_id, documents, generate_text, with_edge_case_rows

SPACES = (
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
    "\x1c",
)
EDGE_CASE_FRAGMENTS = (
    *SPACES,
    "a",
    "é",
    "'s",
    "'",
    "1",
    "!",
    "日",
    "😀",
    "<|endoftext|>",
    "æ",
    "×",
    "…",
    ".",
    "я",
    "t",
    "\x7f",
)


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers(name):
    return Tokenizer.from_file(tokenizer_path(name)), BatchEncoder(
        Path(tokenizer_path(name)).read_text()
    )


def encode_text(text, name=queries.TOKENIZER_FILE):
    return tokenizers(name)[0].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_batch_encoding_matches_per_text_encoding(name, texts):
    batches = tokenizers(name)[1].encode(pa.array(texts))
    actual = [
        ids[start:end].tolist()
        for _, ids, offsets in batches
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [encode_text(text, name) for text in texts]


def test_merges_do_not_cross_pretokenizer_boundaries():
    config = json.loads(Path(tokenizer_path()).read_text())
    config["added_tokens"], model = [], config["model"]
    # Synthetic BPE merges; Ġ encodes a space and Ċ a line feed.
    for pair in (["a", "."], ["1", "a"], ["b", "Ġ"], [".", "Ċ"], ["Ċ", "c"]):
        model["vocab"]["".join(pair)] = len(model["vocab"])
        model["merges"].insert(0, pair)
    text = "so a. 1a b c d.\ne x\nc, plain words!"
    config = json.dumps(config)
    ((_, ids, _),) = BatchEncoder(config).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(config).encode(text).ids


@settings(database=None)
@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_usage, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        first_bin = next(
            bin_index
            for bin_index, used in enumerate(bin_usage)
            if used + lengths[item] <= 10
        )
        expected[item] = (first_bin, bin_usage[first_bin])
        bin_usage[first_bin] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, np.int64), 10))))
        == expected
    )


def test_every_token_is_packed_once_without_gaps(spark):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(60), "cc") for _ in range(400)),
            generate_text(rng, 30_000),
            "tie",
            "tie",
        ]
    )
    packed_df = pack_documents(
        documents(spark, rows),
        tokenizer_path(),
        1,
        sequence_length=64,
        group_bytes=100_000,
    )
    pieces = packed_df.collect()

    docs = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(docs[piece.doc_id])
        docs[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert docs == {
        doc_id: [*encode_text(text), 1] for doc_id, text in texts_by_id(rows).items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            len(sequences[piece.sequence_id]),
            len(docs[piece.doc_id]),
        )
        sequences[piece.sequence_id] += docs[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
    assert sum(map(len, sequences.values())) > 0.99 * 64 * len(sequences)

    assembled = assemble_sequences(packed_df, 64, pad_id=7).collect()
    padded = {
        sequence_id: ids + [7] * (64 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assembled
    } == padded


def test_empty_input_produces_no_pieces(spark):
    assert pack_documents(documents(spark, []), tokenizer_path(), 1).count() == 0


def test_packed_pieces_reports_token_id_checksums(spark, small_dir):
    ids_by_doc = {
        row.doc_id: [*encode_text(row.text), 1]
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.offset + piece.length <= 2048
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
