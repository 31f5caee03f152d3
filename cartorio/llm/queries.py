"""Summary reports that run each operator on its full table in ``data_dir`` with the production settings."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartorio.llm.chat import TAGGED_TEMPLATE, parse_tagged
from cartorio.llm.corpus import get_document_texts, in_fold, read_corpus_table
from cartorio.llm.decontamination import find_contamination
from cartorio.llm.jaccard import jaccard_join
from cartorio.llm.language import identify_languages, train_languages
from cartorio.llm.licenses import scan_licenses
from cartorio.llm.packing import pack_documents
from cartorio.llm.quality import score_quality, train_quality
from cartorio.llm.repeats import kept_bytes, find_repeated_spans
from cartorio.llm.top_k import quantize, top_k_search
from cartorio.llm.toxicity import score_toxicity, train_toxicity
from cartorio.operators.joins import broadcast_if_small

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1
TOXIC_FROM, GOOD_FROM = 0.5, 0.3

# Folds held out from training, as (fold index, number of folds).
LABEL_FOLD, LANGUAGE_FOLD = (0, 5), (2, 4)

_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ROWS_PER_BATCH = 256


def get_training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return (doc_id, label) from the given column of ``labels``, excluding the held-out fold."""
    return labels.where(~in_fold(*LABEL_FOLD)).select(
        "doc_id", col(column).alias("label")
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and add a CRC-32 checksum of each piece's token ids."""
    pieces = pack_documents(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with vectors quantized to 1/64."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize(col("embedding"), 64).alias("vector"))
    return top_k_search(
        vectors.where(col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id"),
        vectors,
        20,
    )


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*LABEL_FOLD).alias("held_out"), "score", predicted
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return _apply_threshold(
        score_toxicity(
            docs, train_toxicity(docs, get_training_labels(labels, "toxic"))
        ),
        TOXIC_FROM,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's prose quality score and predicted label."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return _apply_threshold(
        score_quality(
            docs, train_quality(docs, get_training_labels(labels, "quality"))
        ),
        GOOD_FROM,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` labels of 75% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    model = train_languages(
        docs, docs.where(~held_out).select("doc_id", col("lang").alias("label"))
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _digest_conversation(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_tagged(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for turn in part["turns"]:
            if turn["in_loss"]:
                text = TAGGED_TEMPLATE.unescape(
                    part["text"][turn["text_start"] : turn["text_end"]]
                )
                loss_hash.update(text.encode())
                loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def compute_transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Parse conversations formatted with ``TAGGED_TEMPLATE`` and compute digests of their turns and loss text.

    Single-part conversations are hashed before the shuffle. Hashing is order-dependent, so multi-part conversations
    are repartitioned by conv_id, sorted by part and then hashed incrementally.
    """
    spark_schema = StructType([*transcripts.schema]).add(
        "digest", StructType.fromDDL(_DIGEST_SCHEMA)
    )
    arrow_schema = to_arrow_schema(spark_schema)
    digest_fields = spark_schema["digest"].dataType.names

    def digest_rows(rows: Iterator[dict], parts_colocated: bool) -> Iterator[dict]:
        for (conv_id, n_parts), parts in groupby(rows, itemgetter("conv_id", "parts")):
            if n_parts == 1 or (n_parts and parts_colocated):
                yield {
                    "conv_id": conv_id,
                    "digest": dict(zip(digest_fields, _digest_conversation(parts))),
                }
            else:
                yield from parts

    def digest_batches(
        batches: Iterator[pa.RecordBatch], parts_colocated: bool
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
        )
        results = digest_rows(
            (row for chunk in chunks for row in chunk.to_pylist()), parts_colocated
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), arrow_schema)
            for rows in batched(results, _ROWS_PER_BATCH)
        )

    partial_results = transcripts.mapInArrow(
        lambda batches: digest_batches(batches, False), spark_schema
    )
    repartitioned = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return repartitioned.mapInArrow(
        lambda batches: digest_batches(batches, True), spark_schema
    ).select("conv_id", "digest.*")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated spans of at least 400 bytes, and hash the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans = coalesce("spans", array())
    removed_bytes = aggregate(
        spans, lit(0).cast("bigint"), lambda total, span: total + span.end - span.start
    )
    return (
        get_document_texts(docs)
        .join(broadcast_if_small(find_repeated_spans(docs, 400)), "doc_id", "left")
        .select(
            "doc_id",
            octet_length("text").cast("bigint").alias("n_bytes"),
            removed_bytes.alias("n_removed"),
            size(spans).cast("bigint").alias("n_spans"),
            sha2(kept_bytes(col("text"), col("spans")), 256).alias("kept_sha256"),
        )
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
