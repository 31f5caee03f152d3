"""Shared text classifier utilities: bounded sampling of labelled training data, and batch inference."""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from cartorio.functions.labels import label
from cartorio.llm.arrays import chunk_by_size
from cartorio.llm.corpus import text_or_empty
from cartorio.sources.tables import literal_table
from cartorio.storage import saved_steps

MAX_LABELS = 256

# Per-text overhead added when sizing batches, to account for the arrays that models allocate for each text.
_ROW_BYTES = 1024


class LabelledSample(NamedTuple):
    """A sample of labelled texts, with the total document count for each label."""

    texts: pa.Array
    labels: np.ndarray
    population: dict

    def weights(self) -> np.ndarray:
        """Return the sampling weights: the number of documents each text represents."""
        sample_counts = Counter(self.labels.tolist())
        return np.array(
            [
                self.population[name] / sample_counts[name]
                for name in self.labels.tolist()
            ]
        )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> LabelledSample:
    """Sample distinct, non-empty, untruncated texts from ``docs``, stratified by ``labels`` (doc_id, label).

    Each label is limited to ``rows_per_label`` texts and ``bytes_per_label`` bytes. Texts are selected in hash
    order, so the sample is independent of ids and partitioning. Null ids and labels are ignored.
    """
    texts = docs.select("doc_id", text_or_empty()).withColumn("draw", xxhash64("text"))
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size"))
    labelled_df = sizes.join(
        labels.select("doc_id", "label").dropna().distinct(), "doc_id"
    )
    with saved_steps(docs.sparkSession) as save:
        grouped_by_text = labelled_df.groupBy("label", "draw", "size")
        candidates = save(
            grouped_by_text.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")
            )
        )
        is_eligible = col("size").between(1, bytes_per_label)
        label_counts = (
            candidates.groupBy("label")
            .agg(F.sum("rows"), count_if(is_eligible))
            .take(MAX_LABELS + 1)
        )
        if len(label_counts) > MAX_LABELS:
            raise ValueError(f"There are more than {MAX_LABELS} different labels")
        # Hashes are uniform, so a text's hash estimates its rank within its label. This avoids a per-label sort.
        eligible_count = label(
            col("label"), {name: count for name, _, count in label_counts}
        ).cast("bigint")
        approx_rank = (col("draw") / 2.0**64 + 0.5) * eligible_count
        rank_limit = 2 * rows_per_label + 64
        candidate_rows = (
            candidates.filter(is_eligible & (approx_rank < rank_limit))
            .orderBy(approx_rank)
            .take(2 * rank_limit * len(label_counts))
        )

    sample_keys = []
    row_counts = Counter()
    bytes_used = Counter()
    for row in sorted(candidate_rows, key=lambda row: row.draw):
        row_counts[row.label] += 1
        if (
            row_counts[row.label] <= rows_per_label
            and bytes_used[row.label] + row.size <= bytes_per_label
        ):
            bytes_used[row.label] += row.size
            sample_keys.append((row.doc_id, row.draw, row.label))
    sample_keys_df = literal_table(
        docs.sparkSession,
        sample_keys,
        candidates.select("doc_id", "draw", "label").schema,
    )
    sample_df = texts.join(broadcast(sample_keys_df), ["doc_id", "draw"])
    table = (
        sample_df.select("draw", "label", make_valid_utf8("text").alias("text"))
        .distinct()
        .toArrow()
    )
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    return LabelledSample(
        table["text"].combine_chunks(),
        table["label"].to_numpy(),
        {name: total for name, total, _ in label_counts},
    )


def filter_binary_labels(labels: DataFrame) -> DataFrame:
    """Return (doc_id, label) for rows whose label is 0 or 1."""
    return labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )


def split_into_model_batches(
    texts: pa.Array, batch_bytes: int = 1 << 20
) -> list[pa.Array]:
    """Split texts into batches small enough for a model to process at once. Always returns at least one batch."""
    return [
        texts[chunk]
        for chunk in chunk_by_size(
            pc.binary_length(texts).to_numpy() + _ROW_BYTES, batch_bytes
        )
    ] or [texts]


class TextModel(Protocol):
    """A named tuple of plain values and arrays, whose size is bounded by the limits on its training sample."""

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return one prediction per text."""


def predict_column(model: TextModel, text: Column, result_type: str) -> Column:
    """Apply the model to each full text, treating null as empty. The model is broadcast, so there is no shuffle."""
    # Compress the model: it is mostly sparse tables, and every executor stores the broadcast on disk as is.
    broadcast_fields = SparkSession.active().sparkContext.broadcast(
        zlib.compress(pickle.dumps(tuple(model)), level=1)
    )
    model_class, cached_model = type(model), None

    def predict(texts: pa.Array) -> pa.Array:
        nonlocal cached_model
        cached_model = cached_model or model_class(
            *pickle.loads(zlib.decompress(broadcast_fields.value))
        )
        return pa.concat_arrays(
            [cached_model.predict(batch) for batch in split_into_model_batches(texts)]
        )

    return arrow_udf(predict, result_type)(make_valid_utf8(coalesce(text, lit(""))))
