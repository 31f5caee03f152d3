"""Filter, deduplicate and decontaminate raw documents, then pack them into training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All stages
handle edge cases the same way: extra columns and rows with a null doc_id are dropped, duplicate doc_ids keep the
row with the lexicographically greatest text, null text is treated as empty, other nulls pass through, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cartorio.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_key, read_corpus_table
from cartorio.llm.decontamination import find_contamination
from cartorio.llm.jaccard import jaccard_join
from cartorio.llm.queries import TOXIC_FROM, pack_with_checksums, get_training_labels
from cartorio.llm.repeats import kept_text, repeated_passages
from cartorio.llm.toxicity import train_toxicity
from cartorio.operators.joins import broadcast_if_small
from cartorio.storage import materialize, saved_steps
from cartorio.tuning import filter_in_place

# A repeated passage is removed if it meets either length threshold.
MIN_REPEAT_BYTES = 250
MIN_REPEAT_WORDS = 51


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs.select(*DOCUMENT_COLUMNS), "doc_id")


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(
        broadcast_if_small(rejected.select("doc_id")), "doc_id", "left_anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document that scores 0.5 or higher."""
    docs = _deduplicate_documents(docs)
    model = train_toxicity(
        docs, get_training_labels(read_corpus_table(spark, sf_dir, "labels"), "toxic")
    )
    return docs.filter(model.score(col("text")) < TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each cluster of exact and near duplicates. Empty texts form a single cluster."""
    return _exclude_documents(
        _deduplicate_documents(docs),
        jaccard_join(docs).filter(col("doc_id") != col("class_id")),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated passage and drop documents that become blank as a result."""
    repeats = repeated_passages(docs, MIN_REPEAT_BYTES, MIN_REPEAT_WORDS)
    docs_with_spans = _deduplicate_documents(docs).join(
        broadcast_if_small(repeats), "doc_id", "left"
    )
    has_repeats = col("spans").isNotNull()
    return (
        docs_with_spans.withColumn("text", kept_text(col("text"), col("spans")))
        .withColumn(
            "n_chars", when(has_repeats, length("text")).otherwise(col("n_chars"))
        )
        .transform(filter_in_place, ~has_repeats | col("text").rlike(r"\S"))
        .drop("spans")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(
        _deduplicate_documents(docs), contamination.filter(size("hit_words") > 0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 2048-token sequences. Return the chunks with their token IDs."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``. Each result is materialized to shared storage; only the last is retained."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with saved_steps(spark) as save:
        for _, stage in STAGES[:-1]:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
