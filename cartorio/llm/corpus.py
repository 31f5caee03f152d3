"""Helpers for reading corpus tables and deduplicating documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

from cartorio.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the maximum row per key, comparing columns in order.

    Only the keys are shuffled unless there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    max_row = F.max(struct(*df.drop(key).columns)).alias("row")
    return df.groupBy(key).agg(max_row).select(key, "row.*").select(*df.columns)


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one (doc_id, text) row per document, ignoring all other columns.

    Null texts become empty strings, rows with a null id are dropped, and duplicate ids keep the text that sorts last.
    """
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("bigint"), text_or_empty()), "doc_id"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned by the CRC-32 of its id string modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold
