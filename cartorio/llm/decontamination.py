"""Detect benchmark contamination in training documents using a positional index of the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from cartorio.llm.corpus import text_or_empty
from cartorio.llm.phrase_index import PhraseIndex, extract_terms
from cartorio.storage import materialize, saved_steps, staging_folder


def build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return (query_id, terms) for each ``window``-word n-gram of each item, or for the whole item if it is shorter."""
    items = benchmark.select(
        col("item_id").alias("query_id"), extract_terms(text_or_empty()).alias("words")
    )
    starts = explode(sequence(lit(1), greatest(size("words") - window + 1, lit(1))))
    return items.withColumn("start", starts).select(
        "query_id", F.slice("words", "start", window).alias("terms")
    )


def find_contamination_in_index(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Run the ``find_contamination`` search against an existing index."""
    with saved_steps(benchmark.sparkSession) as save:
        matches = index.search(
            build_benchmark_ngrams(benchmark, window), slop, keep=save
        )
        word_positions = array_distinct(
            flatten(transform("matches", lambda hit: sequence(hit.start, hit.end - 1)))
        )
        hits = matches.groupBy("doc_id").agg(
            sort_array(array_distinct(flatten(collect_set(word_positions)))).alias(
                "hit_words"
            ),
            sort_array(collect_set("query_id")).alias("item_ids"),
        )
        doc_hits = index.documents().join(hits, "doc_id", "left")
        return materialize(
            doc_hits.withColumns(
                {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Search the documents for every ``window``-word n-gram of the ``benchmark`` items (item_id, text).

    Returns (doc_id, n_words, hit_words, item_ids) for every document, with the sorted zero-based positions of matched
    words and the sorted ids of matching items. A match may contain up to ``slop`` intervening words.

    Documents are deduplicated by ``get_document_texts``. Null and empty texts have no words, an item without words
    matches nothing, and an item shorter than ``window`` must match in full. Duplicate items count once. An item with a
    null id contributes to ``hit_words`` but not ``item_ids``. An empty corpus yields no rows, and an empty benchmark
    yields no hits.
    """
    with staging_folder(docs.sparkSession) as index_dir:
        return find_contamination_in_index(
            PhraseIndex.build(docs, index_dir), benchmark, window, slop
        )
