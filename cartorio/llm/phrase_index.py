"""A positional inverted index for phrase and proximity search over a corpus.

The corpus is indexed in *segments* of a few megabytes, with word positions numbered consecutively across each segment.
This keeps posting lists short even for the most frequent terms, and every match can be resolved within one segment.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from cartorio.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    chunk_by_size,
    concat_ranges,
    release_memory,
    find_run_offsets,
    count_values,
    chunk_by_text_bytes,
)
from cartorio.llm.corpus import get_document_texts
from cartorio.llm.words import split_words
from cartorio.operators.joins import broadcast_if_small, lookup_join
from cartorio.storage import Save, materialize, overwrite_writer, saved_steps

# Each row holds a term's positions as little-endian 32-bit integers. The null-term row lists the segment's documents.
_INDEX_SCHEMA = "segment bigint, term binary, frequency bigint, positions binary, doc_ids array<bigint>, n_words array<bigint>"
_CANDIDATES_PER_BATCH = 1 << 20
_POSITION_MASK = 0xFFFFFFFF


def extract_terms(text: Column) -> Column:
    """Tokenize text the same way as the index: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def _build_segment_postings(segment_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(docs["text"]))
    frequencies = np.bincount(words.codes)
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype("<u4")
    doc_list_offsets = np.append(np.zeros(len(frequencies) + 1, np.int32), len(docs))
    return pa.record_batch(
        {
            "segment": np.full(len(frequencies) + 1, segment_id),
            "term": pa.concat_arrays([words.vocabulary, pa.nulls(1, pa.binary())]),
            "frequency": np.append(frequencies, 0),
            "positions": to_binary_array(
                positions, lengths_to_offsets(np.append(frequencies, 0))
            ),
            "doc_ids": to_list_array(docs["doc_id"], doc_list_offsets),
            "n_words": to_list_array(words.counts, doc_list_offsets),
        }
    )


class _IndexSegment:
    """A subset of a segment's posting lists, stored as one sorted array of ``term << 32 | position`` keys."""

    def __init__(self, rows: pa.Table) -> None:
        postings = rows.filter(rows["term"].is_valid())
        documents = rows.filter(rows["term"].is_null())
        self.doc_ids = pc.list_flatten(documents["doc_ids"]).to_numpy()
        self.doc_offsets = lengths_to_offsets(
            pc.list_flatten(documents["n_words"]).to_numpy()
        )
        self.terms = postings["term"].combine_chunks()
        # Append an empty posting list as a sentinel for terms missing from this segment.
        self.frequencies = np.append(postings["frequency"].to_numpy(), 0)
        positions = get_string_buffers(postings["positions"].combine_chunks())[0].view(
            "<u4"
        )
        self.keys = np.append(
            lengths_to_row_indices(self.frequencies) << 32 | positions,
            np.iinfo(np.int64).max,
        )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or a position past the segment if none."""
        return np.minimum(
            self.keys[np.searchsorted(self.keys, term_ids << 32 | positions)]
            - (term_ids << 32),
            _POSITION_MASK - 1,
        )

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of (phrase, document, start, end) matches for equal-length phrases given as rows of term ids."""
        frequency_order = np.argsort(self.frequencies[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for chunk in chunk_by_size(
            self.frequencies[rarest_terms] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            counts = self.frequencies[rarest_terms[chunk]]
            phrase_indices = lengths_to_row_indices(counts) + chunk.start
            anchor_positions = (
                self.keys[
                    concat_ranges(
                        lengths_to_offsets(self.frequencies)[rarest_terms[chunk]],
                        counts,
                    )
                ]
                & _POSITION_MASK
            )
            starts = (anchor_positions - frequency_order[phrase_indices, 0])[
                :, None
            ] - np.arange(slop + 1)
            candidates = count_values(
                (phrase_indices[:, None] << 32 | starts)[starts >= 0]
            )[0]
            yield self._intersect(
                phrases,
                frequency_order,
                candidates >> 32,
                candidates & _POSITION_MASK,
                slop,
            )

    def _intersect(
        self,
        phrases: np.ndarray,
        frequency_order: np.ndarray,
        phrase_indices: np.ndarray,
        starts: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Filter candidate starts by positional intersection of the posting lists, then verify the term order."""
        for term_offsets in frequency_order.T:
            expected_positions = starts + term_offsets[phrase_indices]
            within_slop = self._next(
                phrases[phrase_indices, term_offsets[phrase_indices]],
                expected_positions,
            ) <= expected_positions + slop * (term_offsets[phrase_indices] > 0)
            phrase_indices = phrase_indices[within_slop]
            starts = starts[within_slop]
        ends = starts
        for term_ids in phrases.T:
            ends = self._next(term_ids[phrase_indices], ends) + 1
        doc_indices = np.searchsorted(self.doc_offsets, starts, "right") - 1
        doc_starts = self.doc_offsets[doc_indices]
        is_match = ends <= np.minimum(
            starts + phrases.shape[1] + slop, self.doc_offsets[doc_indices + 1]
        )
        return np.stack(
            [phrase_indices, doc_indices, starts - doc_starts, ends - doc_starts]
        )[:, is_match]


def _match_phrases(queries: pa.Table, rows: pa.Table, slop: int) -> pa.Table:
    segment = _IndexSegment(rows)
    query_ids = queries["query_id"].combine_chunks().dictionary_encode("encode")
    term_ids = pc.index_in(pc.list_flatten(queries["terms"]), segment.terms).fill_null(
        len(segment.terms)
    )
    term_ids = term_ids.to_numpy().astype(np.int64)
    lengths = pc.list_value_length(queries["terms"]).to_numpy()
    all_matches = [np.empty((4, 0), np.int64)]
    for length in np.unique(lengths):
        phrase_indices = np.flatnonzero(lengths == length)
        for matches in segment.find(
            term_ids[
                lengths_to_offsets(lengths)[phrase_indices, None] + np.arange(length)
            ],
            slop,
        ):
            matches[0] = query_ids.indices.to_numpy()[phrase_indices[matches[0]]]
            all_matches.append(matches)
    all_matches = np.hstack(all_matches)
    query_indices, doc_indices, starts, ends = all_matches[
        :, np.lexsort(all_matches[::-1])
    ]
    run_offsets = find_run_offsets(query_indices, doc_indices)
    return pa.table(
        {
            "doc_id": segment.doc_ids[doc_indices[run_offsets[:-1]]],
            "query_id": query_ids.dictionary.take(query_indices[run_offsets[:-1]]),
            "matches": to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                run_offsets,
            ),
        }
    )


class PhraseIndex:
    """A reusable phrase index, read from the ``folder`` that ``build`` wrote it to."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.rows = spark.read.schema(_INDEX_SCHEMA).parquet(folder)

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index every word of ``get_document_texts(docs)`` in a single pass, without a shuffle."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[chunk]
                for batch in batches
                for chunk in chunk_by_text_bytes(batch["text"], segment_bytes)
            )
            for segment_id, chunk in enumerate(
                chunks, TaskContext.get().partitionId() << 32
            ):
                yield _build_segment_postings(segment_id, chunk)
                release_memory()

        overwrite_writer(
            get_document_texts(docs).mapInArrow(index_partition, _INDEX_SCHEMA), folder
        ).save(format="parquet")
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return (doc_id, n_words) for every indexed document."""
        docs = self.rows.filter(size("doc_ids") > 0).select(
            inline(arrays_zip("doc_ids", "n_words"))
        )
        return docs.withColumnRenamed("doc_ids", "doc_id")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_task: int = 200_000,
        keep: Save = materialize,
    ) -> DataFrame:
        """Search for ``phrases`` (query_id, terms). Phrases may share a query_id, and empty phrases never match.

        A match contains the phrase's terms in order, with at most ``slop`` other words among them. Returns (doc_id,
        query_id, matches), where matches lists the shortest half-open word range (start, end) for each matching start.
        Only the posting lists of the query terms are shuffled, and each phrase is routed only to segments containing
        its rarest term. ``keep`` materializes the result.
        """
        with saved_steps(self.rows.sparkSession) as save:
            terms = col("terms").cast("array<binary>")
            queries = save(
                phrases.select(
                    "query_id", array_compact(terms).alias("terms")
                ).distinct()
            )
            n_blocks = queries.count() // phrases_per_task + 1
            query_terms = queries.select(
                "*",
                pmod(xxhash64("query_id"), lit(n_blocks)).alias("block"),
                explode("terms").alias("term"),
            )
            term_blocks = save(
                query_terms.groupBy("term").agg(collect_set("block").alias("blocks"))
            )
            segment_terms = self.rows.select("segment", "term", "frequency")
            matched_terms = save(
                segment_terms.join(broadcast_if_small(term_blocks), "term", "left_semi")
            )

            term_totals = save(
                matched_terms.groupBy("term").agg(F.sum("frequency").alias("total"))
            )
            terms_with_totals = lookup_join(
                query_terms, term_totals, ["term"], ["query_id", "terms"], "left"
            )
            rarest_term = F.min(struct("total", "term"))["term"].alias("term")
            routed_queries = (
                terms_with_totals.groupBy("block", "query_id", "terms")
                .agg(rarest_term)
                .join(matched_terms.drop("frequency"), "term")
            )

            all_blocks = when(
                col("term").isNull(), sequence(lit(0).cast("bigint"), lit(n_blocks - 1))
            )
            postings = self.rows.join(broadcast_if_small(term_blocks), "term", "left")
            postings = postings.withColumn(
                "block", explode(coalesce("blocks", all_blocks))
            ).drop("blocks")
            cogrouped = routed_queries.groupBy("segment", "block").cogroup(
                postings.groupBy("segment", "block")
            )
            id_type = queries.schema["query_id"].dataType.simpleString()
            output_schema = f"doc_id bigint, query_id {id_type}, matches array<struct<start: bigint, end: bigint>>"
            return keep(
                cogrouped.applyInArrow(
                    lambda query_group, rows: _match_phrases(query_group, rows, slop),
                    output_schema,
                )
            )
