"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Candidate pairs are never materialized as rows. Documents that share a band hash are grouped into *cells*, cells are
split into *blocks* of bounded size, and each pair of blocks that shares a band hash is verified in one *tile*. Each
document pair belongs to at most one tile, so per-tile link counts can be summed without double counting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cartorio.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_row_indices,
    row_sums,
    count_values,
    chunk_by_text_bytes,
    flatten_list_array,
)
from cartorio.llm.corpus import get_document_texts
from cartorio.llm.minhash import LSHBanding, compute_ngram_sets
from cartorio.operators.graph import connected_components
from cartorio.operators.joins import broadcast_if_small, lookup_join
from cartorio.operators.ranking import top_n_per_group
from cartorio.storage import Save, materialize, saved_steps

_CHUNK_BYTES = 1 << 20
_SET_KEY = ("set_low", "set_high")

# Per-document overhead, in n-grams, added when sizing blocks so that their row counts are bounded too.
_ROW_WEIGHT = 512
_CENTROID_SAMPLE_SIZE = 15
_MATMUL_BLOCK_COLUMNS = 2048


def _iter_ngram_batches(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in chunk_by_text_bytes(batch["text"], _CHUNK_BYTES):
            yield batch[chunk].drop_columns("text"), *compute_ngram_sets(
                batch["text"][chunk], n
            )


def _compute_signatures(texts: DataFrame, n: int, banding: LSHBanding) -> DataFrame:
    """Compute each document's band hashes (``buckets``) and a 128-bit fingerprint of its full n-gram set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ngrams, offsets in _iter_ngram_batches(batches, n):
            buckets = banding.hashes(ngrams, offsets).ravel().view(np.int64)
            for name, hashes in zip(_SET_KEY, (ngrams, mix64(ngrams))):
                batch = batch.append_column(
                    name, row_sums(hashes, offsets).view(np.int64)
                )
            yield batch.append_column(
                "buckets",
                to_list_array(buckets, np.arange(len(offsets)) * banding.bands),
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id bigint, set_low bigint, set_high bigint, buckets array<bigint>",
    )


def _with_ngrams(texts: DataFrame, n: int) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ngrams, offsets in _iter_ngram_batches(batches, n):
            yield batch.append_column(
                "grams", to_list_array(ngrams.view(np.int64), offsets)
            )

    return texts.mapInArrow(
        shingle,
        f"{texts.drop('text').schema.toNullable().toDDL()}, grams array<bigint>",
    )


def _find_shared_buckets(representatives: DataFrame, save: Save) -> DataFrame:
    """Return (bucket, doc_id, copies, smallest) for LSH buckets that contain more than one document."""
    postings = representatives.select(
        "doc_id", "copies", explode("buckets").alias("bucket")
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("smallest"), count("*").alias("size")
    )
    return save(
        lookup_join(
            postings,
            save(buckets.filter(col("size") > 1).drop("size")),
            ["bucket"],
            ["doc_id"],
        )
    )


def _assign_cells_and_blocks(
    candidates: DataFrame, threshold: float, block_grams: int, save: Save
) -> DataFrame:
    """Assign each document a ``cell``, identified by its minimum doc_id, and a ``block`` among the cell's ``blocks``.

    A large ``home`` group is split into two cells. Its *core* holds the documents within half the maximum distance of
    the group's centroid. By the triangle inequality for Jaccard distance, all core members are linked and need no
    pairwise comparison. The centroid is a majority vote over a small sample, which affects only how many comparisons
    are skipped, never the resulting links.
    """
    large_groups = (
        candidates.groupBy("home")
        .count()
        .filter(col("count") > _CENTROID_SAMPLE_SIZE)
        .select("home")
    )
    sample_ids = top_n_per_group(
        candidates.select("home", "doc_id"),
        ["home"],
        [xxhash64("doc_id")],
        _CENTROID_SAMPLE_SIZE,
    )
    sample_ids = save(sample_ids.join(large_groups, "home").select("doc_id"))
    sample_ngrams = candidates.join(broadcast_if_small(sample_ids), "doc_id").select(
        "home", explode("grams").alias("gram")
    )
    majority_ngrams = (
        sample_ngrams.groupBy("home", "gram")
        .count()
        .filter(2 * col("count") > _CENTROID_SAMPLE_SIZE)
    )
    centroids = save(
        majority_ngrams.groupBy("home").agg(collect_list("gram").alias("centre"))
    )

    with_centroids = lookup_join(candidates, centroids, ["home"], ["doc_id"], "left")
    with_centroids = with_centroids.withColumn(
        "common", array_size(array_intersect("grams", "centre"))
    )
    similarity = col("common") / (
        array_size("grams") + array_size("centre") - col("common")
    )
    is_core = coalesce(similarity > (1 + threshold) / 2, lit(False)).alias("is_core")
    members = save(
        with_centroids.select(
            "doc_id", "copies", "home", is_core, size("grams").alias("size")
        )
    )
    cells = members.groupBy("home", "is_core").agg(
        F.min("doc_id").alias("cell"),
        F.sum("copies").alias("cell_copies"),
        ceil(
            F.sum(least(col("size") + _ROW_WEIGHT, lit(block_grams))) / block_grams
        ).alias("blocks"),
    )
    assignments = lookup_join(
        members, save(cells), ["home", "is_core"], ["doc_id"]
    ).drop("home", "size")
    return save(assignments.withColumn("block", pmod(xxhash64("doc_id"), "blocks")))


def _assign_tiles(postings: DataFrame, assignments: DataFrame, save: Save) -> DataFrame:
    """Return (doc_id, tile, is_left, is_right), pairing each document with the blocks of the cells in its buckets."""
    cell_postings = postings.select("bucket", "doc_id").join(
        broadcast_if_small(assignments), "doc_id"
    )
    cells = cell_postings.select(
        "bucket", col("cell").alias("other"), col("blocks").alias("other_blocks")
    ).distinct()
    comparisons = lookup_join(cell_postings, save(cells), ["bucket"], ["doc_id"])
    comparisons = comparisons.filter(~col("is_core") | (col("cell") != col("other")))
    comparisons = comparisons.select(
        "doc_id", "cell", "block", "other", "other_blocks"
    ).distinct()
    comparisons = comparisons.withColumn(
        "other_block", explode(sequence(lit(0), col("other_blocks") - 1))
    )
    own_key = array("cell", "block")
    other_key = array("other", "other_block")
    return comparisons.select(
        "doc_id",
        concat_ws(
            "/",
            concat(least(own_key, other_key), greatest(own_key, other_key)).cast(
                "array<string>"
            ),
        ).alias("tile"),
        (own_key <= other_key).alias("is_left"),
        (own_key >= other_key).alias("is_right"),
    )


def _compute_jaccard_similarities(
    ngrams: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities between the ``left`` and ``right`` sets using incidence matrix products."""
    distinct, counts = count_values(ngrams)
    shared_ngrams = distinct[counts > 1]
    intersection_sizes = np.zeros((len(left), len(right)))
    if len(shared_ngrams):
        columns = np.searchsorted(shared_ngrams, ngrams)
        is_shared = shared_ngrams.take(columns, mode="clip") == ngrams
        rows = lengths_to_row_indices(sizes)[is_shared]
        columns = columns[is_shared]
        width = min(
            len(shared_ngrams), _MATMUL_BLOCK_COLUMNS * max(1, 1024 // len(sizes))
        )
        for start in range(0, len(shared_ngrams), width):
            in_range = (columns >= start) & (columns < start + width)
            incidence = np.zeros((len(sizes), width), np.float32)
            incidence[rows[in_range], columns[in_range] - start] = 1
            intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)


def _find_component_roots(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node index in each node's connected component. Edges must be given in both directions."""
    roots = np.arange(num_nodes)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked document's link count (``links``) and component root (``leader``) within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        left = np.flatnonzero(tile["is_left"])
        right = np.flatnonzero(tile["is_right"])
        is_link = (
            _compute_jaccard_similarities(
                *flatten_list_array(tile["grams"]), left, right
            )
            >= threshold
        )
        rows, columns = np.nonzero(
            np.triu(is_link, 1) if np.array_equal(left, right) else is_link
        )
        sources = np.concatenate([left[rows], right[columns]])
        targets = np.concatenate([right[columns], left[rows]])
        link_counts = np.bincount(sources, copies[targets], len(tile)).astype(np.int64)
        root_ids = doc_ids[_find_component_roots(sources, targets, len(tile))]
        return pa.table(
            {"doc_id": doc_ids, "links": link_counts, "leader": root_ids}
        ).filter(link_counts > 0)

    return tiles.groupBy("tile").applyInArrow(
        verify_tile, "doc_id bigint, links bigint, leader bigint"
    )


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    max_hashes: int = 256,
    block_grams: int = 1 << 19,
) -> DataFrame:
    """Link documents whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns (doc_id, class_id, n_links, copy_of) for every document: the minimum id in its connected component, the
    number of other documents it is linked to, and the minimum id with an identical n-gram set. Links are verified on
    the full sets, so there are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Each task verifies at most roughly twice
    ``block_grams`` n-grams at a time.

    Documents are deduplicated by ``get_document_texts`` and shingled by ``compute_ngram_sets``, so null and empty texts
    are duplicates of each other, there is no length limit, and empty input yields no rows.
    """
    texts = get_document_texts(docs).withColumn("text", make_valid_utf8("text"))
    with saved_steps(docs.sparkSession) as save:
        signatures = save(
            _compute_signatures(
                texts, n, LSHBanding.for_recall(threshold, recall, max_hashes)
            )
        )
        distinct_sets = signatures.groupBy(*_SET_KEY).agg(
            F.min("doc_id").alias("copy_of"), count("*").alias("copies")
        )
        members = lookup_join(
            signatures,
            save(distinct_sets.filter(col("copies") > 1)),
            _SET_KEY,
            ["doc_id"],
            "left",
        )
        members = members.withColumn("copy_of", coalesce("copy_of", "doc_id")).fillna(
            {"copies": 1}
        )

        postings = _find_shared_buckets(
            members.filter(col("doc_id") == col("copy_of")), save
        )
        candidate_groups = save(
            postings.groupBy("doc_id", "copies").agg(F.min("smallest").alias("home"))
        )
        candidates = save(
            _with_ngrams(texts.join(broadcast_if_small(candidate_groups), "doc_id"), n)
        )
        assignments = _assign_cells_and_blocks(candidates, threshold, block_grams, save)

        core_links = assignments.filter("is_core").select(
            "doc_id",
            (col("cell_copies") - col("copies")).alias("links"),
            col("cell").alias("leader"),
        )
        tiles = candidates.drop("home").join(
            broadcast_if_small(save(_assign_tiles(postings, assignments, save))),
            "doc_id",
        )
        all_links = save(_verify_candidates(tiles, threshold).unionByName(core_links))

        edges = all_links.selectExpr(
            "0 AS snapshot", "doc_id AS source", "leader AS target"
        )
        components = connected_components(edges, save).select(
            col("node").alias("copy_of"), "component"
        )
        link_counts = all_links.groupBy(col("doc_id").alias("copy_of")).agg(
            F.sum("links").alias("links")
        )
        clustered = lookup_join(
            members.drop("buckets"),
            save(link_counts.join(components, "copy_of")),
            ["copy_of"],
            ["doc_id"],
            "left",
        )
        return materialize(
            clustered.select(
                "doc_id",
                coalesce("component", "copy_of").alias("class_id"),
                (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
                "copy_of",
            )
        )
