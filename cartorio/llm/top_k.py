"""Exact top-k search by inner product, using the threshold algorithm of Fagin, Lotem and Naor (2001)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from cartorio.llm.arrays import (
    lengths_to_row_indices,
    concat_ranges,
    flatten_list_array,
)
from cartorio.llm.corpus import deduplicate_by_key
from cartorio.operators.ranking import top_n_per_group

_QUERIES_PER_BATCH = 128
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: float) -> Column:
    """Return floor(scale * x) for each component x, or null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


class SortedListIndex:
    """An index over a block of vectors, with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        self.scored = 0

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, row, score) for each query's top ``k`` rows, skipping its entry in ``excluded_rows``.

        All queries scan the sorted lists together, descending for positive components and ascending otherwise, and
        score every row they encounter. The values at the current depth give an upper bound on the score of any
        unseen row, so a query stops once its kth best score exceeds that bound. Ties go to the earlier row.
        ``scored`` counts the inner products computed.
        """
        num_rows = len(self.vectors)
        # The sort key, score * num_rows - row, orders by score and then by row.
        top_keys = np.full((len(queries), k), -np.inf, self.vectors.dtype)
        active = np.arange(len(queries))
        is_seen = np.zeros(num_rows, bool)
        depth = 0
        while len(active) and not is_seen.all():
            active_queries = queries[active]
            next_depth = min(num_rows, max(k, 2 * depth))
            is_candidate = np.zeros(num_rows, bool)
            is_candidate[
                self.order[
                    num_rows - next_depth : num_rows - depth,
                    (active_queries > 0).any(axis=0),
                ]
            ] = True
            is_candidate[
                self.order[
                    depth:next_depth,
                    (active_queries < 0).any(axis=0)
                    | (active_queries == 0).all(axis=1).any(),
                ]
            ] = True
            rows = np.flatnonzero(is_candidate & ~is_seen)
            depth = next_depth
            is_seen[rows] = True

            keys = active_queries @ self.vectors[rows].T * num_rows - rows
            keys[excluded_rows[active, None] == rows] = -np.inf
            self.scored += keys.size
            top_keys[active] = np.partition(
                np.hstack([keys, top_keys[active]]), -k, axis=1
            )[:, -k:]
            upper_bound = (
                np.maximum(active_queries, 0) @ self.values[-depth]
                + np.minimum(active_queries, 0) @ self.values[depth - 1]
            )
            active = active[top_keys[active, 0] <= upper_bound * num_rows]

        is_found = top_keys > -np.inf
        keys = top_keys[is_found]
        return (
            np.nonzero(is_found)[0],
            (-keys % num_rows).astype(np.int64),
            -(-keys // num_rows),
        )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad the vectors to a common width, using float64 where it is exact and Python integers otherwise."""
    flattened = [flatten_list_array(column) for column in columns]
    width = max(int(lengths.max(initial=1)) for _, lengths in flattened)
    max_abs = max(
        np.abs(values.astype(np.float64)).max(initial=1) for values, _ in flattened
    )
    is_exact = max_abs**2 * width * max(map(len, columns)) < 2**52
    matrices = [
        np.zeros((len(lengths), width), np.float64 if is_exact else object)
        for _, lengths in flattened
    ]
    for matrix, (values, lengths) in zip(matrices, flattened):
        matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = values
    return matrices


def _get_vectors_by_key(df: DataFrame, key: str) -> DataFrame:
    vectors = df.select(col(key).cast("bigint"), col("vector").cast("array<bigint>"))
    return deduplicate_by_key(vectors, key)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the ``k`` candidates (vec_id, vector) with the largest inner product for each query (query_id, vector).

    Vectors must contain integers; see ``quantize``. Returns (query_id, rank, vec_id, score), with ties going to the
    smaller vec_id, and fewer than ``k`` rows if there are too few candidates. ``exclude_self`` skips the candidate
    with the same id as the query. Both inputs are hash-partitioned into blocks of about ``block_rows`` rows, and each
    pair of blocks is searched independently.

    Rows with a null id, vector or component are skipped. Duplicate ids keep the greatest vector. Short vectors are
    zero-padded, scores are clamped to the int64 range, and other columns are ignored. If either input is empty, no
    rows are returned.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_block = candidate_block.sort_by("vec_id")
        query_ids = query_block["query_id"].to_numpy()
        vec_ids = candidate_block["vec_id"].to_numpy()
        query_vectors, candidate_vectors = _to_padded_matrices(
            query_block["vector"], candidate_block["vector"]
        )
        excluded_rows = np.where(
            np.isin(query_ids, vec_ids) & exclude_self,
            np.searchsorted(vec_ids, query_ids),
            -1,
        )
        index = SortedListIndex(candidate_vectors)
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            query_indices, rows, scores = index.search(
                query_vectors[batch], excluded_rows[batch], k
            )
            results.append(
                [
                    query_ids[batch][query_indices],
                    vec_ids[rows],
                    scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
                ]
            )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    inputs = {
        "query_id": _get_vectors_by_key(queries, "query_id"),
        "vec_id": _get_vectors_by_key(candidates, "vec_id"),
    }
    num_blocks = {key: df.count() // block_rows + 1 for key, df in inputs.items()}

    def group_by_block_pair(key: str, other_key: str) -> GroupedData:
        has_no_nulls = forall("vector", lambda x: x.isNotNull())
        other_blocks = when(
            has_no_nulls,
            sequence(lit(0).cast("bigint"), lit(num_blocks[other_key] - 1)),
        )
        df = inputs[key].withColumn(
            f"{key}_block", pmod(xxhash64(key), lit(num_blocks[key]))
        )
        return df.withColumn(f"{other_key}_block", explode(other_blocks)).groupBy(
            "query_id_block", "vec_id_block"
        )

    block_pairs = group_by_block_pair("query_id", "vec_id").cogroup(
        group_by_block_pair("vec_id", "query_id")
    )
    matches_df = block_pairs.applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked_df = top_n_per_group(matches_df, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_df.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )
