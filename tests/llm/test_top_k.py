import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartorio.llm.top_k import SortedListIndex, quantize, top_k_search
from cartorio.sources.tables import literal_table
from tests.llm.samples import with_conflicting_columns
from tests.support.compare import assert_rows

VECTORS = st.lists(
    st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=40
)


def brute_force_top_k(query, candidates, k):
    scores = [
        (-sum(x * y for x, y in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]


def search(spark, rows, k, **options):
    vectors_df = with_conflicting_columns(
        literal_table(spark, rows, "vec_id bigint, vector array<bigint>")
    )
    return top_k_search(
        vectors_df.withColumnRenamed("vec_id", "query_id"), vectors_df, k, **options
    )


@settings(deadline=None, database=None, max_examples=300)
@given(VECTORS, VECTORS.map(lambda queries: queries[:2]), st.integers(1, 4))
def test_early_termination_matches_brute_force(vectors, queries, k):
    actual = SortedListIndex(np.array(vectors, float)).search(
        np.array(queries, float), np.arange(len(queries)), k
    )
    expected = [
        (query_id, *hit)
        for query_id, query in enumerate(queries)
        for hit in brute_force_top_k(
            query, [row for row in enumerate(vectors) if row[0] != query_id], k
        )
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def test_score_bound_prunes_most_rows_in_low_dimensions():
    index = SortedListIndex(
        np.random.default_rng(5).normal(0, 100, (20_000, 3)).round()
    )
    index.search(np.array([[3.0, -2.0, 1.0]]), np.array([-1]), 10)
    assert index.scored < 4000


def test_blockwise_search_matches_brute_force(spark):
    rng = random.Random(6)
    valid_rows = [
        *((vec_id, [rng.randint(-2, 2) for _ in range(4)]) for vec_id in range(80)),
        (80, []),
        (81, [9]),
        (82, [1, 2]),
    ]
    rows = [
        *valid_rows,
        (82, [1, 2]),
        (82, [0, 5]),
        (None, [9, 9]),
        (83, None),
        (84, [9, None]),
    ]
    expected = [
        (query_id, rank, *hit)
        for query_id, query in valid_rows
        for rank, hit in enumerate(
            brute_force_top_k(
                query, [row for row in valid_rows if row[0] != query_id], 5
            ),
            1,
        )
    ]
    assert_rows(search(spark, rows, 5, block_rows=16), expected)


def test_search_handles_large_components_and_fewer_than_k_rows(spark):
    large_value = 2**31 + 1
    assert_rows(
        search(spark, [(1, [large_value]), (2, [large_value])], 5, block_rows=1),
        [(1, 1, 2, large_value * large_value), (2, 1, 1, large_value * large_value)],
    )
    assert search(spark, [], 5).count() == 0


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    rows = [
        ([0.5, -0.01],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
    ]
    quantized_df = literal_table(spark, rows, "x array<float>").select(
        quantize(col("x"), 64)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [32, -1],
        None,
        None,
        None,
        None,
    ]
