import random

import pytest

from cartorio.llm.decontamination import find_contamination
from cartorio.llm.phrase_index import PhraseIndex
from cartorio.sources.tables import literal_table
from tests.llm.samples import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows


def benchmark(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "item_id bigint, text string")
    )


def brute_force_phrase_search(terms, words, slop):
    for start in (i for i, word in enumerate(words) if word == terms[0]):
        remaining_terms = list(terms)
        for end, word in enumerate(words[start : start + len(terms) + slop], start + 1):
            remaining_terms = remaining_terms[word == remaining_terms[0] :]
            if not remaining_terms:
                yield start, end
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_index_matches_brute_force_search(spark, output, nothing_is_small, slop):
    rng = random.Random(11)
    texts = [rng.choices("aaabbcdé", k=rng.randrange(30)) for _ in range(60)]
    phrases = [(f"q{i}", rng.choices("abcdéz", k=rng.randint(1, 5))) for i in range(80)]
    PhraseIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), output, segment_bytes=200
    )
    queries_df = literal_table(
        spark,
        [*phrases, ("none", []), ("null", None)],
        "query_id string, terms array<string>",
    )
    actual = (
        PhraseIndex(spark, output)
        .search(queries_df, slop, phrases_per_task=30)
        .collect()
    )
    assert sorted(
        (row.doc_id, row.query_id, *match) for row in actual for match in row.matches
    ) == sorted(
        (doc_id, query_id, *match)
        for doc_id, words in enumerate(texts)
        for query_id, terms in phrases
        for match in brute_force_phrase_search(terms, words, slop)
    )


def test_find_contamination_handles_edge_case_documents_and_items(spark):
    items = [
        (1, "One two, THREE four"),
        (2, "Été x"),
        (2, "Été x"),
        (3, None),
        (4, "?"),
        (None, "twice"),
    ]
    items.append((5, "two three four"))
    texts = ["zero ONE_two three four five", "one two", "three four", "ÉTé X; été x"]
    texts.append(generate_text(random.Random(12), 50_000) + " Été x")
    actual = find_contamination(
        documents(spark, with_edge_case_rows(texts)), benchmark(spark, items), window=3
    )
    contaminated = [
        (0, 6, [1, 2, 3, 4], [1, 5]),
        (3, 4, [0, 1], [2]),
        (4, 50_002, [50_000, 50_001], [2]),
        (-4, 1, [0], []),
    ]
    clean = [
        (doc_id, n_words, [], [])
        for doc_id, n_words in [(1, 2), (2, 2), (-1, 0), (-2, 0), (-3, 0), (-5, 1)]
    ]
    assert_rows(actual, contaminated + clean)


def test_find_contamination_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a b")])).count()
        == 0
    )
    assert_rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, [], [])],
    )
