import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartorio.llm.jaccard import jaccard_join
from cartorio.llm.minhash import LSHBanding, compute_ngram_sets
from tests.llm.samples import (
    texts_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
    with_word_changed,
)
from tests.support.compare import assert_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else {text}
    )


def all_pairs_join(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    degrees = dict.fromkeys(shingle_sets, 0)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            min(clusters[doc_id]),
            degrees[doc_id],
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == ngrams
            ),
        )
        for doc_id, ngrams in shingle_sets.items()
    ]


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = LSHBanding.for_recall(0.8, 0.99999, 256)
    assert banding == (38, 6)
    assert LSHBanding(37, 6).recall(0.8) < 0.99999 <= banding.recall(0.8)
    with pytest.raises(ValueError):
        LSHBanding.for_recall(0.1, 0.99999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    rng = random.Random(2)
    texts = [
        text
        for _ in range(400)
        for base in [generate_text(rng, 49)]
        for text in (base, base.rsplit(" ", 9)[0])
    ]
    hashes = LSHBanding(38, 6).hashes(*compute_ngram_sets(pa.array(texts), 5))
    assert np.mean(hashes[::2] == hashes[1::2]) == pytest.approx(0.8**6, abs=0.015)


def test_jaccard_join_matches_all_pairs_reference(spark, is_large):
    rng = random.Random(3)
    join_options = {"block_grams": 5000} if is_large else {}
    base_text = generate_text(rng, 200)
    long_text = generate_text(rng, 20_000)
    edit_chain = [generate_text(rng, 120)]
    boundary_text = generate_text(rng, 49)
    for _ in range(25):
        edit_chain.append(with_word_changed(rng, edit_chain[-1], 2))
    texts = [
        *(
            with_word_changed(rng, base_text, rng.choice([0, 1, 1, 1, 3, 5]))
            for _ in range(90)
        ),
        *edit_chain,
        *(generate_text(rng, rng.randrange(40)) for _ in range(40)),
        *(
            long_text,
            with_word_changed(rng, long_text, 50),
            base_text.upper().replace(" ", ", "),
            "?",
        ),
        *(
            boundary_text,
            boundary_text.rsplit(" ", 9)[0],
            boundary_text.split(" ", 10)[10],
        ),
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    assert_rows(
        jaccard_join(documents(spark, rows), **join_options),
        all_pairs_join(texts_by_id(rows)),
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
