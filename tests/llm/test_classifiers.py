"""Tests for the toxicity, quality and language classifiers: held-out accuracy and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from cartorio.llm import language, queries
from cartorio.llm.quality import fit_knn_classifier, score_quality, train_quality
from cartorio.llm.toxicity import score_toxicity, train_toxicity
from cartorio.llm.training import LabelledSample, sample_labelled_texts
from tests.llm.samples import (
    SYLLABLES,
    documents,
    labels_table,
    generate_text,
    with_edge_case_rows,
)

# Synthetic insults, and misspellings of them that never appear in the training data.
INSULTS = ("grumblewick", "snarfpocket", "blatherzog")
MISSPELLED = ("grumblewik", "snarffpocket", "blatherz0g")
EDGE_CASE_LABELS = [(-1, None), (None, 1), (-4, 7), (10**6, 1), (0, 0), (0, 0)]


def generate_toxic_text(rng, insults, n_words=60):
    return " ".join(
        f"{generate_text(rng, 20)} {rng.choice(insults)}" for _ in range(n_words // 20)
    )


def junk(rng):
    words = generate_text(rng, 60).split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:3] * 20)]
    )


def collect_scores(scored_df, input_rows):
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(input_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    return {row.doc_id: row.score for row in scored_rows}


def test_sample_respects_size_limits_and_deduplicates_texts(spark):
    rows = with_edge_case_rows(
        [*(f"text {doc_id:03}" for doc_id in range(60)), "text 000", "x" * 500]
    )
    labels = labels_table(spark, [(doc_id, doc_id % 2) for doc_id in range(-2, 62)])
    assert np.bincount(
        sample_labelled_texts(documents(spark, rows), labels, 100, 80).labels
    ).tolist() == [10, 10]
    sample = sample_labelled_texts(documents(spark, rows), labels, 30, 499)
    assert (
        len(set(sample.texts.to_pylist())),
        len(sample.texts),
        sample.population,
    ) == (60, 60, {0: 32, 1: 32})


def test_toxicity_model_generalizes_to_unseen_misspellings(spark):
    rng = random.Random(7)
    train_texts = [
        generate_toxic_text(rng, INSULTS) if doc_id % 4 == 1 else generate_text(rng, 60)
        for doc_id in range(300)
    ]
    toxic_texts = [
        *(generate_toxic_text(rng, MISSPELLED) for _ in range(20)),
        f"{generate_text(rng, 5000)} {generate_toxic_text(rng, INSULTS, 40_000)}",
    ]
    rows = with_edge_case_rows(
        [*train_texts, *toxic_texts, *(generate_text(rng, 60) for _ in range(20))]
    )
    docs = documents(spark, rows)
    labels = labels_table(
        spark,
        [*((doc_id, int(doc_id % 4 == 1)) for doc_id in range(300)), *EDGE_CASE_LABELS],
    )
    scores = collect_scores(score_toxicity(docs, train_toxicity(docs, labels)), rows)
    assert [doc_id for doc_id in range(300, 341) if scores[doc_id] >= 0.5] == list(
        range(300, 321)
    )
    assert scores[-1] == scores[-2] == scores[-3] < 0.5
    assert (
        scores[-4] < 0.5
    ), "a lone word that shares one trigram with an insult is clean"


def test_quality_model_separates_prose_from_junk(spark):
    rng = random.Random(8)
    rows = with_edge_case_rows(
        [
            *(
                generate_text(rng, 60) if doc_id % 3 else junk(rng)
                for doc_id in range(400)
            ),
            generate_text(rng, 50_000),
        ]
    )
    docs = documents(spark, rows)
    labels = labels_table(
        spark,
        [*((doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)), *EDGE_CASE_LABELS],
    )
    scores = collect_scores(score_quality(docs, train_quality(docs, labels)), rows)
    assert all(
        (scores[doc_id] >= 0.3) == (doc_id % 3 > 0) for doc_id in range(300, 401)
    )
    assert scores[-1] == scores[-2] == 0


def test_knn_weights_votes_by_similarity_and_includes_ties():
    sample = LabelledSample(
        pa.array(["a", "b", "c", "d"]), np.array([1, 0, 1, 0]), {0: 2, 1: 2}
    )
    vectors = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.28, 0.96]])
    model = fit_knn_classifier(sample, neighbours=2)._replace(vectors=vectors)
    assert model.vote(np.array([[1.0, 0.0], [-1.0, 0.0]])) == pytest.approx(
        [1.6 / 2.2, 0]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=30), st.text("abcd", min_size=1, max_size=40))
def test_automaton_finds_longest_matches(reference, text):
    n_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            length
            for length in range(len(remaining) + 1)
            if remaining[:length] in reference
        )
        n_phrases, remaining = n_phrases + 1, remaining[max(match_length, 1) :]
    segments, _ = language.split_into_segments(
        *language.normalize_texts(pa.array([text]))
    )
    assert language.count_phrases(
        segments, *language.parsing_table(reference.encode())
    ).tolist() == [n_phrases]


def test_language_identification_uses_full_text(spark):
    rng = random.Random(9)
    true_languages = list(SYLLABLES) * 30
    mixed_text = f"{generate_text(rng, 2000, 'aa')} {generate_text(rng, 40_000, 'bb')}"
    rows = with_edge_case_rows(
        [
            *(generate_text(rng, 30, lang) for lang in true_languages),
            mixed_text,
            "12 – 34 …",
        ]
    )
    docs = documents(spark, rows)
    labels = labels_table(
        spark, [*enumerate(true_languages[:80]), (-1, "ee"), (81, None)], "string"
    )
    predictions = language.identify_languages(
        docs, language.train_languages(docs, labels)
    )
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions.collect()}
    assert [lang_by_id[doc_id] for doc_id in range(-3, 122)] == [
        "und",
        "und",
        "und",
        *true_languages,
        "bb",
        "und",
    ]
    assert collect_scores(predictions, rows)[-1] == 0


def test_language_ties_are_broken_alphabetically():
    model = language.fit_cross_parser(
        LabelledSample(pa.array(["same", "same"]), np.array(["y", "x"], object), {})
    )
    assert model.predict(pa.array(["some"])).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]


@pytest.mark.parametrize(
    ("train", "apply"),
    [
        (train_toxicity, score_toxicity),
        (train_quality, score_quality),
        (language.train_languages, language.identify_languages),
    ],
)
def test_training_and_scoring_handle_empty_input(spark, train, apply):
    empty_df = documents(spark, [])
    model = train(empty_df, labels_table(spark, []))
    assert apply(empty_df, model).count() == 0
    scored_df = apply(documents(spark, [(1, "some words"), (2, None)]), model)
    assert [row.score < 0.3 for row in scored_df.collect()] == [True, True]


@pytest.mark.parametrize(
    ("report", "table", "is_right", "least"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.97),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.document_languages, "documents", "lang_pred = lang", 0.97),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, large_dir, report, table, is_right, least
):
    ground_truth = spark.read.parquet(f"{large_dir}/{table}.parquet")
    held_out = report(spark, large_dir).filter("held_out").join(ground_truth, "doc_id")
    assert held_out.agg(avg(expr(is_right).cast("int"))).first()[0] >= least
