import random
import string

import numpy as np
import pytest

import corpus_pipeline
from cartorio.llm.corpus import DOCUMENT_COLUMNS
from cartorio.llm.queries import TOKENIZER_FILE
from cartorio.sources.tables import literal_table
from tests.llm.samples import (
    texts_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
    with_word_changed,
)
from tests.llm.test_classifiers import INSULTS, generate_toxic_text
from tests.llm.test_packing import tokenizers

RNG = random.Random(13)
CLEAN_TEXTS = [*(generate_text(RNG, 60) for _ in range(80)), generate_text(RNG, 30_000)]
TOXIC_TEXTS = [generate_toxic_text(RNG, INSULTS) for _ in range(40)]
PASSAGE = generate_text(RNG, 51)
QUESTION = generate_text(RNG, 12)
FIRST = generate_text(RNG, 70) + "1"
SECOND = generate_text(RNG, 70) + "2"
DUPLICATE_AND_CONTAMINATED_TEXTS = [
    CLEAN_TEXTS[0],
    with_word_changed(RNG, CLEAN_TEXTS[1]),
    FIRST + PASSAGE,
    SECOND + PASSAGE,
    PASSAGE,
    f"So, {QUESTION}?",
]
ROWS = with_edge_case_rows(
    [*CLEAN_TEXTS, *TOXIC_TEXTS, *DUPLICATE_AND_CONTAMINATED_TEXTS]
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(text in TOXIC_TEXTS))
        for doc_id, text in enumerate([*CLEAN_TEXTS, *TOXIC_TEXTS])
    ]
    documents(spark, ROWS).write.parquet(f"{directory}/documents.parquet")
    literal_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    literal_table(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_pipeline_packs_only_clean_text(spark, corpus_dir):
    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    texts = [
        tokenizers(TOKENIZER_FILE)[0].decode(ids[:-1]) for ids in ids_by_doc.values()
    ]
    assert sorted(texts) == sorted(
        [*CLEAN_TEXTS, FIRST, SECOND, "", " ?! ", "twice", "bbb"]
    )


def test_removes_repeats_over_fifty_words_regardless_of_word_length(
    spark, corpus_dir, is_large
):
    letters = " ".join(string.ascii_letters[:51])
    accented, fifty_words, overlapping = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in (("é", 51), ("f", 50), ("c", 60))
    )
    accented, fifty_words, head, tail, overlapping = map(
        " ".join,
        (accented, fifty_words, overlapping[:45], overlapping[15:], overlapping),
    )
    expected_by_input = {
        f"één {letters} two": "één  two",
        f"three\n{letters}": "three\n",
        f"{accented} or {accented}": " or ",
    }
    # Every word in `overlapping` is part of a repeat, but none of those repeats exceeds fifty words.
    unchanged = [
        f"one {fifty_words} two",
        f"three {fifty_words} four",
        overlapping,
        head,
        tail,
    ]
    input_df = documents(spark, enumerate([letters, *expected_by_input, *unchanged]))
    actual = corpus_pipeline.cut_repeated_passages(
        spark, input_df, corpus_dir
    ).collect()
    assert {row.doc_id: row.text for row in actual} == dict(
        enumerate([*expected_by_input.values(), *unchanged], 1)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    rows = with_edge_case_rows([CLEAN_TEXTS[-1]])
    result_df = stage(spark, documents(spark, rows), corpus_dir)
    duplicate_ids = {-1} if name == "near_duplicates" else set()
    assert {row.doc_id for row in result_df.collect()} == texts_by_id(
        rows
    ).keys() - duplicate_ids
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert stage(spark, documents(spark, []), corpus_dir).count() == 0
