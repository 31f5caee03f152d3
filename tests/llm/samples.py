"""Helpers for building small test corpora. All text is synthetic."""

import random

from cartorio.sources.tables import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "start",
    "group",
    "size",
    "words",
    "label",
    "score",
    "spans",
    "data",
    "row",
    "block",
    "term",
)

SYLLABLES = {
    "aa": ("th", "er", "ing", "on", "wh", "ed", "an", "ly", "st", "ou"),
    "bb": ("sch", "ung", "ei", "ber", "ü", "keit", "en", "zu", "ß", "ge"),
    "cc": ("ción", "os", "ñ", "ra", "que", "do", "ll", "as", "í", "mi"),
    "dd": ("ко", "ст", "на", "ый", "ре", "по", "ва", "ж", "ли", "то"),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_word_changed(rng: random.Random, text: str, n_changes: int = 1) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark, rows):
    """Build a multi-partition documents DataFrame from (doc_id, text) rows, with extra conflicting columns."""
    full_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    return with_conflicting_columns(
        literal_table(spark, full_rows, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_edge_case_rows(texts):
    """Assign IDs from 0, then append null and empty texts, a duplicate row, a duplicate ID and a null ID."""
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " ?! "),
        (-4, "twice"),
        (-4, "twice"),
        (-5, "aaa"),
        (-5, "bbb"),
        (None, "no id"),
    ]
    return [*enumerate(texts), *edge_cases]


def texts_by_id(rows):
    """Map each non-null doc_id to the text that deduplication keeps (the lexicographically greatest)."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def labels_table(spark, rows, label_type="int"):
    return literal_table(spark, rows, f"doc_id bigint, label {label_type}")
