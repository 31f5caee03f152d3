import random
import re
from itertools import pairwise

import pytest

from cartorio.llm import licenses
from cartorio.llm.license_templates import STANDARD_TEMPLATES
from cartorio.llm.licenses import scan_licenses
from cartorio.sources.tables import literal_table
from tests.llm.samples import (
    texts_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
    with_word_changed,
)
from tests.support.compare import assert_rows


def words_of(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def bigrams(text):
    return set(pairwise(words_of(text)))


def brute_force_window_matches(text, templates):
    words = words_of(text)
    text_bigrams = bigrams(text)
    matches = []
    for name, template_bigrams, length in templates:
        for start in (
            range(max(len(words) - length, 0) + 1)
            if template_bigrams & text_bigrams
            else ()
        ):
            end = min(start + length, len(words))
            window_bigrams = set(pairwise(words[start:end]))
            if (
                dice := 2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams))
            ) >= 0.8:
                matches.append(((-dice, start - end, name), set(range(start, end))))
    return [
        (rank[0], rank[2])
        for rank, positions in matches
        if not any(
            other_rank < rank and 2 * len(positions & other_positions) > len(positions)
            for other_rank, other_positions in matches
        )
    ]


def brute_force_template_matches(text, templates):
    passages = {
        text,
        *re.split(r"\n[^\w\n]*\n", text),
        *text.split("\n"),
        *re.split(r"\n|[.!?] ", text),
    }
    passage_matches = [
        min(
            (
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
            )
            for name, template_bigrams, _ in templates
        )
        for passage_bigrams in map(bigrams, passages)
    ]
    matches = sorted(
        match
        for match in passage_matches + brute_force_window_matches(text, templates)
        if match[0] <= -0.8
    )
    return (
        (matches[0][1], -matches[0][0], sorted({name for _, name in matches}))
        if matches
        else (None, None, [])
    )


@pytest.mark.parametrize(
    "screen_probes", [licenses.MAX_SCREEN_PROBES, 0], ids=["screened", "unscreened"]
)
def test_pruning_preserves_all_matches(spark, monkeypatch, screen_probes):
    monkeypatch.setattr(licenses, "MAX_SCREEN_PROBES", screen_probes)
    rng, texts = random.Random(4), []
    for _, template in STANDARD_TEMPLATES:
        normalized = " ".join(template.split())
        prefixed = f"{generate_text(rng, rng.randint(1, 4))} {normalized}"
        truncated = normalized.split(" ", 2)[-1]
        variants = (normalized, with_word_changed(rng, normalized), prefixed, truncated)
        sep = rng.choice(["\n", "\n\n", ". "])
        texts += [
            f"{generate_text(rng, 20)}{sep}{variant}{sep}{generate_text(rng, 5)}"
            for variant in variants
        ] + [template]
    rows = with_edge_case_rows(
        [*texts, generate_text(rng, 50_000) + "\nAll rights reserved."]
    )
    templates = [
        (name, bigrams(text), len(words_of(text))) for name, text in STANDARD_TEMPLATES
    ]
    expected = [
        (doc_id, *brute_force_template_matches(text, templates))
        for doc_id, text in texts_by_id(rows).items()
    ]
    assert_rows(scan_licenses(documents(spark, rows)), expected)


def test_detects_licenses_across_paragraphs_and_within_sentences(spark, is_large):
    rng = random.Random(5)
    license_texts = dict(STANDARD_TEMPLATES)
    bsd2, bsd3 = (
        re.sub(r" (?=\d\. |THIS SOFTWARE IS)", "\n\n", license_texts[f"BSD-{n}-Clause"])
        for n in (2, 3)
    )
    # The notices and the copyright holder are fictional.
    notices = [
        (bsd2, ["BSD-2-Clause"]),
        (bsd3, ["BSD-3-Clause"]),
        (f"{bsd2}\n\n{bsd3}", ["BSD-2-Clause", "BSD-3-Clause"]),
        ("Copyright 2024 Acme, all rights reserved.", ["Proprietary"]),
        (
            "as this work is licensed under the GNU General Public License, version 3, and",
            ["GPL-3.0"],
        ),
    ]
    cases = [
        (
            f"{generate_text(rng, words_before)} {text} {generate_text(rng, words_after)}",
            (names[0], 1.0, names),
        )
        for text, names in notices
        for words_before, words_after in ((300, 300), (0, 300), (300, 0))
    ]
    bsd3_with_notice = bsd3.replace("\n\n", " All rights reserved.\n\n", 1)
    cases.append(
        (
            f"{generate_text(rng, 300)} {bsd3_with_notice}",
            ("Proprietary", 1.0, ["BSD-3-Clause", "Proprietary"]),
        )
    )
    assert_rows(
        scan_licenses(documents(spark, enumerate(text for text, _ in cases))),
        [(doc_id, *expected) for doc_id, (_, expected) in enumerate(cases)],
    )


def test_classifies_notices_without_python_udfs_or_cross_joins(spark):
    texts = [
        "Licenced under CC BY-NC 4.0.",
        "(c) Me. ALL RIGHTS RESERVED!\nReleased under the MIT License",
        "MIT",
    ]
    actual = scan_licenses(documents(spark, enumerate(texts)))
    expected = [
        (0, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"]),
        (1, "MIT", 1.0, ["MIT", "Proprietary"]),
        (2, None, None, []),
    ]
    assert_rows(actual, expected)
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_handles_edge_cases_and_ties_in_custom_templates(spark):
    template_rows = [
        ("B", "free for all"),
        *[("A", "Free, for all")] * 2,
        (None, "x y"),
        ("C", None),
        ("D", "x"),
    ]
    templates = literal_table(spark, template_rows, "license string, text string")
    assert_rows(
        scan_licenses(documents(spark, enumerate(["free for all", "x y"])), templates),
        [(0, "A", 1.0, ["A"]), (1, None, None, [])],
    )
    assert scan_licenses(documents(spark, []), templates.limit(0)).count() == 0
