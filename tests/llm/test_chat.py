"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from cartorio.llm.chat import (
    TAGGED_TEMPLATE,
    ChatTemplate,
    format_conversations,
    locate_turns,
    parse_tagged,
)
from cartorio.llm.queries import compute_transcript_digests
from cartorio.sources.tables import literal_table
from tests.llm.samples import with_conflicting_columns
from tests.support.compare import assert_rows

FRAGMENTS = ("\\", "0;", "1", "<", "turn>", "</turn>", "<turn>", "<text>", "\n", "é")
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
SAMPLE_CONVERSATION = [
    ("user", "hi"),
    ("assistant", "(hm) hello"),
    ("user", " hi "),
    ("assistant", "(so) bye"),
]


def make_conversations(spark, rows):
    return with_conflicting_columns(
        literal_table(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def trimming(messages):
    return "BEGIN\n" + "".join(f"{role}: {text.strip()}\n" for role, text in messages)


def forgetting_earlier_thoughts(messages):
    return trimming(
        [
            *((role, text.rpartition(")")[2]) for role, text in messages[:-1]),
            messages[-1],
        ]
    )


def numbering(messages):
    return "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(messages))


def newest_first(messages):
    return trimming(messages[::-1])


def expected_digests(conv_id, messages):
    loss_text = "".join(text for role, text in messages if role == "assistant")
    turns_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    formatted = TAGGED_TEMPLATE.render(
        [
            (TAGGED_TEMPLATE.escape(role), TAGGED_TEMPLATE.escape(text))
            for role, text in messages
        ]
    )
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return conv_id, len(messages), turns_hash, len(loss_text), loss_hash, len(formatted)


@settings(database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_tagged_template_round_trips_arbitrary_messages(messages):
    text, spans, rewrites_history = locate_turns(
        TAGGED_TEMPLATE.render,
        [tuple(map(TAGGED_TEMPLATE.escape, message)) for message in messages],
    )
    assert parse_tagged(text) == messages and not rewrites_history
    assert [parse_tagged(text[span.start : span.end])[0] for span in spans] == messages
    assert [
        TAGGED_TEMPLATE.unescape(text[span.text_start : span.text_end])
        for span in spans
    ] == [content for _, content in messages]


def test_spans_account_for_template_prefix_and_trimming():
    text, spans, rewrites_history = locate_turns(trimming, SAMPLE_CONVERSATION[:3])
    assert [text[span.start : span.end] for span in spans][::2] == [
        "BEGIN\nuser: hi\n",
        "user: hi\n",
    ]
    assert (
        text[spans[2].text_start : spans[2].text_end] == "hi" and not rewrites_history
    )


def test_detects_history_rewrite_and_preserves_loss_mask(spark):
    df = make_conversations(
        spark, [(1, turn, *message) for turn, message in enumerate(SAMPLE_CONVERSATION)]
    )
    (part,) = format_conversations(
        df, ChatTemplate(forgetting_earlier_thoughts)
    ).collect()
    assert part.rewrites_history
    assert [
        part.text[turn.text_start : turn.text_end]
        for turn in part.turns
        if turn.in_loss
    ] == ["hello", SAMPLE_CONVERSATION[3][1]]
    assert part.text[part.turns[1].start : part.turns[1].end] == "assistant: hello\n"


def test_long_conversation_parts_concatenate_to_full_rendering(spark, nothing_is_small):
    messages = [(("user", "assistant")[turn % 2], f"text {turn}") for turn in range(40)]
    df = make_conversations(
        spark, [(1, 3 * turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    parts = (
        format_conversations(df, ChatTemplate(trimming), turns_per_part=4)
        .orderBy("part")
        .collect()
    )
    assert (len(parts), "".join(part.text for part in parts)) == (
        10,
        trimming(messages),
    )
    extracted = [
        (turn.role, part.text[turn.text_start : turn.text_end])
        for part in parts
        for turn in part.turns
    ]
    assert extracted == messages


@pytest.mark.parametrize(
    ("template", "count"),
    [
        (ChatTemplate(forgetting_earlier_thoughts), 3),
        (ChatTemplate(numbering), 3),
        (ChatTemplate(newest_first), 1),
        (ChatTemplate(trimming, context_turns=1), 3),
    ],
    ids=["forgetting", "numbering", "reordering", "declared"],
)
def test_parts_preserve_text_and_spans_of_full_rendering(
    spark, nothing_is_small, template, count
):
    messages = SAMPLE_CONVERSATION * 35
    df = make_conversations(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    parts = format_conversations(df, template).orderBy("part").collect()
    text, spans = "", []
    for part in parts:
        spans += [
            tuple(len(text) + offset for offset in turn[1:5]) for turn in part.turns
        ]
        text += part.text
    assert (text, spans, *{part.rewrites_history for part in parts}) == locate_turns(
        template.render, messages
    )
    assert [(part.part, part.parts) for part in parts] == [
        (i, count) for i in range(count)
    ]


def test_explicit_context_turns_raises_when_template_rewrites_history(spark):
    df = make_conversations(
        spark,
        [(1, turn, *message) for turn, message in enumerate(SAMPLE_CONVERSATION * 35)],
    )
    with pytest.raises(PythonException, match="rewrites history"):
        format_conversations(
            df, ChatTemplate(forgetting_earlier_thoughts, context_turns=2)
        ).collect()


def test_transcript_digests_handle_edge_case_conversations(spark):
    long_conversation = [
        (("user", "assistant")[turn % 2], f"</turn> \\ 😀 {turn}")
        for turn in range(300)
    ]
    edge_cases = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        *[(1, 1, "assistant", "a")] * 2,
    ]
    rows = [*edge_cases, (None, 0, "user", "lost"), (2, 0, "assistant", "x" * 500_000)]
    rows += [(3, turn, *message) for turn, message in enumerate(long_conversation)]
    ordered_messages = [
        ("", ""),
        ("assistant", "a"),
        ("assistant", "a"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    assert_rows(
        compute_transcript_digests(
            format_conversations(make_conversations(spark, rows))
        ),
        [
            expected_digests(1, ordered_messages),
            expected_digests(2, [("assistant", "x" * 500_000)]),
            expected_digests(3, long_conversation),
        ],
    )
    assert (
        compute_transcript_digests(
            format_conversations(make_conversations(spark, []))
        ).count()
        == 0
    )
