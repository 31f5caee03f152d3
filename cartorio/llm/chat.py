"""Format conversations with any chat template and locate each turn's span without inspecting the template.

The template is treated as a black box and rendered on successive prefixes of the conversation. A turn is the text that
its output appends to the previous output. If an output does not extend the previous one, the template rewrites history.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import accumulate, batched, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartorio.llm.corpus import text_or_empty
from cartorio.operators.joins import lookup_join
from cartorio.operators.ranking import add_running_totals
from cartorio.storage import materialize

Message = tuple[str, str]
RenderFunction = Callable[[Sequence[Message]], str]

_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, parts bigint, text string, rewrites_history boolean, turns array<struct<"
    "role: string, start: bigint, end: bigint, text_start: bigint, text_end: bigint, in_loss: boolean>>"
)
_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")
_PARTS_PER_BATCH = 256

# Placeholder used to detect where the template inserts a message's text. These code points are reserved for internal use.
_SENTINEL_TEXT = "\ufdd0\ufdef"


class ChatTemplate(NamedTuple):
    """A function that renders (role, text) messages to a string, and the control strings that delimit them.

    Control strings must not contain a backslash or start with a digit or semicolon, so escaping cannot produce one.

    Setting ``context_turns`` declares that the template preserves history and that each turn's output depends on at
    most that many preceding turns. A template that numbers its turns has no such bound; one with a header needs 1.
    """

    render: RenderFunction
    control_strings: tuple[str, ...] = ()
    context_turns: int | None = None

    def escape(self, text: str) -> str:
        """Replace each backslash and control string with an escape sequence: a backslash, its index and a semicolon."""
        for index, token in enumerate(("\\", *self.control_strings)):
            text = text.replace(token, f"\\{index};")
        return text

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(
            r"\\([0-9]+);",
            lambda match: ("\\", *self.control_strings)[int(match[1])],
            text,
        )


def _render_tagged(messages: Sequence[Message]) -> str:
    return "".join(f"<turn>{role}<text>{text}</turn>\n" for role, text in messages)


TAGGED_TEMPLATE = ChatTemplate(
    _render_tagged, ("<turn>", "<text>", "</turn>"), context_turns=0
)


def parse_tagged(formatted: str) -> list[Message]:
    """Parse text rendered with ``TAGGED_TEMPLATE`` back into messages."""
    turns = (
        turn.removeprefix("<turn>").split("<text>")
        for turn in formatted.split("</turn>\n")[:-1]
    )
    return [
        (TAGGED_TEMPLATE.unescape(role), TAGGED_TEMPLATE.unescape(text))
        for role, text in turns
    ]


class TurnSpan(NamedTuple):
    """Code point offsets of a turn, including its delimiters, and of its message text."""

    start: int
    end: int
    text_start: int
    text_end: int


def _find_text_span(
    render: RenderFunction,
    messages: Sequence[Message],
    turn: int,
    output: str,
    start: int,
) -> tuple[int, int]:
    """Locate a turn's text in ``output`` by substituting a sentinel. Fall back to an empty span at ``start``."""
    probe_output = render(
        [*messages[:turn], (messages[turn][0], _SENTINEL_TEXT), *messages[turn + 1 :]]
    )
    prefix, found, suffix = probe_output.rpartition(_SENTINEL_TEXT)
    return (
        (len(prefix), max(len(prefix), len(output) - len(suffix)))
        if found
        else (start, start)
    )


def locate_turns(
    render: RenderFunction, messages: Sequence[Message]
) -> tuple[str, list[TurnSpan], bool]:
    """Return the rendered conversation, each turn's span, and whether the template rewrote history.

    Rewriting history invalidates the offsets from earlier outputs. In that case each message's text is located in the
    final output, and its turn extends as far as that output matches the suffix the turn had when first rendered.
    """
    output = ""
    spans = []
    suffixes = []
    rewrites_history = False
    for turn in range(len(messages)):
        previous = output
        output = render(messages[: turn + 1])
        rewrites_history |= not output.startswith(previous)
        text_span = _find_text_span(
            render, messages[: turn + 1], turn, output, len(previous)
        )
        spans.append(TurnSpan(len(previous), len(output), *text_span))
        suffixes.append(output[text_span[1] :])
    if rewrites_history:
        spans, start = [], 0
        for turn, suffix in enumerate(suffixes):
            text_start, text_end = _find_text_span(
                render, messages, turn, output, start
            )
            matched_suffix = commonprefix(
                [suffix, output[text_end : text_end + len(suffix)]]
            )
            end = (
                len(output)
                if turn == len(messages) - 1
                else text_end + len(matched_suffix)
            )
            spans.append(TurnSpan(min(start, text_start), end, text_start, text_end))
            start = end
    return output, spans, rewrites_history


def _find_part_starts(spans: Sequence[TurnSpan], turns_per_part: int) -> list[int]:
    """Return the index of each part's first turn, skipping boundaries that the template moved a turn across."""
    prefix_max = list(accumulate(map(max, spans), max))
    suffix_min = list(accumulate(map(min, reversed(spans)), min))[::-1]
    candidates = range(turns_per_part, len(spans), turns_per_part)
    return [
        0,
        *(
            turn
            for turn in candidates
            if prefix_max[turn - 1] <= spans[turn].start <= suffix_min[turn]
        ),
    ]


def _split_conversations(
    turns: DataFrame, turns_per_part: int, context_turns: int | None
) -> DataFrame:
    """Group turns into (conv_id, part, parts, messages) rows.

    Each part after the first is prefixed with its preceding context turns, which have ``is_own`` set to false.
    Conversations are not split if ``context_turns`` is None.
    """
    messages = sort_array(collect_list(struct("is_own", *_TURN_SORT_COLUMNS))).alias(
        "messages"
    )
    single_part_columns = {"part": lit(0), "is_own": lit(True)}
    if context_turns is None:
        return (
            turns.withColumns(single_part_columns)
            .groupBy("conv_id", "part", lit(1).alias("parts"))
            .agg(messages)
        )

    long_conversations = (
        turns.groupBy("conv_id").count().where(col("count") > turns_per_part)
    )
    with_counts = lookup_join(
        turns, materialize(long_conversations), ["conv_id"], ["turn", "text"], "left"
    )
    unsplit_turns = with_counts.where(col("count").isNull()).withColumns(
        single_part_columns
    )

    numbered = add_running_totals(
        with_counts.where(col("count").isNotNull()),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        {"place": lit(1)},
    )
    own_part, last_part = (
        floor((col("place") - 1 + offset) / turns_per_part)
        for offset in (0, context_turns)
    )
    last_part = least(last_part, floor((col("count") - 1) / turns_per_part))
    split_turns = numbered.withColumn(
        "part", explode(sequence(own_part, last_part))
    ).withColumn("is_own", col("part") == own_part)

    num_parts = coalesce(ceil(col("count") / turns_per_part), lit(1)).alias("parts")
    return (
        unsplit_turns.unionByName(split_turns.drop("place"))
        .groupBy("conv_id", "part", num_parts)
        .agg(messages)
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = TAGGED_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 64,
) -> DataFrame:
    """Escape and render rows (conv_id, turn, role, text) as (conv_id, part, parts, text, rewrites_history, turns).

    ``turns`` holds each turn's role, its ``TurnSpan`` in the part's text, and its ``in_loss`` flag. Long conversations
    are split into parts of ``turns_per_part`` turns, which concatenate in order to the full rendered text.

    If the template declares ``context_turns``, each part is rendered independently with that many preceding turns, so
    task size does not grow with conversation length. The job fails if such a part rewrites history. Any other template
    is rendered on every full prefix of the conversation, in a single task and in time quadratic in the number of
    turns. Its output is split afterwards, except at boundaries that the template moved a turn across.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept, null roles and texts are
    treated as empty, rows with a null conv_id are dropped, and other columns are ignored. Empty input yields no rows.
    """
    if (template.context_turns or 0) < 0:
        raise ValueError("context_turns must not be negative")
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def format_part(
        conv_id: int, part: int, parts: int, messages: list[dict]
    ) -> Iterator[dict]:
        escaped = [
            (template.escape(message["role"]), template.escape(message["text"]))
            for message in messages
        ]
        text, spans, rewrites_history = locate_turns(template.render, escaped)
        if rewrites_history and parts > 1:
            raise ValueError(
                f"The template declares context_turns but rewrites history in conversation {conv_id}"
            )
        own_turns = [
            (message["role"], span)
            for message, span in zip(messages, spans)
            if message["is_own"]
        ]
        part_starts = (
            _find_part_starts(spans, turns_per_part)
            if len(own_turns) > turns_per_part
            else [0]
        )
        parts = max(parts, len(part_starts))
        for part_index, (start_turn, end_turn) in enumerate(
            pairwise([*part_starts, None]), part
        ):
            start, end = (
                own_turns[start_turn][1].start,
                end_turn and own_turns[end_turn][1].start,
            )
            turns = [
                (role, *(offset - start for offset in span), role in loss_roles)
                for role, span in own_turns[start_turn:end_turn]
            ]
            yield dict(
                zip(
                    schema.names,
                    (
                        conv_id,
                        part_index,
                        parts,
                        text[start:end],
                        rewrites_history,
                        turns,
                    ),
                )
            )

    def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                rows = batch.slice(start, _PARTS_PER_BATCH).to_pylist()
                for parts in batched(
                    (part for row in rows for part in format_part(**row)),
                    _PARTS_PER_BATCH,
                ):
                    yield pa.RecordBatch.from_pylist(list(parts), schema)

    turns = conversations.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(
            make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    return _split_conversations(
        turns, turns_per_part, template.context_turns
    ).mapInArrow(format_parts, _FORMATTED_SCHEMA)
