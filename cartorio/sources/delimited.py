"""Parse the lines of headerless dump files into the fields of an entity layout.

A field either contains no double quote, or is enclosed in double quotes with inner quotes escaped by doubling.
Any other line is malformed. Spark's CSV reader parses such lines leniently and supports only one separator per
scan, so lines are parsed with column expressions instead. These require the columns ``line`` and ``separator``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    when,
)

from cartorio.layouts import get_entity_fields
from cartorio.tuning import built_once, filter_in_place

# Lines never contain a line feed, so it is safe to use as the field terminator.
_FIELD_TERMINATOR = "\n"


@built_once
def _terminated_fields() -> Column:
    """Return a line's unquoted fields, each followed by ``_FIELD_TERMINATOR``. Malformed lines do not end with it."""
    line = col("line")
    separator = col("separator")
    quote = lit('"')
    terminator = lit(_FIELD_TERMINATOR)

    # Fast path: most lines quote every field and contain no other quotes, so they need no regex.
    between_outer_quotes = substr(line, lit(2), length(line) - 2)
    fast_parsed = replace(
        between_outer_quotes, concat(quote, separator, quote), terminator
    )
    use_fast_path = (
        ~fast_parsed.contains('"')
        & line.startswith('"')
        & line.endswith('"')
        & (line != '"')
    )

    # Each match must begin where the last one ended, so matching stops at the first malformed field.
    field_pattern = replace(
        lit(r'\G(?:"([^"]*+(?:""[^"]*+)*+)"|([^";]*+))[;]'), lit(";"), separator
    )
    regex_parsed = replace(
        regexp_replace(
            concat(line, separator), field_pattern, f"$1$2{_FIELD_TERMINATOR}"
        ),
        lit('""'),
        quote,
    )
    return when(use_fast_path, concat(fast_parsed, terminator)).otherwise(regex_parsed)


def is_broken() -> Column:
    """Return whether a line has malformed quoting."""
    return ~_terminated_fields().endswith(_FIELD_TERMINATOR)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array with each line's unquoted fields, or null if the line is malformed."""
    tokens = col("pieces")
    fields = when(element_at(tokens, -1) == "", F.slice(tokens, 1, size(tokens) - 1))
    return (
        lines.withColumn("pieces", split(_terminated_fields(), _FIELD_TERMINATOR))
        .withColumn("fields", fields)
        .drop("pieces")
    )


@built_once
def _fields_by_position(entity: str) -> list[Column]:
    return [
        get("fields", index).alias(field)
        for index, field in enumerate(get_entity_fields(entity))
    ]


def lines_to_records(
    lines: DataFrame, entity: str, *passthrough_cols: str | Column
) -> DataFrame:
    """Parse well-formed lines into raw records. Missing fields become null and extra fields are dropped."""
    records = filter_in_place(split_lines(lines), col("fields").isNotNull())
    return records.select(*passthrough_cols, *_fields_by_position(entity))
