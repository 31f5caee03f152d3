"""String column helpers. All of them propagate nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    greatest,
    length,
    lit,
    lower,
    lpad,
    overlay,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

from cartorio.codes import TITLE_CASE_STOPWORDS
from cartorio.layouts import NULL_TOKENS

# Characters with the Unicode White_Space property, as a string and as a regex character class.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def null_if_missing(text: Column) -> Column:
    """Replace the dumps' missing-value tokens with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def trim(text: Column) -> Column:
    """Strip all Unicode whitespace from both ends. Spark's built-in ``trim`` only strips ASCII spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def tidy(text: Column) -> Column:
    """Trim and uppercase the text."""
    return upper(trim(text))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or whitespace-only."""
    return text.rlike(rf"^{WHITESPACE_PATTERN}*+\z")


def null_if_blank(text: Column) -> Column:
    """Replace empty and whitespace-only strings with null."""
    return when(~is_blank(text), text)


def is_digits(text: Column) -> Column:
    """Check whether the text consists of one or more ASCII digits."""
    return text.rlike(r"^[0-9]++\z")


def digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    # Fast path: nearly all values are already clean, and rlike costs a third as much as regexp_replace.
    return when(is_digits(text), text).otherwise(regexp_replace(text, "[^0-9]+", ""))


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def fixed_digits(text: Column, width: int) -> Column:
    """Extract exactly ``width`` digits, left-padding with zeros or truncating on the right."""
    return lpad(digits(text), width, "0")


def insert_separators(text: Column, separators: dict[int, str]) -> Column:
    """Insert each separator after the given number of characters of the original text."""
    for position, separator in sorted(separators.items(), reverse=True):
        text = overlay(text, lit(separator), position + 1, 0)
    return text


def _capitalize(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))


def capitalize_letter_runs(text: Column) -> Column:
    """Capitalize each run of consecutive letters, e.g. ``PÓS-ACORDO`` becomes ``Pós-Acordo``."""
    runs = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(runs, _capitalize), "")


def portuguese_title_case(text: Column) -> Column:
    """Convert to title case and collapse whitespace. Portuguese stopwords stay lowercase unless they come first."""
    words = regexp_extract_all(lower(text), lit(f"[^{WHITESPACE_PATTERN}]+"), 0)

    def title_case_word(word: Column, index: Column) -> Column:
        return when((index > 0) & word.isin(*TITLE_CASE_STOPWORDS), word).otherwise(
            _capitalize(word)
        )

    return array_join(transform(words, title_case_word), " ")


def abbreviate(text: Column, width: int = 50) -> Column:
    """Limit the text to ``width`` characters, ending in ``...`` if truncated."""
    return when(
        length(text) > width, concat(substring(text, 1, width - 3), lit("..."))
    ).otherwise(text)
