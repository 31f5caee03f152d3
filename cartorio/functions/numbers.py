"""Parse numbers from raw dump strings. Unparseable values become null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    when,
)

from cartorio.functions.text import WHITESPACE_PATTERN, WHITESPACE_CHARS

MEGABYTE = 1024 * 1024


def parse_integer_matching(text: Column, pattern: str, data_type: str) -> Column:
    """Parse an integer that matches ``pattern``, ignoring surrounding double quotes and whitespace."""
    stripped = btrim(text, lit('"' + WHITESPACE_CHARS))
    is_exact_match = text.rlike(rf"^{pattern}\z")
    is_padded_match = text.rlike(
        rf'^"*+{WHITESPACE_PATTERN}*+{pattern}{WHITESPACE_PATTERN}*+"*+\z'
    )
    return (
        when(is_exact_match, text).when(is_padded_match, stripped).try_cast(data_type)
    )


def integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return parse_integer_matching(text, "[+-]?+[0-9]++", "int")


def long_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return parse_integer_matching(text, "[+-]?+[0-9]++", "bigint")


def decimal_text(text: Column, thousands: str = "") -> Column:
    """Normalize a monetary string to digits and at most one decimal point, dropping the currency symbol and sign.

    ``1.234,56`` is ambiguous and returns null unless ``thousands`` specifies the thousands separator.
    """
    decimal_separators = "".join(
        separator for separator in ".," if separator != thousands
    )
    is_clean = text.rlike(rf"^[0-9]++[{decimal_separators}]?+[0-9]*+\z")
    stripped = regexp_replace(text, f"[^0-9{decimal_separators}]+", "")
    validated = regexp_substr(stripped, lit(r"^(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)\z"))
    return replace(when(is_clean, text).otherwise(validated), lit(","), lit("."))


def amount(text: Column, thousands: str = "", data_type: str = "double") -> Column:
    """Parse a monetary string with a decimal comma or point. Pass a decimal type for exact cents."""
    return decimal_text(text, thousands).try_cast(data_type)


def has_minus_sign(text: Column) -> Column:
    """Check whether the first non-whitespace character is a minus sign."""
    return text.rlike(f"^{WHITESPACE_PATTERN}*+-")


def null_if_out_of_range(number: Column, low: int, high: int) -> Column:
    """Replace values outside the inclusive range ``low..high`` with null."""
    return when(number.between(low, high), number)


def null_if_not_finite(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < float("inf"), number)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if the total is null or not positive."""
    return when(total > 0, part * 100.0 / total).otherwise(0.0)
