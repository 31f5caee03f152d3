"""Cleaning functions for individual registry fields. Missing values must already be converted to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, regexp_replace, when

from cartorio import codes
from cartorio.functions.numbers import integer, long_integer, null_if_out_of_range
from cartorio.functions.text import (
    WHITESPACE_PATTERN,
    digits,
    insert_separators,
    tidy,
    zero_pad,
)


def is_valid_state(text: Column, allow_foreign: bool = True) -> Column:
    """Check whether the text is one of the 27 state codes, or ``EX`` if ``allow_foreign`` is set."""
    return (
        text.isin(*codes.STATES, codes.FOREIGN_STATE_CODE)
        if allow_foreign
        else text.isin(*codes.STATES)
    )


def is_valid_postcode(text: Column) -> Column:
    """Check whether the text is exactly eight digits."""
    return text.rlike(r"^[0-9]{8}\z")


def state(text: Column, allow_foreign: bool = True) -> Column:
    """Trim and uppercase a state code, returning null if invalid."""
    normalized = tidy(text)
    validated = when(is_valid_state(normalized, allow_foreign), normalized)
    return when(is_valid_state(text, allow_foreign), text).otherwise(validated)


def clean_postcode(text: Column) -> Column:
    """Strip non-digits from a postcode and zero-pad it to eight digits. All-zero and all-nine placeholders become null."""
    padded = zero_pad(digits(text), 8)
    return when((padded != "00000000") & (padded != "99999999"), padded)


def format_postcode(postcode: Column) -> Column:
    """Format a cleaned eight-digit postcode as ``ddddd-ddd``. Anything else becomes an empty string."""
    return when(length(postcode) == 8, insert_separators(postcode, {5: "-"})).otherwise(
        ""
    )


def option(text: Column) -> Column:
    """Normalize a yes/no flag to ``S`` or ``N``, returning null if unrecognized."""
    normalized = tidy(text)
    flag = when(normalized.isin(*codes.TRUE_VALUES), "S").when(
        normalized.isin(*codes.FALSE_VALUES), "N"
    )
    return when(text.isin("S", "N"), text).otherwise(flag)


def company_size(text: Column) -> Column:
    """Parse a company size code in 1..5, returning null if invalid."""
    return null_if_out_of_range(integer(text), 1, 5)


def clean_legal_name(text: Column) -> Column:
    """Trim and uppercase a legal name, removing the CPFs embedded in sole traders' names."""
    return tidy(regexp_replace(text, "[0-9]{11}", ""))


def clean_trade_name(text: Column) -> Column:
    """Trim and uppercase a trade name, returning null if it is under three characters or only digits and whitespace."""
    name = tidy(text)
    return when((length(name) >= 3) & name.rlike(f"[^0-9{WHITESPACE_PATTERN}]"), name)


def proper_name(text: Column) -> Column:
    """Trim and uppercase a person or country name, returning null if it is purely numeric."""
    return when(
        ~text.rlike(rf"^{WHITESPACE_PATTERN}*+[0-9]++{WHITESPACE_PATTERN}*+\z"),
        tidy(text),
    )


def role(text: Column) -> Column:
    """Parse a partner role code. The placeholders 0 and 99 become null."""
    code = long_integer(text)
    return when((code != 0) & (code != 99), code)


def representative(text: Column) -> Column:
    """Extract a legal representative's CPF, returning null if it is not 11 digits or is all zeros (no representative)."""
    cpf = digits(text)
    return when((length(cpf) == 11) & (cpf != "00000000000"), cpf)


def normalize_code(code: Column, lookup_name: str) -> Column:
    """Replace codes that are null or out of range for the named lookup table with 0 ("not informed")."""
    max_code = codes.MAX_CODES.get(lookup_name)
    return when(
        code >= 0 if max_code is None else code.between(0, max_code), code
    ).otherwise(0)


def normalize_description(code: Column, description: Column) -> Column:
    """Trim and uppercase a description, treating null as empty. Code 0 defaults to "not informed" when blank."""
    text = coalesce(tidy(description), lit(""))
    return when((code == 0) & (text == ""), "NÃO INFORMADA").otherwise(text)
