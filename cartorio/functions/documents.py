"""Parse, validate and format tax IDs: the 11-digit CPF (individuals) and the 14-digit CNPJ (establishments)."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lpad, regexp_extract, substring, when

from cartorio.functions.numbers import parse_integer_matching
from cartorio.functions.text import digits, insert_separators, zero_pad

CPF_LENGTH = 11
CNPJ_LENGTH = 14

# CNPJ roots with no leading zero, as required by the strict validation rules.
STRICT_ROOT_RANGE = (10_000_000, 99_999_999)

# Weights for the second check digit, left to right. The first check digit uses weights[1:].
CPF_WEIGHTS = (11, 10, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def parse_cnpj_root(text: Column) -> Column:
    """Parse a CNPJ root (the company identifier) in 1..99999999, returning null if invalid."""
    return parse_integer_matching(text, r"\+?+0*+[0-9]{1,8}+", "bigint")


def format_cnpj_root(root: Column) -> Column:
    """Zero-pad a CNPJ root to eight digits."""
    return lpad(root.cast("string"), 8, "0")


def build_cnpj(root: Column, branch: Column, check_digits: Column) -> Column:
    """Build an establishment's full CNPJ, or null if any part is null. Overlong branch and check digits are not truncated."""
    return concat(
        format_cnpj_root(root),
        zero_pad(digits(branch), 4),
        zero_pad(digits(check_digits), 2),
    )


def partner_document(text: Column) -> Column:
    """Normalize a partner's tax ID to CPF length if it has at most 11 digits, otherwise to CNPJ length."""
    number = digits(text)
    return lpad(
        number,
        when(length(number) <= CPF_LENGTH, CPF_LENGTH).otherwise(CNPJ_LENGTH),
        "0",
    )


def has_all_same_digits(number: Column) -> Column:
    """Check whether all digits are identical. Such placeholders can pass check digit validation."""
    return number.rlike(r"^([0-9])\1*+\z")


def extract_cpf(name: Column) -> Column:
    """Extract the first 11 consecutive digits from a sole trader's name, or null if absent or a placeholder."""
    number = regexp_extract(name, "[0-9]{11}", 0)
    return when((number != "") & ~has_all_same_digits(number), number)


def check_digit_matches(number: Column, weights: Sequence[int]) -> Column:
    """Check whether the first ``len(weights)`` digits are followed by their modulo-11 check digit."""
    ascii_codes = [
        F.ascii(substring(number, position + 1, 1))
        for position in range(len(weights) + 1)
    ]
    weighted_ascii_sum = reduce(
        operator.add, (code * weight for code, weight in zip(ascii_codes, weights))
    )
    weighted_sum = weighted_ascii_sum - ord("0") * sum(weights)
    return ascii_codes[-1] - ord("0") == weighted_sum * 10 % 11 % 10


def _is_valid_document(number: Column, weights: Sequence[int]) -> Column:
    is_well_formed = number.rlike(
        rf"^[0-9]{{{len(weights) + 1}}}\z"
    ) & ~has_all_same_digits(number)
    return (
        is_well_formed
        & check_digit_matches(number, weights[1:])
        & check_digit_matches(number, weights)
    )


def is_valid_cpf(number: Column) -> Column:
    """Check whether the value is a digits-only CPF with two valid check digits."""
    return _is_valid_document(number, CPF_WEIGHTS)


def is_valid_cnpj(number: Column) -> Column:
    """Check whether the value is a digits-only CNPJ with two valid check digits."""
    return _is_valid_document(number, CNPJ_WEIGHTS)


def format_document(number: Column) -> Column:
    """Format a CPF as ``ddd.ddd.ddd-dd`` and a CNPJ as ``dd.ddd.ddd/dddd-dd``, leaving other lengths unchanged."""
    return (
        when(
            length(number) == CPF_LENGTH,
            insert_separators(number, {3: ".", 6: ".", 9: "-"}),
        )
        .when(
            length(number) == CNPJ_LENGTH,
            insert_separators(number, {2: ".", 5: ".", 8: "/", 12: "-"}),
        )
        .otherwise(number)
    )
