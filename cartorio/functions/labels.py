"""Map codes, numeric ranges and keywords to labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, when

LabelValue = str | int


def null_to_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def _case_when(
    branches: Iterable[tuple[Column, LabelValue]], default: LabelValue | None
) -> Column:
    case_expr = None
    for condition, result in branches:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return (
        lit(default).cast("string")
        if case_expr is None
        else case_expr.otherwise(default)
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first condition that is true."""
    return _case_when(
        ((condition, name) for name, condition in conditions.items()), default
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions, in the given order."""
    # Array concat supports whole-stage codegen, whereas the higher-order filter function does not.
    empty_array = array().cast("array<string>")
    label_arrays = [
        when(condition, array(lit(name))).otherwise(empty_array)
        for name, condition in conditions.items()
    ]
    return concat(empty_array, *label_arrays)


def label(
    code: Column,
    labels: Mapping[LabelValue, LabelValue],
    default: LabelValue | None = None,
) -> Column:
    """Map a code to its label, using ``default`` for unknown and null codes."""
    return _case_when(
        ((code == value, text) for value, text in labels.items()), default
    )


def label_by_range(
    number: Column, ranges: Mapping[str, tuple[int, int]], default: str | None = None
) -> Column:
    """Return the label of the first inclusive range that contains the number."""
    return first_matching_label(
        {name: number.between(*bounds) for name, bounds in ranges.items()}, default
    )


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a substring. Null input returns false."""
    return null_to_false(any_of(text.contains(keyword) for keyword in keywords))


def label_by_keyword(
    text: Column,
    keywords_by_label: Mapping[str, Iterable[str]],
    default: str | None = None,
) -> Column:
    """Return the first label with a keyword that occurs in the text."""
    return first_matching_label(
        {
            name: contains_any(text, keywords)
            for name, keywords in keywords_by_label.items()
        },
        default,
    )
