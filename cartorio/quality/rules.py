"""Validation rules, evaluated as plain projections so that any number of rules needs only one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from cartorio.functions.labels import all_of, all_matching_labels

ERRORS_TYPE = "array<struct<field:string,error_type:string,value:string>>"


def parsed_col(field: str) -> Column:
    """Return the parsed column for ``field``. The rule set parses each field once and all rules reuse the result."""
    return col(f"parsed_{field}")


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule that reports ``error_type`` for ``field`` when ``is_broken`` is true; null counts as passing.

    A ``cross_field`` rule is only applied to rows that pass all single-field rules.
    """

    field: str
    error_type: str
    is_broken: Column
    cross_field: bool = False


@dataclass(frozen=True, eq=False)
class RuleSet:
    """The validation rules for one table. Only the first failing rule is reported for each field.

    ``readings`` maps fields to the parsing expressions whose results ``parsed_col`` refers to.
    """

    readings: Mapping[str, Column]
    rules: Sequence[Rule]

    def extended(self, rules: Sequence[Rule]) -> RuleSet:
        """Return a rule set with ``rules`` appended to the existing rules."""
        return replace(self, rules=(*self.rules, *rules)) if rules else self

    @cached_property
    def _projections(self) -> list[dict[str, Column]]:
        """Build two projections: the error type per (field, cross_field) key, then the row-level result."""
        error_types_by_key: dict[tuple[str, bool], list[Column]] = {}
        for rule in self.rules:
            error_types_by_key.setdefault((rule.field, rule.cross_field), []).append(
                when(rule.is_broken, rule.error_type)
            )
        col_names = {
            key: f"verdict_{index}" for index, key in enumerate(error_types_by_key)
        }
        pass_conditions = {key: col(name).isNull() for key, name in col_names.items()}
        all_fields_valid = all_of(
            passed
            for (_, cross_field), passed in pass_conditions.items()
            if not cross_field
        )

        def build_error(field: str, cross_field: bool) -> Column:
            error_type = col(col_names[field, cross_field])
            value = col(field).cast("string")
            details = struct(
                lit(field).alias("field"),
                error_type.alias("error_type"),
                value.alias("value"),
            )
            return when(
                (
                    error_type.isNotNull() & all_fields_valid
                    if cross_field
                    else error_type.isNotNull()
                ),
                details,
            )

        is_valid = all_of(pass_conditions.values())
        errors = array_compact(array(*(build_error(*key) for key in col_names)))
        return [
            {
                col_names[key]: coalesce(*error_types)
                for key, error_types in error_types_by_key.items()
            },
            {
                "is_valid": is_valid,
                "errors": when(is_valid, array().cast(ERRORS_TYPE)).otherwise(errors),
            },
        ]

    def read(self, df: DataFrame, again_where: Column | None = None) -> DataFrame:
        """Add the columns that ``parsed_col`` refers to, or reparse only the rows matching ``again_where``."""

        def build_parse_expr(field: str, expr: Column) -> Column:
            return (
                expr
                if again_where is None
                else when(again_where, expr).otherwise(parsed_col(field))
            )

        return df.withColumns(
            {
                f"parsed_{field}": build_parse_expr(field, expr)
                for field, expr in self.readings.items()
            }
        )

    def judge(self, parsed_df: DataFrame) -> DataFrame:
        """Add ``is_valid`` and ``errors``, an array of (field, error_type, value), to the result of ``read``."""
        error_type_cols, result_cols = self._projections
        return (
            parsed_df.withColumns(error_type_cols)
            .withColumns(result_cols)
            .drop(*error_type_cols)
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Parse and validate ``df``, adding ``is_valid`` and ``errors``. Missing values must be null."""
        return self.judge(self.read(df)).drop(
            *(f"parsed_{field}" for field in self.readings)
        )


def format_errors(errors_col: str) -> Column:
    """Format an array of errors as sorted strings such as ``cnpj_basico:range``."""
    return sort_array(
        transform(
            errors_col, lambda error: concat_ws(":", error.field, error.error_type)
        )
    )


def explode_failed_checks(
    df: DataFrame, checks: Mapping[str, Column], *columns: str | Column
) -> DataFrame:
    """Return ``columns`` and the ``rule`` name once per row and failed check. A true condition means failure."""
    # Evaluate the checks in a separate projection so common subexpressions are computed only once.
    checked_df = df.withColumn("broken", all_matching_labels(checks))
    return (
        checked_df.select(*columns, explode_outer("broken").alias("rule"))
        .dropna(subset="rule")
        .drop("broken")
    )
