"""Validate rows, then correct and revalidate the invalid ones, in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    regexp_substr,
    struct,
    substring,
    to_json,
    when,
)

from cartorio.functions.documents import partner_document
from cartorio.functions.fields import option
from cartorio.functions.labels import all_matching_labels
from cartorio.functions.numbers import decimal_text
from cartorio.functions.text import fixed_digits, null_if_blank, tidy
from cartorio.layouts import get_entity_fields
from cartorio.operators.cleaning import get_passthrough_columns
from cartorio.quality.rules import parsed_col
from cartorio.quality.schema_rules import schema_rules
from cartorio.tuning import built_once, without_codegen

VALID = "valid"
CORRECTED = "corrected"
INVALID = "invalid"


def _eight_digit_root(text: Column) -> Column:
    return regexp_substr(fixed_digits(text, 8), lit("^[1-9].*"))


def _normalize_two_letter_code(text: Column) -> Column:
    return substring(tidy(text), 1, 2)


# Per-field corrections applied to invalid rows. Any blank field is then converted to null.
CORRECTIONS: Mapping[str, Mapping[str, Callable[[Column], Column]]] = {
    "empresa": {
        "cnpj_basico": partial(fixed_digits, width=8),
        "razao_social": tidy,
        "capital_social": decimal_text,
    },
    "estabelecimento": {
        "cnpj_basico": _eight_digit_root,
        "cnpj_ordem": partial(fixed_digits, width=4),
        "cnpj_dv": partial(fixed_digits, width=2),
        "nome_fantasia": tidy,
        "cep": partial(fixed_digits, width=8),
        "uf": _normalize_two_letter_code,
    },
    "simples": {
        "cnpj_basico": _eight_digit_root,
        "opcao_simples": option,
        "opcao_mei": option,
    },
    "socio": {
        "cnpj_basico": _eight_digit_root,
        "nome_socio": tidy,
        "cnpj_cpf_socio": partner_document,
        "representante_legal": partial(fixed_digits, width=11),
        "nome_representante": tidy,
    },
}


@built_once
def _corrected_fields(entity: str) -> dict[str, Column]:
    def correct_field(field: str) -> Column:
        text = col(field)
        correction = CORRECTIONS[entity].get(field)
        return when(col("was_valid"), text).otherwise(
            without_codegen(null_if_blank(correction(text) if correction else text))
        )

    return {field: correct_field(field) for field in get_entity_fields(entity)}


@built_once
def _changed_fields(entity: str) -> Column:
    changes = {
        field: ~col(field).eqNullSafe(col(f"original.{field}"))
        for field in get_entity_fields(entity)
    }
    return when(col("was_valid"), array()).otherwise(
        without_codegen(all_matching_labels(changes))
    )


def repair(
    raw_df: DataFrame,
    entity: str,
    *,
    correct: bool = True,
    revert_invalid: bool = False,
) -> DataFrame:
    """Repair a raw dump and return every row with typed fields and its repair status. Missing values must be null.

    ``row_status`` is ``valid``, ``corrected`` or ``invalid``. ``corrections`` lists the changed fields,
    ``initial_errors`` and ``errors`` list the errors before and after correction, and ``original`` holds the raw
    values of initially invalid rows as JSON. ``revert_invalid`` reverts corrections on rows that remain invalid.
    """
    rules = schema_rules(entity)
    fields = get_entity_fields(entity)
    was_valid = col("was_valid")
    is_valid = col("is_valid")
    df = rules.judge(rules.read(raw_df)).withColumns(
        {"was_valid": is_valid, "initial_errors": col("errors")}
    )
    df = df.withColumn("original", when(~was_valid, without_codegen(struct(*fields))))
    if correct:
        df = rules.judge(
            rules.read(
                df.withColumns(_corrected_fields(entity)), again_where=~was_valid
            )
        )
    if revert_invalid:
        reverted_cols = {
            field: when(is_valid, col(field)).otherwise(col(f"original.{field}"))
            for field in fields
        }
        df = rules.read(df.withColumns(reverted_cols), again_where=~is_valid)
    return df.select(
        *get_passthrough_columns(raw_df, entity),
        *(
            parsed_col(field).alias(field) if field in rules.readings else field
            for field in fields
        ),
        when(was_valid, VALID)
        .when(is_valid, CORRECTED)
        .otherwise(INVALID)
        .alias("row_status"),
        _changed_fields(entity).alias("corrections"),
        "initial_errors",
        "errors",
        to_json("original").alias("original"),
    )
