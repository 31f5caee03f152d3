"""Configurable transformations: built-in transforms selected by name, and custom functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartorio.functions import fields
from cartorio.functions.dates import date_digits
from cartorio.functions.documents import (
    STRICT_ROOT_RANGE,
    extract_cpf,
    partner_document,
)
from cartorio.functions.numbers import amount, integer, null_if_out_of_range
from cartorio.functions.text import digits, fixed_digits, null_if_blank, tidy
from cartorio.layouts import LAYOUTS

Transform = Callable[[DataFrame], DataFrame]
Cleaner = Callable[[Column], Column]

_FIELDS = tuple(dict.fromkeys(field for layout in LAYOUTS.values() for field in layout))
_DATE_FIELDS = tuple(field for field in _FIELDS if field.startswith("data_"))
_TEXT_FIELDS = (
    "razao_social",
    "ente_federativo_responsavel",
    "nome_fantasia",
    "nome_cidade_exterior",
)


def make_column_transform(cleaners: Mapping[str, Cleaner]) -> Transform:
    """Create a transform that applies each cleaner to its column, skipping missing columns."""

    def clean_columns(rows: DataFrame) -> DataFrame:
        available_cols = set(rows.columns)
        return rows.withColumns(
            {
                name: clean(col(name))
                for name, clean in cleaners.items()
                if name in available_cols
            }
        )

    return clean_columns


def _normalize_cnpj_root(text: Column) -> Column:
    return null_if_out_of_range(digits(text).try_cast("bigint"), *STRICT_ROOT_RANGE)


def _parse_legal_form(text: Column) -> Column:
    return null_if_out_of_range(integer(text), 1, 9999)


def _extract_cpf_from_name(rows: DataFrame) -> DataFrame:
    legal_name = col("razao_social")
    return rows.withColumns(
        {
            "cpf_extraido": extract_cpf(legal_name),
            "razao_social": fields.clean_legal_name(legal_name),
        }
    )


NAMED_TRANSFORMS: Mapping[str, Transform] = {
    "normalize_root": make_column_transform({"cnpj_basico": _normalize_cnpj_root}),
    "normalize_codes": make_column_transform(
        {"natureza_juridica": _parse_legal_form, "porte_empresa": fields.company_size}
    ),
    "normalize_strings": make_column_transform(dict.fromkeys(_TEXT_FIELDS, tidy)),
    "normalize_names": make_column_transform(
        dict.fromkeys(("nome_socio", "nome_representante", "pais"), fields.proper_name)
    ),
    "normalize_options": make_column_transform(
        dict.fromkeys(("opcao_simples", "opcao_mei"), fields.option)
    ),
    "normalize_dates": make_column_transform(dict.fromkeys(_DATE_FIELDS, date_digits)),
    "normalize_documents": make_column_transform(
        {
            "cnpj_cpf_socio": partner_document,
            "representante_legal": lambda text: fixed_digits(text, 11),
        }
    ),
    "normalize_postcode": make_column_transform(
        {"cep": lambda text: fixed_digits(text, 8)}
    ),
    "parse_capital": make_column_transform({"capital_social": amount}),
    "split_person_number": _extract_cpf_from_name,
    "blank_to_null": make_column_transform(dict.fromkeys(_FIELDS, null_if_blank)),
}


def apply_transforms(
    rows: DataFrame,
    names: Iterable[str],
    custom_transform: Transform | None = None,
    transforms: Mapping[str, Transform] = NAMED_TRANSFORMS,
) -> DataFrame:
    """Apply the named transforms in order, then ``custom_transform``. Raise ``ValueError`` for an unknown name."""
    for name in names:
        if name not in transforms:
            raise ValueError(
                f"Unknown transformation {name!r}; expected one of {', '.join(transforms)}"
            )
        rows = rows.transform(transforms[name])
    return rows.transform(custom_transform) if custom_transform else rows


def make_pandas_transform(
    func: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str | None = None
) -> Transform:
    """Create a transform that applies a pandas function to each batch. Pass ``schema`` if the output schema differs."""
    return lambda rows: rows.mapInPandas(
        lambda batches: map(func, batches), schema or rows.schema
    )
