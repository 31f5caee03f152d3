"""Cast and clean raw dump fields without dropping rows or shuffling.

Columns outside the layout, such as ``line_id`` and ``snapshot``, pass through and come first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartorio.functions import documents, fields
from cartorio.functions.classify import classify_status
from cartorio.functions.numbers import (
    amount,
    integer,
    long_integer,
    null_if_out_of_range,
)
from cartorio.functions.text import null_if_missing, tidy
from cartorio.layouts import get_entity_fields
from cartorio.tuning import built_once


def _company_columns() -> dict[str, Column]:
    return {
        "cnpj_basico": documents.parse_cnpj_root(col("cnpj_basico")),
        "razao_social": fields.clean_legal_name(col("razao_social")),
        "natureza_juridica": integer(col("natureza_juridica")),
        "qualificacao_responsavel": integer(col("qualificacao_responsavel")),
        "capital_social": amount(col("capital_social")),
        "porte_empresa": fields.company_size(col("porte_empresa")),
        "ente_federativo_responsavel": tidy(col("ente_federativo_responsavel")),
        "cpf_extraido": documents.extract_cpf(col("razao_social")),
    }


def _establishment_columns() -> dict[str, Column]:
    return {
        "cnpj_basico": documents.parse_cnpj_root(col("cnpj_basico")),
        "matriz_filial": null_if_out_of_range(integer(col("matriz_filial")), 1, 2),
        "nome_fantasia": fields.clean_trade_name(col("nome_fantasia")),
        "codigo_situacao": null_if_out_of_range(integer(col("codigo_situacao")), 1, 99),
        "data_situacao_cadastral": col("data_situacao_cadastral"),
        "codigo_motivo": integer(col("codigo_motivo")),
        "nome_cidade_exterior": tidy(col("nome_cidade_exterior")),
        "data_inicio_atividades": col("data_inicio_atividades"),
        "codigo_cnae": integer(col("codigo_cnae")),
        "cnae_secundaria": col("cnae_secundaria"),
        "uf": fields.state(col("uf")),
        "codigo_municipio": integer(col("codigo_municipio")),
        "cep": fields.clean_postcode(col("cep")),
        "cnpj_completo": build_establishment_cnpj(),
    }


def _tax_regime_columns() -> dict[str, Column]:
    return {
        "cnpj_basico": documents.parse_cnpj_root(col("cnpj_basico")),
        "opcao_simples": fields.option(col("opcao_simples")),
        "data_opcao_simples": col("data_opcao_simples"),
        "data_exclusao_simples": col("data_exclusao_simples"),
        "opcao_mei": fields.option(col("opcao_mei")),
        "data_opcao_mei": col("data_opcao_mei"),
        "data_exclusao_mei": col("data_exclusao_mei"),
    }


def _partner_columns() -> dict[str, Column]:
    return {
        "cnpj_basico": documents.parse_cnpj_root(col("cnpj_basico")),
        "identificador_socio": long_integer(col("identificador_socio")),
        "nome_socio": fields.proper_name(col("nome_socio")),
        "cnpj_cpf_socio": documents.partner_document(col("cnpj_cpf_socio")),
        "qualificacao_socio": fields.role(col("qualificacao_socio")),
        "data_entrada_sociedade": col("data_entrada_sociedade"),
        "pais": fields.proper_name(col("pais")),
        "representante_legal": fields.representative(col("representante_legal")),
        "nome_representante": fields.proper_name(col("nome_representante")),
        "qualificacao_representante_legal": fields.role(
            col("qualificacao_representante_legal")
        ),
        "faixa_etaria": col("faixa_etaria"),
    }


_COLUMN_BUILDERS: dict[str, Callable[[], dict[str, Column]]] = {
    "empresa": _company_columns,
    "estabelecimento": _establishment_columns,
    "simples": _tax_regime_columns,
    "socio": _partner_columns,
}


@built_once
def _null_normalized_fields(entity: str) -> list[Column]:
    return [
        null_if_missing(col(field)).alias(field) for field in get_entity_fields(entity)
    ]


@built_once
def _cleaned_fields(entity: str) -> list[Column]:
    return [column.alias(name) for name, column in _COLUMN_BUILDERS[entity]().items()]


def get_passthrough_columns(df: DataFrame, entity: str) -> list[str]:
    """Return the columns of a raw table that are not in the entity's layout."""
    return [column for column in df.columns if column not in get_entity_fields(entity)]


def build_establishment_cnpj() -> Column:
    """Build the full CNPJ from the raw establishment fields."""
    root = documents.parse_cnpj_root(col("cnpj_basico"))
    return documents.build_cnpj(root, col("cnpj_ordem"), col("cnpj_dv"))


def is_missing_cnpj() -> Column:
    """Check whether a row of the stored dump lacks a full CNPJ, without cleaning its other fields."""
    branch = null_if_missing(col("cnpj_ordem"))
    check_digits = null_if_missing(col("cnpj_dv"))
    return (
        documents.parse_cnpj_root(col("cnpj_basico")).isNull()
        | branch.isNull()
        | check_digits.isNull()
    )


def normalize_nulls(raw_df: DataFrame, entity: str) -> DataFrame:
    """Replace the dump's missing-value tokens with null, leaving other values as raw text."""
    return raw_df.select(
        *get_passthrough_columns(raw_df, entity), *_null_normalized_fields(entity)
    )


def with_status_type(establishments: DataFrame) -> DataFrame:
    """Add ``tipo_situacao_cadastral`` unless the column already exists."""
    if "tipo_situacao_cadastral" in establishments.columns:
        return establishments
    status_type = classify_status(col("codigo_situacao"), col("codigo_motivo"))
    return establishments.withColumn("tipo_situacao_cadastral", status_type)


def clean(raw_df: DataFrame, entity: str) -> DataFrame:
    """Cast and clean the fields of ``entity``. Unparseable values become null."""
    cleaned = normalize_nulls(raw_df, entity).select(
        *get_passthrough_columns(raw_df, entity), *_cleaned_fields(entity)
    )
    return with_status_type(cleaned) if entity == "estabelecimento" else cleaned
