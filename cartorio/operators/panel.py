"""The panel: one denormalised row per establishment, with its company, tax regime and municipality."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from cartorio import codes
from cartorio.functions.labels import all_of, null_to_false, label
from cartorio.layouts import COMPANY_KEY, LAYOUTS
from cartorio.operators.cleaning import with_status_type
from cartorio.operators.joins import (
    JoinSide,
    broadcast_if_small,
    with_code_description,
    salted_join,
)
from cartorio.tuning import built_once

log = logging.getLogger(__name__)

PANEL_CODE_TABLES = ("motivo", "natureza_juridica", "municipio")
PANEL_COMPRESSION = "zstd"

PANEL_COLUMNS = (
    "snapshot",
    "cnpj_basico",
    "matriz_filial",
    "descricao_matriz_filial",
    "codigo_situacao",
    "descricao_situacao",
    "tipo_situacao_cadastral",
    "descricao_tipo_situacao",
    "codigo_motivo",
    "descricao_motivo",
    "data_situacao_cadastral",
    "data_inicio_atividades",
    "codigo_cnae",
    "natureza_juridica",
    "descricao_natureza_juridica",
    "porte_empresa",
    "descricao_porte",
    "opcao_simples",
    "data_opcao_simples",
    "data_exclusao_simples",
    "opcao_mei",
    "data_opcao_mei",
    "data_exclusao_mei",
    "codigo_ibge",
    "nome_municipio",
    "uf",
    "sigla_uf",
)

# Lineage columns that identify a row's source line in a raw table or an archive.
_ROW_ID_COLUMNS = ("line_id", "file_id", "member_no", "line_no")


@dataclass(frozen=True)
class PanelFilter:
    """Filter criteria for the establishments in a panel. Criteria set to ``None`` are not applied."""

    state: str | None = None
    status: int | None = None
    simples: bool | None = None
    include_inactive: bool = True
    include_former_simples: bool = True
    include_abroad: bool = False

    def condition(self) -> Column:
        """Build the filter predicate for the rows of ``join_panel``."""
        predicates = []
        if self.state is not None:
            predicates.append(col("location") == codes.normalize_state_code(self.state))
        if self.status is not None:
            predicates.append(col("codigo_situacao") == self.status)
        if self.simples is not None:
            predicates.append(
                null_to_false(col("opcao_simples") == codes.OPTION_LABELS["S"])
                == self.simples
            )
        if not self.include_inactive:
            predicates.append(col("codigo_situacao") == codes.ACTIVE)
        if not self.include_former_simples:
            predicates.append(col("data_exclusao_simples").isNull())
        if not self.include_abroad:
            predicates.append(~col("own_state").eqNullSafe(codes.FOREIGN_STATE_CODE))
        return all_of(predicates)


def _get_row_id_columns(df: DataFrame) -> list[str]:
    return [column for column in _ROW_ID_COLUMNS if column in df.columns] or df.columns


def _build_company_join_side(df: DataFrame, fields: list[str], how: str) -> JoinSide:
    return JoinSide(
        df.select(
            *COMPANY_KEY, *fields, xxhash64(*_get_row_id_columns(df)).alias("row_hash")
        ),
        how,
        ["row_hash"],
    )


def join_company_records(
    establishments: DataFrame, companies: DataFrame, tax_regimes: DataFrame
) -> DataFrame:
    """Inner join establishments to companies and left join them to tax regimes."""
    regime_fields = [field for field in LAYOUTS["simples"] if field not in COMPANY_KEY]
    join_sides = [
        JoinSide(establishments, row_id=_get_row_id_columns(establishments)),
        _build_company_join_side(
            companies, ["natureza_juridica", "porte_empresa"], "inner"
        ),
        _build_company_join_side(tax_regimes, regime_fields, "left"),
    ]
    return salted_join(join_sides, COMPANY_KEY).drop("row_hash")


def _with_location(df: DataFrame, municipalities: DataFrame | None) -> DataFrame:
    """Add the municipality columns and ``location``: the municipality's state, falling back to the establishment's."""
    if municipalities is None:
        return df.withColumn("location", col("own_state"))
    lookup_df = municipalities.select(
        col("cod_mn_dados_abertos").alias("codigo_municipio"),
        col("codigo").alias("codigo_ibge"),
        col("nome").alias("nome_municipio"),
        "uf",
        "sigla_uf",
    )
    joined_df = df.join(broadcast_if_small(lookup_df), "codigo_municipio", "left")
    return joined_df.withColumn("location", coalesce("sigla_uf", "own_state"))


@built_once
def _option_labels() -> dict[str, Column]:
    return {
        name: label(col(name), codes.OPTION_LABELS, codes.NOT_INFORMED)
        for name in ("opcao_simples", "opcao_mei")
    }


@built_once
def _establishment_labels() -> dict[str, Column]:
    return {
        "descricao_matriz_filial": label(
            col("matriz_filial"), codes.ESTABLISHMENT_TYPES, codes.NOT_INFORMED
        ),
        "descricao_situacao": label(
            col("codigo_situacao"), codes.STATUSES, codes.NOT_INFORMED
        ),
        "descricao_tipo_situacao": label(
            col("tipo_situacao_cadastral"), codes.STATUS_TYPES, "Outras Situações"
        ),
    }


def _with_description(
    df: DataFrame,
    code_col: str,
    code_list: DataFrame | None,
    fallback_labels: Mapping[int, str],
    output_col: str,
) -> DataFrame:
    if code_list is None:
        return df.withColumn(
            output_col, label(col(code_col), fallback_labels, codes.NOT_INFORMED)
        )
    return with_code_description(df, code_col, code_list, output_col)


def _describe_establishments(
    df: DataFrame, code_tables: Mapping[str, DataFrame]
) -> DataFrame:
    df = df.withColumns(_establishment_labels())
    return _with_description(
        df,
        "codigo_motivo",
        code_tables.get("motivo"),
        codes.BUILT_IN_REASONS,
        "descricao_motivo",
    )


def _describe_companies(
    df: DataFrame, code_tables: Mapping[str, DataFrame]
) -> DataFrame:
    df = df.withColumn(
        "descricao_porte",
        label(col("porte_empresa"), codes.COMPANY_SIZES, codes.NOT_INFORMED),
    )
    legal_forms = code_tables.get("natureza_juridica")
    return _with_description(
        df,
        "natureza_juridica",
        legal_forms,
        codes.BUILT_IN_LEGAL_FORMS,
        "descricao_natureza_juridica",
    )


def _prepare_join_sides(
    tables: Mapping[str, DataFrame], code_tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, ...]:
    """Prepare the establishments, companies and tax regimes for the join."""
    for name in PANEL_CODE_TABLES:
        if name not in code_tables:
            log.warning(
                "The code table %s is absent; the panel is built without it", name
            )
    establishments = with_status_type(tables["estabelecimento"]).withColumnRenamed(
        "uf", "own_state"
    )
    # Options are labelled before the join, so that a company without a tax-regime row keeps nulls.
    return (
        establishments,
        tables["empresa"],
        tables["simples"].withColumns(_option_labels()),
    )


def join_panel(
    tables: Mapping[str, DataFrame],
    code_tables: Mapping[str, DataFrame],
    predicate: Column | None = None,
) -> DataFrame:
    """Join the panel's source tables, retaining the intermediate columns that filters refer to.

    ``tables`` holds the cleaned establishments, companies and tax regimes by entity. Duplicate join keys
    multiply rows. A missing code table logs a warning: code lists fall back to built-in labels,
    and the municipality columns are omitted if their table is missing.

    Labels and descriptions are added after the shuffle, so that only codes are shuffled.
    """
    establishments, companies, tax_regimes = _prepare_join_sides(tables, code_tables)
    municipalities = code_tables.get("municipio")
    if predicate is None:
        joined_df = _with_location(
            join_company_records(establishments, companies, tax_regimes), municipalities
        )
    else:
        # Add the location first so that the optimizer can push the predicate down below the shuffle.
        joined_df = join_company_records(
            _with_location(establishments, municipalities), companies, tax_regimes
        ).filter(predicate)
    return _describe_companies(
        _describe_establishments(joined_df, code_tables), code_tables
    )


def build_weighted_panel(
    tables: Mapping[str, DataFrame],
    code_tables: Mapping[str, DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    """Return the panel's ``snapshot`` and ``columns``, weighted by the panel row count in ``rows``.

    Intended for reports. Each table is pre-aggregated to distinct values per company before the join and the
    counts are multiplied, which avoids row explosion from large companies or duplicate keys.
    """
    join_keys = list(COMPANY_KEY)

    def pre_aggregate(df: DataFrame, count_col: str) -> DataFrame:
        group_cols = [
            column
            for column in df.columns
            if column in columns and column not in join_keys
        ]
        return df.groupBy(*join_keys, *group_cols).agg(count("*").alias(count_col))

    establishments, companies, tax_regimes = _prepare_join_sides(tables, code_tables)
    establishments = _describe_establishments(
        _with_location(establishments, code_tables.get("municipio")), code_tables
    )
    weight = col("establishments") * col("companies") * coalesce("regimes", lit(1))
    return (
        pre_aggregate(establishments, "establishments")
        .join(
            pre_aggregate(_describe_companies(companies, code_tables), "companies"),
            join_keys,
        )
        .join(pre_aggregate(tax_regimes, "regimes"), join_keys, "left")
        .select("snapshot", *columns, weight.alias("rows"))
    )


def get_panel_columns(df: DataFrame) -> list[str]:
    """Return the panel columns present in ``df``, in ``PANEL_COLUMNS`` order."""
    available_cols = set(df.columns)
    return [column for column in PANEL_COLUMNS if column in available_cols]


def assemble_panel(
    tables: Mapping[str, DataFrame],
    code_tables: Mapping[str, DataFrame],
    panel_filter: PanelFilter | None = None,
) -> DataFrame:
    """Build the panel with its published schema; see ``join_panel``."""
    panel_df = join_panel(
        tables, code_tables, panel_filter.condition() if panel_filter else None
    )
    return panel_df.select(*get_panel_columns(panel_df))
