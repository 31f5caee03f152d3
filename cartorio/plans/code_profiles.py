"""Usage profiles of each code table across the dumps.

These jobs aggregate by code before classifying, so text rules run once per code, not per row,
and frequent codes cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    to_json,
    upper,
    when,
)

from cartorio import codes
from cartorio.functions import classify
from cartorio.functions.fields import normalize_code, normalize_description
from cartorio.functions.labels import contains_any, null_to_false
from cartorio.functions.numbers import long_integer
from cartorio.operators.joins import broadcast_if_small, union_all
from cartorio.sources.registry import read_cleaned, read_raw
from cartorio.sources.tables import CODE_LISTS, read_code_table

# The legal forms that most reports list separately.
MAIN_LEGAL_FORMS = (0, 1244, 2054, 2062, 2135, 2305, 3999)


def _read_lookup_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return broadcast_if_small(read_code_table(spark, data_dir, name))


def _row_count() -> Column:
    return count("*").alias("row_count")


def _count_by_status(status: int, output_col: str) -> Column:
    return count_if(col("codigo_situacao") == status).alias(output_col)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def municipality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments per month and municipality, with its region, capital flag and coordinate coverage."""
    code = col("codigo_municipio").alias("cod_mn_dados_abertos")
    counts = (
        read_cleaned(spark, data_dir, "estabelecimento")
        .groupBy("snapshot", code)
        .agg(_row_count(), _count_by_status(codes.ACTIVE, "active_rows"))
    )

    def has_coordinates(latitude_col: str, longitude_col: str) -> Column:
        return col(latitude_col).isNotNull() & col(longitude_col).isNotNull()

    return counts.join(
        _read_lookup_table(spark, data_dir, "municipio"), "cod_mn_dados_abertos"
    ).select(
        "snapshot",
        "codigo",
        concat("nome", lit("/"), "sigla_uf").alias("nome_completo"),
        classify.get_region(col("uf")).alias("regiao"),
        null_to_false(col("nome").isin(*codes.CAPITALS)).alias("is_capital"),
        (
            has_coordinates("latitude", "longitude")
            | has_coordinates("latitudegm", "longitudeg")
        ).alias("has_coordinates"),
        "row_count",
        "active_rows",
    )


def closure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments per month and status reason, with the reason's category and display labels."""
    counts = (
        read_cleaned(spark, data_dir, "estabelecimento")
        .groupBy("snapshot", col("codigo_motivo").alias("codigo"))
        .agg(_row_count(), _count_by_status(codes.CLOSED, "closed_rows"))
    )
    attributes = _alias_columns(
        classify.derive_reason_attributes(col("codigo"), col("descricao"))
    )
    enriched_df = counts.join(_read_lookup_table(spark, data_dir, "motivo"), "codigo")
    return enriched_df.select(
        "snapshot", "codigo", *attributes, "row_count", "closed_rows"
    )


def legal_nature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies per month and legal form, with its category, company type and display name."""
    code = normalize_code(col("natureza_juridica"), "natureza_juridica").alias("codigo")
    counts = (
        read_cleaned(spark, data_dir, "empresa")
        .groupBy("snapshot", code)
        .agg(_row_count())
    )
    description = normalize_description(col("codigo"), col("descricao"))
    attributes = _alias_columns(
        classify.derive_legal_form_attributes(col("codigo"), col("descricao"))
    )
    enriched_df = counts.join(
        _read_lookup_table(spark, data_dir, "natureza_juridica"), "codigo", "left"
    )
    return enriched_df.withColumn("descricao", description).select(
        "snapshot", "codigo", *attributes, "row_count"
    )


def _read_code_references(
    spark: SparkSession, data_dir: str, code_list: str
) -> DataFrame:
    """Read ``snapshot`` and ``codigo`` for every row of the dump that references ``code_list``."""
    if code_list == "qualificacao_socio":
        # Read the raw table: cleaning removes the placeholder roles 0 and 99, which must be counted here.
        role = long_integer(col("qualificacao_socio")).try_cast("int")
        return read_raw(spark, data_dir, "socio").select(
            "snapshot", role.alias("codigo")
        )
    entity, field = (
        ("estabelecimento", "codigo_motivo")
        if code_list == "motivo"
        else ("empresa", code_list)
    )
    return read_cleaned(spark, data_dir, entity).select(
        "snapshot", col(field).alias("codigo")
    )


def partner_role_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partners per month and role, with each role classified by the keywords in its description."""
    counts = (
        _read_code_references(spark, data_dir, "qualificacao_socio")
        .groupBy("snapshot", "codigo")
        .agg(_row_count())
    )
    attributes = _alias_columns(
        classify.derive_role_attributes(col("codigo"), col("descricao"))
    )
    enriched_df = counts.join(
        _read_lookup_table(spark, data_dir, "qualificacao_socio"), "codigo"
    )
    return enriched_df.select("snapshot", "codigo", *attributes, "row_count")


def _read_code_list_with_usage(
    spark: SparkSession, data_dir: str, code_list: str
) -> DataFrame:
    """Read a code list and add ``used_rows``, the number of rows referencing each code across all months."""
    usage_counts = (
        _read_code_references(spark, data_dir, code_list)
        .groupBy("codigo")
        .agg(count("*").alias("used_rows"))
    )
    return (
        read_code_table(spark, data_dir, code_list)
        .join(usage_counts, "codigo", "left")
        .fillna({"used_rows": 0})
    )


def default_code_families() -> dict[str, dict[str, Column]]:
    """Return predicates on (codigo, descricao) per code list: legal forms by code range, partner roles by keyword."""
    code = col("codigo")
    description = lower("descricao")
    return {
        "natureza_juridica": {
            **{
                f"band_{start}": code.between(start, start + 999)
                for start in (1000, 2000, 3000)
            },
            "band_4000": code >= 4000,
            "main": code.isin(*MAIN_LEGAL_FORMS),
        },
        "qualificacao_socio": {
            "partner": contains_any(description, codes.PARTNER_KEYWORDS),
            "management": contains_any(
                description, ("administrador", "diretor", "presidente")
            ),
            "abroad": contains_any(description, ("exterior",)),
        },
    }


def code_family_counts(
    spark: SparkSession,
    data_dir: str,
    families: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """List the codes in each family of a code list and count the rows that use them; see ``default_code_families``."""

    def aggregate_family(family: str, is_member: Column) -> Column:
        return struct(
            lit(family).alias("family"),
            sort_array(collect_list(when(is_member, col("codigo")))).alias("codes"),
            count_if(is_member).alias("code_count"),
            coalesce(F.sum(when(is_member, col("used_rows"))), lit(0)).alias(
                "used_rows"
            ),
        )

    return union_all(
        _read_code_list_with_usage(spark, data_dir, code_list)
        .agg(
            array(
                *(aggregate_family(*family) for family in family_predicates.items())
            ).alias("families")
        )
        .select(inline("families"))
        for code_list, family_predicates in (
            families or default_code_families()
        ).items()
    )


def code_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry of the three code lists in normalised form with its usage count, including unused codes."""

    def read_normalized_entries(code_list: str) -> DataFrame:
        code = normalize_code(col("codigo"), code_list)
        return _read_code_list_with_usage(spark, data_dir, code_list).select(
            lit(code_list).alias("tabela"),
            "codigo",
            code.alias("codigo_normalizado"),
            normalize_description(code, col("descricao")).alias("descricao"),
            "used_rows",
        )

    return union_all(map(read_normalized_entries, CODE_LISTS))


def activity_categories_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments per month, state and main activity category."""
    state = coalesce("uf", lit(codes.UNKNOWN)).alias("uf")
    counts = (
        read_cleaned(spark, data_dir, "estabelecimento")
        .groupBy("snapshot", state, "codigo_cnae")
        .count()
    )
    return (
        counts.join(
            _read_lookup_table(spark, data_dir, "cnae"),
            col("codigo_cnae") == col("id_subclasse"),
            "left",
        )
        .groupBy(
            "snapshot",
            "uf",
            classify.get_activity_category(col("id_secao")).alias("categoria"),
        )
        .agg(F.sum("count").alias("row_count"))
    )


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments per month and main activity, with its formatted code, hierarchy path and sector."""
    counts = (
        read_cleaned(spark, data_dir, "estabelecimento")
        .groupBy("snapshot", "codigo_cnae")
        .agg(_row_count(), _count_by_status(codes.ACTIVE, "active_rows"))
    )
    formatted_code = classify.format_activity_code(col("id_subclasse"))
    section = upper("id_secao")
    path_segments = [
        coalesce(col(f"id_{level}").cast("string"), lit("?"))
        for level in codes.ACTIVITY_LEVELS
    ]
    return counts.join(
        _read_lookup_table(spark, data_dir, "cnae"),
        col("codigo_cnae") == col("id_subclasse"),
    ).select(
        "snapshot",
        "id_subclasse",
        formatted_code.alias("codigo_formatado"),
        concat_ws(" - ", formatted_code, "desc_subclasse").alias("descricao_completa"),
        concat_ws(" > ", *path_segments).alias("caminho"),
        to_json(
            classify.build_activity_hierarchy(), {"ignoreNullFields": "false"}
        ).alias("hierarquia"),
        classify.get_activity_category(col("id_secao")).alias("categoria"),
        *(
            null_to_false(section.isin(*section_codes)).alias(f"is_{sector}")
            for sector, section_codes in codes.SECTOR_SECTIONS.items()
        ),
        "row_count",
        "active_rows",
    )
