"""Record-level views of establishments, partners, tax regimes, activities and companies, formatted for display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    find_in_set,
    lit,
    posexplode,
    split,
    when,
)

from cartorio import codes
from cartorio.functions.classify import (
    is_in_tax_regime,
    encode_option,
    describe_tax_regime_status,
)
from cartorio.functions.dates import parse_date
from cartorio.functions.documents import parse_cnpj_root, format_document
from cartorio.functions.fields import format_postcode
from cartorio.functions.labels import null_to_false, label
from cartorio.functions.numbers import integer
from cartorio.functions.text import tidy, trim
from cartorio.layouts import COMPANY_KEY
from cartorio.operators.joins import broadcast_if_small, with_code_description
from cartorio.sources.registry import (
    read_cleaned,
    read_raw,
    read_deduplicated,
    join_company_columns,
)
from cartorio.sources.tables import read_code_table
from cartorio.tuning import filter_in_place


def _regime_columns(regime: str) -> list[Column]:
    option = col(f"opcao_{regime}")
    opt_in_date = col(f"data_opcao_{regime}")
    exclusion_date = col(f"data_exclusao_{regime}")
    return [
        encode_option(option).alias(f"optante_{regime}"),
        label(option, codes.OPTION_STATUSES, "INDEFINIDO").alias(f"status_{regime}"),
        is_in_tax_regime(option, opt_in_date, exclusion_date).alias(f"ativo_{regime}"),
        describe_tax_regime_status(option, exclusion_date, opt_in_date).alias(
            f"situacao_{regime}"
        ),
    ]


def simples_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each company's Simples and MEI tax regime status from its option flags and dates."""
    regimes = read_cleaned(spark, data_dir, "simples")
    return regimes.select(
        "line_id",
        "snapshot",
        "cnpj_basico",
        *_regime_columns("simples"),
        *_regime_columns("mei"),
    )


def establishment_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's establishments with their company name and formatted CNPJ and postcode."""
    establishments = read_deduplicated(spark, data_dir, "estabelecimento")
    return join_company_columns(establishments, data_dir, "razao_social").select(
        "snapshot",
        "cnpj_completo",
        format_document(col("cnpj_completo")).alias("numero_formatado"),
        "razao_social",
        "nome_fantasia",
        format_postcode(col("cep")).alias("cep_formatado"),
        null_to_false(col("matriz_filial") == codes.HEAD_OFFICE).alias("is_matriz"),
        null_to_false(col("matriz_filial") == codes.BRANCH).alias("is_filial"),
        null_to_false(col("codigo_situacao") == codes.ACTIVE).alias("is_ativo"),
    )


def partner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners with formatted CPF/CNPJ numbers, person type flags and role descriptions."""
    roles = read_code_table(spark, data_dir, "qualificacao_socio")
    partners = read_cleaned(spark, data_dir, "socio")
    partner_type = col("identificador_socio")
    representative = col("representante_legal")
    return with_code_description(
        partners, "qualificacao_socio", roles, "descricao_qualificacao"
    ).select(
        "line_id",
        "snapshot",
        "cnpj_basico",
        "nome_socio",
        coalesce(format_document(col("cnpj_cpf_socio")), lit("")).alias(
            "documento_formatado"
        ),
        coalesce(format_document(representative), lit("")).alias(
            "representante_formatado"
        ),
        null_to_false(partner_type.isin(1, 2)).alias("is_pessoa_fisica"),
        null_to_false(partner_type == 3).alias("is_pessoa_juridica"),
        null_to_false(
            representative.isNotNull() & (col("nome_representante") != "")
        ).alias("has_representante"),
        "descricao_qualificacao",
    )


def secondary_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each establishment row into one row per secondary activity, with its list position and description."""
    establishments = read_cleaned(spark, data_dir, "estabelecimento").filter(
        col("cnae_secundaria").isNotNull()
    )
    exploded = establishments.select(
        "line_id",
        "snapshot",
        "cnpj_completo",
        col("codigo_cnae").alias("main_activity"),
        posexplode(split("cnae_secundaria", ",")).alias("place", "item"),
    )
    activities = exploded.withColumn("codigo_cnae", integer(col("item")))
    activities = filter_in_place(activities, col("codigo_cnae").isNotNull())
    cnae_lookup = broadcast_if_small(read_code_table(spark, data_dir, "cnae"))
    return activities.join(
        cnae_lookup, col("codigo_cnae") == col("id_subclasse"), "left"
    ).select(
        "line_id",
        (col("place") + 1).alias("position"),
        "snapshot",
        "cnpj_completo",
        "codigo_cnae",
        null_to_false(col("codigo_cnae") == col("main_activity")).alias("is_main"),
        "id_secao",
        "desc_subclasse",
    )


def _count_establishments_per_company(establishments: DataFrame) -> DataFrame:
    # Count distinct states with a bitmask (one bit per state) to avoid a second shuffle.
    state_index = find_in_set(
        "uf", lit(",".join((*codes.STATES, codes.FOREIGN_STATE_CODE)))
    )
    state_bitmask = bit_or(call_function("shiftleft", lit(1), state_index))
    return establishments.groupBy(*COMPANY_KEY).agg(
        count("*").alias("establishments"),
        count_if(col("codigo_situacao") == codes.ACTIVE).alias("active_establishments"),
        bit_count(state_bitmask).cast("bigint").alias("states"),
        F.min(parse_date(col("data_inicio_atividades"))).alias("first_opened"),
        F.min(
            when(col("matriz_filial") == codes.HEAD_OFFICE, col("cnpj_completo"))
        ).alias("head_office"),
    )


def _count_partners_per_company(raw_partners: DataFrame) -> DataFrame:
    partners = raw_partners.select(
        parse_cnpj_root(col("cnpj_basico")).alias("cnpj_basico"),
        "snapshot",
        tidy(col("nome_socio")).alias("name"),
        trim(col("cnpj_cpf_socio")).alias("document"),
    )
    return partners.distinct().groupBy(*COMPANY_KEY).agg(count("*").alias("partners"))


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize establishments, partners and tax regime in one row per company and snapshot.

    Every table is reduced to one row per company before the joins, so a large company cannot skew them.
    """
    join_keys = list(COMPANY_KEY)
    return (
        read_deduplicated(spark, data_dir, "empresa")
        .select(*join_keys, "razao_social")
        .join(
            _count_establishments_per_company(
                read_deduplicated(spark, data_dir, "estabelecimento")
            ),
            join_keys,
            "left",
        )
        .join(
            _count_partners_per_company(read_raw(spark, data_dir, "socio")),
            join_keys,
            "left",
        )
        .join(
            read_deduplicated(spark, data_dir, "simples").select(
                *join_keys, "opcao_simples"
            ),
            join_keys,
            "left",
        )
        .fillna(0, ["establishments", "active_establishments", "states", "partners"])
        .select(
            "snapshot",
            "cnpj_basico",
            "razao_social",
            "establishments",
            "active_establishments",
            "states",
            "first_opened",
            "head_office",
            "partners",
            "opcao_simples",
        )
    )
