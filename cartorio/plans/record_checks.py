"""Record-level validation: each row's first failed rule, check digits, and code table violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from cartorio.functions.documents import (
    CNPJ_LENGTH,
    CPF_LENGTH,
    is_valid_cnpj,
    is_valid_cpf,
)
from cartorio.functions.labels import first_matching_label
from cartorio.functions.text import digits
from cartorio.operators.cleaning import build_establishment_cnpj
from cartorio.operators.joins import union_all
from cartorio.quality import record_rules
from cartorio.quality.rules import explode_failed_checks
from cartorio.sources.registry import read_cleaned, read_raw
from cartorio.sources.tables import CODE_LISTS, read_code_table


def first_error_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed rule for each company and tax-regime row, or null if all rules pass."""
    checks = {
        "empresa": record_rules.company_checks(),
        "simples": record_rules.tax_regime_checks(),
    }
    return union_all(
        read_raw(spark, data_dir, entity).select(
            lit(entity).alias("entity"),
            "line_id",
            "snapshot",
            first_matching_label(checks[entity]).alias("error"),
        )
        for entity in checks
    )


def first_error_estabelecimento(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed rule for each establishment, including the CNPJ check digit rules."""
    df = read_raw(spark, data_dir, "estabelecimento").withColumn(
        "cnpj_completo", build_establishment_cnpj()
    )
    error = first_matching_label(record_rules.establishment_checks())
    return df.select("line_id", "snapshot", "cnpj_completo", error.alias("error"))


def first_error_socio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed rule for each partner row, or null if all rules pass."""
    error = first_matching_label(record_rules.partner_checks())
    return read_raw(spark, data_dir, "socio").select(
        "line_id", "snapshot", error.alias("error")
    )


def check_partner_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each partner's CPF/CNPJ and validate the check digits of complete numbers."""
    raw_document = col("cnpj_cpf_socio")
    number = col("number")
    document = col("document")
    kind_conditions = {
        "missing": raw_document.isNull(),
        "masked": raw_document.contains("*"),
        "person": length(number) == CPF_LENGTH,
        "company": length(number) == CNPJ_LENGTH,
    }
    return (
        read_raw(spark, data_dir, "socio")
        .withColumn("number", digits(raw_document))
        .withColumn("kind", first_matching_label(kind_conditions, "other"))
        .withColumn("document", when(col("kind").isin("person", "company"), number))
        .withColumn("is_valid", is_valid_cpf(document) | is_valid_cnpj(document))
        .select("line_id", "snapshot", "kind", "document", "is_valid")
    )


def validate_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rule violations in the municipality table, with the number of establishment rows each affects."""
    code = col("cod_mn_dados_abertos").alias("codigo_municipio")
    municipalities = read_code_table(spark, data_dir, "municipio")
    violations = explode_failed_checks(
        municipalities, record_rules.municipality_checks(), "codigo", code
    )
    usage_counts = (
        read_cleaned(spark, data_dir, "estabelecimento")
        .groupBy("codigo_municipio")
        .count()
    )
    affected_rows = coalesce("count", lit(0)).alias("affected_rows")
    return violations.join(usage_counts, "codigo_municipio", "left").select(
        "codigo", "rule", affected_rows
    )


def validate_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rule violations in the CNAE activity hierarchy and the three code lists."""

    def find_violations(
        name: str, code_column: str, checks: record_rules.Checks
    ) -> DataFrame:
        columns = lit(name).alias("table_name"), col(code_column).cast("bigint").alias(
            "code"
        )
        return explode_failed_checks(
            read_code_table(spark, data_dir, name), checks, *columns
        )

    code_list_violations = [
        find_violations(name, "codigo", record_rules.code_list_checks(name))
        for name in CODE_LISTS
    ]
    return union_all(
        [
            find_violations("cnae", "id_subclasse", record_rules.activity_checks()),
            *code_list_violations,
        ]
    )
