"""Read the registry tables as raw, cleaned or deduplicated job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartorio.layouts import COMPANY_KEY
from cartorio.operators.cleaning import clean, normalize_nulls
from cartorio.operators.history import deduplicate_per_snapshot
from cartorio.operators.joins import JoinSide, salted_join
from cartorio.sources.tables import read_table

# Natural key of each entity within a snapshot. Partners have no such key.
RECORD_KEYS = {
    "empresa": "cnpj_basico",
    "estabelecimento": "cnpj_completo",
    "simples": "cnpj_basico",
}


def read_raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read all rows with their fields as strings and missing values normalized to null."""
    return normalize_nulls(read_table(spark, data_dir, entity), entity)


def read_cleaned(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read all rows with their fields typed and cleaned."""
    return clean(read_table(spark, data_dir, entity), entity)


def read_deduplicated(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read cleaned rows, keeping the last one loaded for each record key and snapshot."""
    return deduplicate_per_snapshot(
        read_cleaned(spark, data_dir, entity), RECORD_KEYS[entity]
    )


def join_company_columns(
    establishments: DataFrame, data_dir: str, *columns: str
) -> DataFrame:
    """Left-join ``columns`` from the deduplicated company record in the same snapshot. Unmatched rows get nulls."""
    spark = establishments.sparkSession
    companies = read_deduplicated(spark, data_dir, "empresa").select(
        *COMPANY_KEY, *columns
    )
    stored_establishments = read_cleaned(spark, data_dir, "estabelecimento")
    join_sides = [
        JoinSide(
            establishments, row_id=["cnpj_completo"], stored_like=stored_establishments
        ),
        JoinSide(companies, "left"),
    ]
    return salted_join(join_sides, COMPANY_KEY)
