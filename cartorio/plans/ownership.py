"""Analyze corporate ownership graphs and partners shared between companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct, substring, when

from cartorio.functions.documents import CNPJ_LENGTH, parse_cnpj_root
from cartorio.functions.text import digits, tidy, trim
from cartorio.operators.graph import connected_components, find_reachable_sinks
from cartorio.operators.overlaps import count_overlaps
from cartorio.sources.registry import read_raw
from cartorio.tuning import filter_in_place


def build_ownership_edges(raw_partners_df: DataFrame) -> DataFrame:
    """Build edges from each owned company (``source``) to its corporate partners (``target``), excluding self-loops."""
    candidates_df = raw_partners_df.filter(
        octet_length("cnpj_cpf_socio") >= CNPJ_LENGTH
    )
    document_digits = col("number")
    edges_df = candidates_df.withColumn("number", digits(col("cnpj_cpf_socio"))).select(
        "snapshot",
        parse_cnpj_root(col("cnpj_basico")).alias("source"),
        when(
            length(document_digits) == CNPJ_LENGTH,
            parse_cnpj_root(substring(document_digits, 1, 8)),
        ).alias("target"),
    )
    return filter_in_place(edges_df, col("source") != col("target"))


def corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies by connected component of the ownership graph, using the smallest CNPJ root as the group ID."""
    components_df = connected_components(
        build_ownership_edges(read_raw(spark, data_dir, "socio"))
    )
    return components_df.withColumnsRenamed(
        {"node": "cnpj_basico", "component": "group_id", "size": "group_size"}
    )


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owned company's ultimate parent companies and the shortest path length to each."""
    return find_reachable_sinks(
        build_ownership_edges(read_raw(spark, data_dir, "socio"))
    ).select(
        "snapshot",
        col("source").alias("cnpj_basico"),
        col("target").alias("owner_root"),
        col("depth").cast("int"),
    )


def related_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's partners, its shared partners, and the other companies with a partner in common.

    Partners are keyed by name and document number, masked or not. Counts are exact for any number of companies per partner.
    """
    name = tidy(col("nome_socio"))
    document = trim(col("cnpj_cpf_socio"))
    partners_df = read_raw(spark, data_dir, "socio").select(
        "snapshot",
        parse_cnpj_root(col("cnpj_basico")).alias("holder"),
        struct(name.alias("name"), document.alias("document")).alias("item"),
    )
    has_required_fields = (
        col("holder").isNotNull()
        & (col("item.name") != "")
        & (col("item.document") != "")
    )
    counts_df = count_overlaps(filter_in_place(partners_df, has_required_fields))
    return counts_df.toDF(
        "snapshot", "cnpj_basico", "partners", "shared_partners", "related_companies"
    )
