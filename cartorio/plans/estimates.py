"""Sketch-based aggregations with minimal shuffle: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from cartorio.codes import ALL, UNKNOWN
from cartorio.functions.text import is_blank, tidy, trim
from cartorio.operators.joins import broadcast_if_small
from cartorio.sources.registry import read_cleaned, read_raw
from cartorio.storage import materialize

# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Ratio of the frequent-value threshold to the average row count of a hash bucket.
BUCKETS_PER_FREQUENT_VALUE = 32


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies and establishments per state and snapshot, with totals over both dimensions.

    Each row is aggregated once into its group's HyperLogLog sketches; the totals are unions of those sketches.
    """
    key_columns = {"companies": "cnpj_basico", "establishments": "cnpj_completo"}
    sketch_aggs = [
        hll_sketch_agg(key, HLL_LG_CONFIG_K).alias(name)
        for name, key in key_columns.items()
    ]
    sketches = (
        read_cleaned(spark, data_dir, "estabelecimento")
        .groupBy("snapshot", coalesce("uf", lit(UNKNOWN)).alias("uf"))
        .agg(count("*").alias("rows"), *sketch_aggs)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in key_columns
    ]
    totals = sketches.cube("snapshot", "uf").agg(
        F.sum("rows").alias("row_count"), *estimates
    )
    return totals.fillna(ALL, ["snapshot", "uf"])


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate share capital quantiles per snapshot and company size; size 0 means unknown."""
    quantiles = percentile_approx(
        "capital_social", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    aggregated = (
        read_cleaned(spark, data_dir, "empresa")
        .groupBy("snapshot", coalesce("porte_empresa", lit(0)).alias("porte_empresa"))
        .agg(count("capital_social").alias("row_count"), quantiles.alias("quantiles"))
    )
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return aggregated.filter(col("row_count") > 0).select(
        "snapshot", "porte_empresa", "row_count", *quantile_columns
    )


def frequent_partners(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return the partners that account for more than ``share`` of a snapshot's partner rows.

    The first pass counts rows per hash bucket. A partner can only exceed the threshold if its bucket does, and a
    snapshot has fewer than ``1 / share`` such buckets. The second pass computes exact counts for their partners only.
    """
    name = col("nome_socio")
    document = col("cnpj_cpf_socio")
    num_buckets = int(BUCKETS_PER_FREQUENT_VALUE / share)
    partners = (
        read_raw(spark, data_dir, "socio")
        .filter(~is_blank(name) & ~is_blank(document))
        .select(
            "snapshot",
            tidy(name).alias("nome_socio"),
            trim(document).alias("cnpj_cpf_socio"),
        )
        .withColumn("bucket", pmod(xxhash64(name, document), lit(num_buckets)))
    )
    threshold = F.sum("count").over(Window.partitionBy("snapshot")) * share
    bucket_counts = (
        partners.groupBy("snapshot", "bucket").count().withColumn("floor", threshold)
    )
    candidate_buckets = materialize(
        bucket_counts.filter(col("count") > col("floor")).drop("count")
    )
    return (
        partners.join(broadcast_if_small(candidate_buckets), ["snapshot", "bucket"])
        .groupBy("snapshot", "nome_socio", "cnpj_cpf_socio", "floor")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") > col("floor"))
        .drop("floor")
    )
