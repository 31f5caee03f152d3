"""Economic indicators from the registry: openings and closures, survival, sectors and local specialization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    percentile,
    struct,
    trunc,
    upper,
    when,
    year,
)

from cartorio import codes
from cartorio.functions.dates import parse_date, year_month
from cartorio.functions.labels import null_to_false
from cartorio.functions.numbers import percent
from cartorio.layouts import COMPANY_KEY
from cartorio.operators.history import deduplicate_per_snapshot
from cartorio.operators.joins import broadcast_if_small
from cartorio.operators.ranking import top_n_per_group
from cartorio.sources.registry import (
    read_cleaned,
    read_deduplicated,
    join_company_columns,
)
from cartorio.sources.tables import read_code_table
from cartorio.storage import materialize

FIRST_YEAR_DAYS = 365


def _read_establishment_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated establishments with ``opened_on`` and, for closed ones, ``closed_on``."""
    is_closed = col("codigo_situacao") == codes.CLOSED
    date_columns = {
        "opened_on": parse_date(col("data_inicio_atividades")),
        "closed_on": when(is_closed, parse_date(col("data_situacao_cadastral"))),
    }
    return deduplicate_per_snapshot(
        read_cleaned(spark, data_dir, "estabelecimento").withColumns(date_columns),
        "cnpj_completo",
    )


def _read_active_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deduplicated(spark, data_dir, "estabelecimento").filter(
        col("codigo_situacao") == codes.ACTIVE
    )


def openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly establishment openings and closures, with a running net total, per snapshot and state."""
    events = _read_establishment_lifecycles(spark, data_dir).fillna(
        {"uf": codes.UNKNOWN}
    )
    events = events.unpivot(
        ["snapshot", "uf"], ["opened_on", "closed_on"], "event", "day"
    ).dropna(subset="day")
    monthly_counts = events.groupBy(
        "snapshot", "uf", trunc("day", "month").alias("month")
    ).agg(
        *(
            count_if(col("event") == f"{name}_on").alias(name)
            for name in ("opened", "closed")
        )
    )
    running_total = F.sum(col("opened") - col("closed")).over(
        Window.partitionBy("snapshot", "uf").orderBy("month")
    )
    return monthly_counts.select(
        "snapshot",
        "uf",
        year_month(col("month")).alias("year_month"),
        "opened",
        "closed",
        running_total.alias("stock"),
    )


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute establishment survival metrics by opening year and company size.

    The exact median is computed from a histogram of lifetimes in days, whose size is bounded by the date range.
    """
    establishments = _read_establishment_lifecycles(spark, data_dir).dropna(
        subset="opened_on"
    )
    days_open = datediff("closed_on", "opened_on")
    histogram = (
        join_company_columns(establishments, data_dir, "porte_empresa")
        .groupBy(
            "snapshot",
            year("opened_on").alias("opening_year"),
            coalesce("porte_empresa", lit(0)).alias("porte_empresa"),
            when(days_open >= 0, days_open).alias("lifetime"),
        )
        .agg(
            F.count("*").alias("rows"),
            count_if(col("codigo_situacao") == codes.ACTIVE).alias("active"),
        )
    )
    lifetime = col("lifetime")
    row_count = col("rows")
    return histogram.groupBy("snapshot", "opening_year", "porte_empresa").agg(
        F.sum(row_count).alias("establishments"),
        percent(F.sum("active"), F.sum(row_count)).alias("active_pct"),
        F.sum(when(lifetime.isNotNull(), row_count).otherwise(0)).alias("closed"),
        F.sum(when(lifetime <= FIRST_YEAR_DAYS, row_count).otherwise(0)).alias(
            "closed_first_year"
        ),
        percentile(lifetime, 0.5, row_count).alias("median_days"),
    )


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active establishments, their companies and tax regime adoption by division, section and overall."""
    company_key = list(COMPANY_KEY)
    cnae_lookup = broadcast_if_small(read_code_table(spark, data_dir, "cnae"))
    # Pre-aggregate to one row per company and division so that large companies do not skew the next join.
    division_counts = (
        _read_active_establishments(spark, data_dir)
        .join(cnae_lookup, col("codigo_cnae") == col("id_subclasse"), "left")
        .groupBy(
            *company_key,
            coalesce(upper("id_secao"), lit("?")).alias("secao"),
            coalesce("id_divisao", lit(-1)).alias("divisao"),
        )
        .count()
    )
    regime_flags = {
        regime: null_to_false(col(f"opcao_{regime}") == "S")
        for regime in ("simples", "mei")
    }
    regimes = deduplicate_per_snapshot(
        read_cleaned(spark, data_dir, "simples").withColumns(regime_flags),
        "cnpj_basico",
    )

    def build_rollup_key(level: str, section: Column, division: Column) -> Column:
        return struct(
            lit(level).alias("level"), section.alias("secao"), division.alias("divisao")
        )

    # Exploding the rollup keys preserves the join's partitioning by company; grouping sets would add a shuffle.
    rollup_keys = array(
        build_rollup_key("divisao", col("secao"), col("divisao")),
        build_rollup_key("secao", col("secao"), lit(0)),
        build_rollup_key("total", lit("*"), lit(0)),
    )
    company_counts = (
        division_counts.join(regimes, company_key, "left")
        .select(*company_key, *regime_flags, "count", inline(rollup_keys))
        .groupBy(*company_key, *regime_flags, "level", "secao", "divisao")
        .agg(F.sum("count").alias("count"))
    )
    return company_counts.groupBy("snapshot", "level", "secao", "divisao").agg(
        F.sum("count").alias("establishments"),
        F.count("*").alias("companies"),
        *(count_if(regime).alias(f"{regime}_companies") for regime in regime_flags),
    )


def top_activities_per_municipality(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each municipality's most common activities with their location quotient (local / national share)."""
    municipality_key = ["snapshot", "codigo_municipio"]
    activity_key = ["snapshot", "codigo_cnae"]
    establishments = _read_active_establishments(spark, data_dir).dropna(
        subset=["codigo_municipio", "codigo_cnae"]
    )
    counts = materialize(
        establishments.groupBy(*municipality_key, "codigo_cnae").agg(
            F.count("*").alias("establishments")
        )
    )

    def sum_by(keys: list[str], alias: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("establishments").alias(alias))

    local_share = col("establishments") / col("in_place")
    return (
        top_n_per_group(
            counts, municipality_key, [desc("establishments"), "codigo_cnae"], count
        )
        .join(sum_by(municipality_key, "in_place"), municipality_key)
        .join(
            sum_by(activity_key, "in_activity").join(
                sum_by(["snapshot"], "in_snapshot"), "snapshot"
            ),
            activity_key,
        )
        .select(
            *municipality_key,
            "position",
            "codigo_cnae",
            "establishments",
            local_share.alias("local_share"),
            (local_share / (col("in_activity") / col("in_snapshot"))).alias(
                "concentration"
            ),
        )
    )
