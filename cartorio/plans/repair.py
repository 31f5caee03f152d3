"""Repair the raw dumps: keep valid and correctable rows, and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from cartorio.functions.numbers import percent
from cartorio.layouts import ENTITIES
from cartorio.operators.joins import union_all
from cartorio.quality.repair import CORRECTED, INVALID, repair
from cartorio.sinks.lake import Lake
from cartorio.sources.registry import read_raw

_MAIN_ESTABLISHMENT_FIELDS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "matriz_filial",
    "nome_fantasia",
    "codigo_situacao",
    "codigo_motivo",
    "codigo_cnae",
    "uf",
    "codigo_municipio",
    "cep",
)


def run_table_repair(
    spark: SparkSession,
    data_dir: str,
    entity: str,
    output: str | None = None,
    *,
    correct: bool = True,
    keep_invalid: bool = False,
) -> DataFrame:
    """Write the repaired and removed rows with their corrections and errors, and return the repaired table.

    If ``correct`` is false, no corrections are attempted. If ``keep_invalid`` is true, rows that still fail
    validation remain in the table, uncorrected and with the status ``invalid``.
    """
    repaired, _ = repair_and_write(
        Lake(spark, output),
        read_raw(spark, data_dir, entity),
        entity,
        correct,
        keep_invalid,
    )
    return repaired.drop("corrections", "initial_errors", "errors", "original")


def repair_and_write(
    lake: Lake,
    raw_df: DataFrame,
    entity: str,
    correct: bool = True,
    keep_invalid: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Repair and write raw rows in one pass, then read back the repaired and removed tables."""
    repaired_table = f"{entity}_repaired"
    removed_table = f"{entity}_removed"
    target_table = (
        lit(repaired_table)
        if keep_invalid
        else when(col("row_status") == INVALID, removed_table).otherwise(repaired_table)
    )
    df = repair(raw_df, entity, correct=correct, revert_invalid=keep_invalid)
    lake.write_routed([repaired_table, removed_table], target_table, df, source=raw_df)
    return lake.read(repaired_table, df.schema), lake.read(removed_table, df.schema)


def repair_empresa(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: bool
) -> DataFrame:
    """Repair company CNPJ roots, names and capital; see ``run_table_repair`` for the options."""
    return run_table_repair(spark, data_dir, "empresa", output, **options)


def repair_estabelecimento(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: bool
) -> DataFrame:
    """Repair establishment CNPJs, postcodes and states. Write all fields but return only the main ones."""
    repaired = run_table_repair(spark, data_dir, "estabelecimento", output, **options)
    return repaired.select(
        "line_id", "snapshot", *_MAIN_ESTABLISHMENT_FIELDS, "row_status"
    )


def repair_simples(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: bool
) -> DataFrame:
    """Repair CNPJ roots and opt-in flags in tax-regime rows; see ``run_table_repair`` for the options."""
    return run_table_repair(spark, data_dir, "simples", output, **options)


def repair_socio(
    spark: SparkSession, data_dir: str, output: str | None = None, **options: bool
) -> DataFrame:
    """Repair CNPJ roots, CPF/CNPJ numbers and names in partner rows; see ``run_table_repair`` for the options."""
    return run_table_repair(spark, data_dir, "socio", output, **options)


def _compute_repair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["snapshot", "row_status", "corrections"]
    return union_all(
        repair(read_raw(spark, data_dir, entity), entity).select(
            lit(entity).alias("entity"), *columns
        )
        for entity in ENTITIES
    )


def repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a repair would keep, correct and remove per entity and snapshot, without writing output."""
    return summarize_repairs(_compute_repair_outcomes(spark, data_dir))


def summarize_repairs(outcomes: DataFrame) -> DataFrame:
    """Compute the ``repair_report`` metrics from rows with entity, snapshot and row_status columns."""
    status = col("row_status")
    original_count = count("*")
    cleaned_count = count_if(status != INVALID)
    corrected_count = count_if(status == CORRECTED)
    return outcomes.groupBy("entity", "snapshot").agg(
        original_count.alias("original_rows"),
        cleaned_count.alias("cleaned_rows"),
        corrected_count.alias("corrected_rows"),
        (original_count - cleaned_count).alias("removed_rows"),
        percent(corrected_count, original_count).alias("correction_rate"),
        percent(cleaned_count, original_count).alias("success_rate"),
    )


def correction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successfully corrected rows by entity, snapshot and changed field."""
    field = explode(when(col("row_status") == CORRECTED, col("corrections")))
    changes = _compute_repair_outcomes(spark, data_dir).withColumn("field", field)
    return changes.groupBy("entity", "snapshot", "field").agg(
        count("*").alias("corrected_rows")
    )
