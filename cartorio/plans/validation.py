"""Validate the raw dumps against their schema rules and report the results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    inline_outer,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from cartorio.codes import ALL
from cartorio.functions.dates import parse_date, year_month
from cartorio.functions.labels import any_of, first_matching_label, label
from cartorio.functions.numbers import percent
from cartorio.layouts import ENTITIES
from cartorio.operators.cleaning import build_establishment_cnpj
from cartorio.operators.joins import union_all
from cartorio.operators.ranking import top_n_per_group
from cartorio.quality.rules import Rule, explode_failed_checks, format_errors
from cartorio.quality.schema_rules import schema_rules
from cartorio.session import for_each_table
from cartorio.sinks.lake import Lake
from cartorio.sources.registry import read_raw
from cartorio.storage import materialize

VERY_LOW_SUCCESS, MODERATE_SUCCESS = 50, 80
HIGH_ERROR_THRESHOLD = 10


def checked_rows(raw_df: DataFrame, entity: str) -> DataFrame:
    """Validate raw rows, adding ``entity``, ``is_valid`` and ``errors``. Missing values must be null."""
    return schema_rules(entity).check(raw_df).withColumn("entity", lit(entity))


def _read_and_validate(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return checked_rows(read_raw(spark, data_dir, entity), entity)


def validate(
    spark: SparkSession,
    data_dir: str,
    entity: str,
    output: str | None = None,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Split a dump into valid and quarantine tables and return the errors, one per row and field."""
    raw_df = read_raw(spark, data_dir, entity)
    lake = Lake(spark, output)
    validated_df = schema_rules(entity).extended(extra_rules).check(raw_df)
    valid_table = f"{entity}_valid"
    quarantine_table = f"{entity}_quarantine"
    target_table = when(col("is_valid"), valid_table).otherwise(quarantine_table)
    lake.write_routed(
        [valid_table, quarantine_table], target_table, validated_df, source=raw_df
    )
    errors_df = lake.read(quarantine_table, validated_df.schema).select(
        "line_id", "snapshot", inline("errors")
    )
    return errors_df.select("line_id", "field", "snapshot", "error_type", "value")


def validate_empresa(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate companies, reporting missing fields, unparseable or out-of-range numbers and invalid names."""
    return validate(spark, data_dir, "empresa", output)


def validate_estabelecimento(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate establishments, reporting missing CNPJ roots and non-integer codes."""
    return validate(spark, data_dir, "estabelecimento", output)


def validate_simples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate tax-regime rows, reporting unparseable CNPJ roots and opt-in flags other than S or N."""
    return validate(spark, data_dir, "simples", output)


def validate_socio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate partners, reporting unparseable codes and invalid names and CPF/CNPJ numbers."""
    return validate(spark, data_dir, "socio", output)


def error_patterns(checked: DataFrame) -> DataFrame:
    """Count rows per combination of errors. The number of combinations is bounded by the rules, not the data size."""
    counts_df = checked.groupBy(
        "entity", "snapshot", "errors.field", "errors.error_type"
    ).agg(F.count("*").alias("rows"))
    return counts_df.select(
        "entity", "snapshot", arrays_zip("field", "error_type").alias("errors"), "rows"
    )


def validation_summary(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Return success rates and warnings per table and snapshot, per table, and overall.

    A table that cannot be read is logged and skipped.
    """
    patterns_by_entity = for_each_table(
        spark,
        "validate",
        entities,
        lambda entity: materialize(
            error_patterns(_read_and_validate(spark, data_dir, entity))
        ),
    )
    if not patterns_by_entity:
        raise RuntimeError(f"None of the tables in {data_dir} could be validated")
    return summarize_error_patterns(union_all(patterns_by_entity.values()))


def summarize_error_patterns(patterns_df: DataFrame) -> DataFrame:
    """Aggregate materialized ``error_patterns`` output into the ``validation_summary`` report."""

    def weighted_sum(per_row: Column) -> Column:
        return coalesce(F.sum(col("rows") * per_row.cast("int")), lit(0))

    def exceeds_error_threshold(error_type: str) -> Column:
        return (
            weighted_sum(
                size(F.filter("errors", lambda error: error.error_type == error_type))
            )
            > HIGH_ERROR_THRESHOLD
        )

    total_rows = weighted_sum(lit(1))
    valid_rows = weighted_sum(size("errors") == 0)
    success_rate = percent(valid_rows, total_rows)
    warnings = {
        "very_low": success_rate < VERY_LOW_SUCCESS,
        "moderate": success_rate < MODERATE_SUCCESS,
    }
    metrics = [
        total_rows.alias("total_rows"),
        valid_rows.alias("valid_rows"),
        (total_rows - valid_rows).alias("invalid_rows"),
        weighted_sum(size("errors")).alias("error_count"),
        success_rate.alias("success_rate"),
        first_matching_label(warnings, "none").alias("warning"),
        exceeds_error_threshold("value").alias("many_value_errors"),
        exceeds_error_threshold("type").alias("many_type_errors"),
    ]
    by_table_df = patterns_df.groupingSets(
        [["entity", "snapshot"], ["entity"]], "entity", "snapshot"
    ).agg(*metrics)
    # A rollup would omit the grand total row when all tables are empty.
    return union_all([by_table_df, patterns_df.agg(*metrics)]).fillna(
        ALL, ["entity", "snapshot"]
    )


def top_validation_errors(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the most common validation errors across all dumps and snapshots, with their percentage of all errors."""
    group_cols = ["entity", "field", "error_type"]
    patterns_df = union_all(
        error_patterns(_read_and_validate(spark, data_dir, entity))
        for entity in ENTITIES
    )
    # With plain ``inline``, the optimizer would infer a filter for rows with errors and evaluate every rule twice.
    errors_df = patterns_df.select("entity", "rows", inline_outer("errors")).dropna(
        subset="field"
    )
    counts_df = errors_df.groupBy(*group_cols).agg(F.sum("rows").alias("error_count"))
    # The number of groups is bounded by the rules, so their counts fit in a single array.
    ranked_errors = sort_array(
        collect_list(
            struct((-col("error_count")).alias("rank"), *group_cols, "error_count")
        )
    )
    top_errors_df = counts_df.agg(
        F.slice(ranked_errors, 1, count).alias("top"),
        F.sum("error_count").alias("all_errors"),
    )
    return top_errors_df.select(
        "all_errors", posexplode("top").alias("place", "error")
    ).select(
        (col("place") + 1).alias("position"),
        *(f"error.{column}" for column in (*group_cols, "error_count")),
        percent(col("error.error_count"), col("all_errors")).alias("pct"),
    )


def validation_samples(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` valid and ``count`` invalid rows per dump and snapshot, with their errors."""
    base_cols = ["entity", "line_id", "snapshot", "is_valid"]
    validated_df = union_all(
        _read_and_validate(spark, data_dir, entity).select(
            *base_cols, "cnpj_basico", "errors"
        )
        for entity in ENTITIES
    )
    samples_df = top_n_per_group(
        validated_df, ["entity", "snapshot", "is_valid"], ["line_id"], count
    )
    return samples_df.select(
        *base_cols, "position", "cnpj_basico", format_errors("errors").alias("errors")
    )


def validate_first_rows(
    spark: SparkSession, data_dir: str, sample_size: int = 1000
) -> DataFrame:
    """Return the success rate of the first rows of each dump and snapshot, as a quick check before a full load.

    The sample cutoffs, one per dump and snapshot, are computed from the line IDs alone. They are pushed down to the
    scans as filters, so the remaining rows are skipped.
    """
    group_cols = ["entity", "snapshot"]
    raw_dfs = {
        entity: read_raw(spark, data_dir, entity).withColumn("entity", lit(entity))
        for entity in ENTITIES
    }
    line_ids_df = union_all(
        raw_df.select(*group_cols, "line_id") for raw_df in raw_dfs.values()
    )
    cutoffs_df = (
        top_n_per_group(line_ids_df, group_cols, ["line_id"], sample_size)
        .groupBy(*group_cols)
        .agg(F.max("line_id").alias("last"))
    )
    totals_df = line_ids_df.groupBy(*group_cols).agg(F.count("*").alias("total_rows"))
    snapshot_stats = cutoffs_df.join(totals_df, group_cols).collect()

    def validate_sample(entity: str) -> DataFrame:
        entity_stats = [row for row in snapshot_stats if row.entity == entity]
        snapshot = col("snapshot")
        in_sample = any_of(
            (snapshot == row.snapshot) & (col("line_id") <= row.last)
            for row in entity_stats
        )
        total_rows = label(
            snapshot, {row.snapshot: row.total_rows for row in entity_stats}
        ).cast("bigint")
        validated_df = schema_rules(entity).check(raw_dfs[entity].filter(in_sample))
        return validated_df.select(
            *group_cols, total_rows.alias("total_rows"), "is_valid"
        )

    validated_rows = F.count("*")
    valid_rows = count_if("is_valid")
    return (
        union_all(map(validate_sample, ENTITIES))
        .groupBy(*group_cols, "total_rows")
        .agg(
            validated_rows.alias("validated_rows"),
            valid_rows.alias("valid_rows"),
            percent(valid_rows, validated_rows).alias("success_rate"),
        )
    )


def establishment_date_checks() -> dict[str, Column]:
    """Return checks for establishment dates that are unparseable or out of chronological order."""
    opening_text = col("data_inicio_atividades")
    status_text = col("data_situacao_cadastral")
    opening_date = parse_date(opening_text)
    status_date = parse_date(status_text)
    return {
        "opening_not_a_date": opening_date.isNull() & opening_text.isNotNull(),
        "status_not_a_date": status_date.isNull() & status_text.isNotNull(),
        "status_before_opening": status_date < opening_date,
        "opening_after_snapshot": year_month(opening_date) > col("snapshot"),
    }


def validate_date_rules(
    spark: SparkSession, data_dir: str, checks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the establishments that fail the given checks, which default to the date checks.

    ``checks`` maps each rule name to a condition on the raw fields that is true when the rule is violated.
    """
    raw_df = read_raw(spark, data_dir, "estabelecimento")
    violations_df = explode_failed_checks(
        raw_df, establishment_date_checks() if checks is None else checks, "*"
    )
    return violations_df.select(
        "line_id", "rule", "snapshot", build_establishment_cnpj().alias("cnpj_completo")
    )
