"""Build, export and report on the panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from cartorio import codes
from cartorio.functions.classify import (
    get_activity_category,
    describe_tax_regime_status,
)
from cartorio.functions.labels import (
    all_matching_labels,
    any_of,
    first_matching_label,
    null_to_false,
    label,
)
from cartorio.functions.numbers import percent
from cartorio.layouts import PANEL_ENTITIES
from cartorio.operators.history import list_snapshots
from cartorio.operators.joins import broadcast_if_small
from cartorio.operators.panel import (
    PANEL_CODE_TABLES,
    PANEL_COMPRESSION,
    PanelFilter,
    assemble_panel,
    join_company_records,
    join_panel,
    get_panel_columns,
    build_weighted_panel,
)
from cartorio.operators.profiling import compute_distribution, count_rows_by_table
from cartorio.operators.ranking import top_n_per_group
from cartorio.quality.record_rules import panel_checks, panel_record_checks
from cartorio.sinks.incremental import MonthlyHistory
from cartorio.sinks.lake import Lake
from cartorio.sinks.text import export_csv
from cartorio.sources.registry import read_cleaned
from cartorio.sources.tables import available_code_tables, read_code_table
from cartorio.storage import resolve_output_folder

STANDARD_EXTRACTS = {
    "sp_simples_ativo": PanelFilter(
        state="SP", simples=True, include_inactive=False, include_former_simples=False
    ),
    "rj_todos": PanelFilter(state="RJ"),
    "mg_nao_optantes": PanelFilter(state="MG", simples=False, include_inactive=False),
    "baixadas": PanelFilter(status=codes.CLOSED),
}

REPORT_DIMENSIONS = (
    "opcao_simples",
    "opcao_mei",
    "descricao_matriz_filial",
    "descricao_situacao",
    "descricao_porte",
)


def _read_entity_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {entity: read_cleaned(spark, data_dir, entity) for entity in PANEL_ENTITIES}


def _read_code_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return available_code_tables(spark, data_dir, PANEL_CODE_TABLES)


def _read_weighted_panel(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return build_weighted_panel(
        _read_entity_tables(spark, data_dir),
        _read_code_tables(spark, data_dir),
        columns,
    )


def read_panel(
    spark: SparkSession, data_dir: str, keep: PanelFilter | None = None
) -> DataFrame:
    """Assemble and return the panel without writing it."""
    return assemble_panel(
        _read_entity_tables(spark, data_dir), _read_code_tables(spark, data_dir), keep
    )


def _write_panel(
    lake: Lake,
    tables: Mapping[str, DataFrame],
    code_tables: Mapping[str, DataFrame],
    keep: PanelFilter | None,
) -> DataFrame:
    panel_df = assemble_panel(tables, code_tables, keep)
    written_df = lake.write(
        "painel",
        panel_df,
        source=tables["estabelecimento"],
        compression=PANEL_COMPRESSION,
    )
    lake.report(
        "panel_row_counts", count_rows_by_table({**tables, "painel": written_df})
    )
    return written_df


def build_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep: PanelFilter | None = None,
) -> DataFrame:
    """Write the panel partitioned by month, with a report of input and output row counts."""
    return _write_panel(
        Lake(spark, output),
        _read_entity_tables(spark, data_dir),
        _read_code_tables(spark, data_dir),
        keep,
    )


def panel_from_lake(
    spark: SparkSession, data_dir: str, output: str, keep: PanelFilter | None = None
) -> DataFrame:
    """Write the panel like ``build_panel``, using existing cleaned tables in ``output`` and code tables in ``data_dir``."""
    lake = Lake(spark, output)
    tables = {entity: lake.read(entity) for entity in PANEL_ENTITIES}
    return _write_panel(lake, tables, _read_code_tables(spark, data_dir), keep)


def panel_without_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel without code tables, using built-in labels and no municipality lookup."""
    return assemble_panel(_read_entity_tables(spark, data_dir), {})


def panel_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extracts: Mapping[str, PanelFilter] = STANDARD_EXTRACTS,
) -> DataFrame:
    """Write one filtered panel per named extract. All extracts share a single join."""
    lake = Lake(spark, output)
    tables = _read_entity_tables(spark, data_dir)
    conditions = {
        name: panel_filter.condition() for name, panel_filter in extracts.items()
    }
    joined_df = join_panel(
        tables, _read_code_tables(spark, data_dir), any_of(conditions.values())
    )
    extracts_df = joined_df.select(
        explode(all_matching_labels(conditions)).alias("extract_name"),
        *get_panel_columns(joined_df),
    )
    table_names = [f"painel_{name}" for name in extracts]
    target_table = concat(lit("painel_"), "extract_name")
    lake.write_routed(
        table_names,
        target_table,
        extracts_df,
        source=tables["estabelecimento"],
        compression=PANEL_COMPRESSION,
    )
    return lake.read(table_names, extracts_df.schema)


def panel_with_activities(
    spark: SparkSession, data_dir: str, keep: PanelFilter | None = None
) -> DataFrame:
    """Enrich the panel with the description and top-level category of each establishment's CNAE activity."""
    panel_df = read_panel(spark, data_dir, keep)
    activities_df = broadcast_if_small(read_code_table(spark, data_dir, "cnae"))
    return panel_df.join(
        activities_df, col("codigo_cnae") == col("id_subclasse"), "left"
    ).select(
        *panel_df.columns,
        coalesce("desc_subclasse", lit(codes.NOT_INFORMED)).alias("descricao_cnae"),
        get_activity_category(col("id_secao")).alias("categoria_cnae"),
    )


def export_panel_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delimiter: str = ";",
    keep: PanelFilter | None = None,
) -> DataFrame:
    """Export the panel as CSV with a header, for use in reporting tools."""
    export_dir = f"{resolve_output_folder(spark, output)}/exports/painel_csv"
    return export_csv(read_panel(spark, data_dir, keep), export_dir, delimiter)


def append_panel_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each month's panel to the history table and return monthly and cumulative counts.

    Months already in the table are skipped, so the job is idempotent. The latest month is deliberately
    submitted twice, so the counts demonstrate that a repeated append adds no rows.
    """
    tables = _read_entity_tables(spark, data_dir)
    panel_df = assemble_panel(tables, _read_code_tables(spark, data_dir))
    history = MonthlyHistory(
        spark,
        f"{resolve_output_folder(spark, output)}/painel_historico",
        panel_df.schema,
        PANEL_COMPRESSION,
    )
    months = list_snapshots(tables["estabelecimento"])
    for month in [*months, *months[-1:]]:
        history.append(month, panel_df.filter(col("snapshot") == month))
    monthly_counts_df = (
        history.read()
        .groupBy("snapshot")
        .agg(
            F.count("*").alias("panel_rows"),
            count_distinct("cnpj_basico").alias("companies"),
            count_if(col("codigo_situacao") == codes.ACTIVE).alias("active_rows"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    return monthly_counts_df.withColumn(
        "table_rows", F.sum("panel_rows").over(Window.orderBy("snapshot"))
    )


def panel_report(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = REPORT_DIMENSIONS
) -> DataFrame:
    """Return each month's panel distribution by tax options, establishment type, status and company size."""
    weighted_df = _read_weighted_panel(spark, data_dir, dimensions)
    return compute_distribution(
        weighted_df, dimensions, ["snapshot"], codes.NOT_INFORMED, weight="rows"
    )


def top_states(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each month's top states by panel row count, with their percentage of the monthly total."""
    weighted_df = _read_weighted_panel(spark, data_dir, ["sigla_uf"])
    counts_df = weighted_df.groupBy("snapshot", "sigla_uf").agg(
        F.sum("rows").alias("row_count")
    )
    monthly_total = F.sum("row_count").over(Window.partitionBy("snapshot"))
    shares_df = counts_df.withColumn(
        "pct", percent(col("row_count"), monthly_total)
    ).dropna(subset="sigla_uf")
    ranked_df = top_n_per_group(
        shares_df, ["snapshot"], [desc("row_count"), "sigla_uf"], count
    )
    return ranked_df.select("snapshot", "position", "sigla_uf", "row_count", "pct")


def panel_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's establishment type, active flag, Simples and MEI status, and company size."""
    tables = _read_entity_tables(spark, data_dir)
    joined_df = join_company_records(
        tables["estabelecimento"], tables["empresa"], tables["simples"]
    )
    return joined_df.select(
        "line_id",
        "snapshot",
        "cnpj_basico",
        label(col("matriz_filial"), codes.ESTABLISHMENT_TYPES, "Indefinido").alias(
            "tipo_estabelecimento"
        ),
        null_to_false(col("codigo_situacao") == codes.ACTIVE).alias(
            "estabelecimento_ativo"
        ),
        describe_tax_regime_status(
            col("opcao_simples"), col("data_exclusao_simples")
        ).alias("situacao_simples"),
        describe_tax_regime_status(col("opcao_mei"), col("data_exclusao_mei")).alias(
            "situacao_mei"
        ),
        "natureza_juridica",
        "porte_empresa",
        null_to_false(col("porte_empresa") == 1).alias("is_microempresa"),
        null_to_false(col("porte_empresa") == 2).alias("is_pequena_empresa"),
    )


def validate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema rule violations in the assembled panel by month and field."""
    checks = panel_checks()
    violation_counts = [
        F.sum(when(checks[field], col("rows")).otherwise(0)).alias(field)
        for field in checks
    ]
    weighted_df = _read_weighted_panel(spark, data_dir, list(checks))
    counts_df = weighted_df.groupBy("snapshot").agg(
        F.sum("rows").alias("checked_rows"), *violation_counts
    )
    unpivoted_df = counts_df.unpivot(
        ["snapshot", "checked_rows"], list(checks), "field", "violations"
    )
    return unpivoted_df.select("snapshot", "field", "checked_rows", "violations")


def first_error_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's panel rows by the first field that fails validation; ``error`` is null for valid rows."""
    checks = panel_record_checks()
    weighted_df = _read_weighted_panel(spark, data_dir, list(checks))
    return weighted_df.groupBy(
        "snapshot", first_matching_label(checks).alias("error")
    ).agg(F.sum("rows").alias("row_count"))
