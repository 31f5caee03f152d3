"""Load monthly snapshots from archives or extracted files, build subsets and the panel, and publish to the catalog."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from cartorio import codes, storage
from cartorio.layouts import ENTITIES, PANEL_ENTITIES
from cartorio.operators.cleaning import normalize_nulls
from cartorio.operators.joins import broadcast_if_small, union_all
from cartorio.operators.loading import (
    LINEAGE_COLUMNS,
    summarize_archives,
    broken_lines,
    compute_line_id_offsets,
    no_records,
    parse_raw_records,
)
from cartorio.operators.panel import (
    PANEL_CODE_TABLES,
    PANEL_COMPRESSION,
    PanelFilter,
    assemble_panel,
    get_panel_columns,
)
from cartorio.plans.ingest import is_private_company
from cartorio.plans.repair import repair_and_write, summarize_repairs
from cartorio.plans.validation import (
    checked_rows,
    error_patterns,
    summarize_error_patterns,
)
from cartorio.quality.repair import INVALID
from cartorio.quality.rules import format_errors
from cartorio.session import for_each_table, run_concurrently
from cartorio.sinks.lake import Lake, overwrite_month_partitions
from cartorio.sinks.month_load import MonthLoad, roots_of
from cartorio.sources import landing
from cartorio.sources.archives import extract, read_blocks
from cartorio.sources.tables import (
    SCHEMAS,
    available_code_tables,
    source_table_for,
    literal_table,
    table_path,
)

log = logging.getLogger(__name__)

ACTIVE_IN_SAO_PAULO = PanelFilter(state="SP", status=codes.ACTIVE)

_MONTH_SUMMARY_SCHEMA = (
    "entity string, snapshot string, archives bigint, failed_archives bigint, broken_lines bigint, "
    "loaded_rows bigint, distinct_roots bigint, published boolean"
)
_TABLE_SUMMARY_SCHEMA = (
    "table_name string, snapshot string, row_count bigint, distinct_roots bigint, root_sum bigint, "
    "invalid_rows bigint, published boolean"
)


def _collect_control_totals(
    tables: dict[str, DataFrame],
) -> dict[str, tuple[int, int, int]]:
    """Read back each written table and return its row count, distinct CNPJ root count and sum of CNPJ roots."""
    cnpj_root = col("cnpj_basico")
    totals_df = (
        roots_of(tables)
        .groupBy("table_name")
        .agg(count("*"), count_distinct(cnpj_root), F.sum(cnpj_root))
        .fillna(0)
    )
    return dict.fromkeys(tables, (0, 0, 0)) | {
        row.table_name: row[1:] for row in totals_df.collect()
    }


def monthly_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str | None = None,
    entities: Sequence[str] = ENTITIES,
    database: str | None = None,
) -> DataFrame:
    """Load a month (the latest by default) into cleaned tables, and publish it if it is complete.

    A failed archive does not stop the others, but the catalog is only updated if no archive failed and every
    entity has readable rows. Returns one summary row per entity.
    """
    deliveries_df = landing.read_deliveries(spark, data_dir)
    month = month or max(landing.list_month_folders(deliveries_df), default=None)
    if month is None:
        return literal_table(spark, [], _MONTH_SUMMARY_SCHEMA)

    load = MonthLoad(Lake(spark, output), deliveries_df, month)
    load.run(entities)
    totals = _collect_control_totals(load.tables)
    row_counts = {entity: totals[entity][0] for entity in entities}
    code_tables = available_code_tables(spark, data_dir)
    is_published = load.is_complete(row_counts) and load.publish(
        code_tables, sum(row_counts.values()), database
    )
    summary = [
        (entity, month, *load.file_counts(entity), *totals[entity][:2], is_published)
        for entity in entities
    ]
    return literal_table(spark, summary, _MONTH_SUMMARY_SCHEMA)


def _validate_blocks(lake: Lake, blocks: DataFrame) -> dict[str, int]:
    """Write a validation summary of the raw records in ``blocks`` and return the invalid row count per entity."""
    validated_dfs = (
        checked_rows(normalize_nulls(parse_raw_records(blocks, entity), entity), entity)
        for entity in ENTITIES
    )
    with storage.saved_steps(lake.spark) as materialize:
        summary_df = lake.report(
            "validation_summary",
            summarize_error_patterns(
                materialize(union_all(map(error_patterns, validated_dfs)))
            ),
        )
    return {
        row.entity: row.invalid_rows
        for row in summary_df.filter(col("snapshot") == codes.ALL).collect()
    }


def load_with_subsets_and_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str | None = None,
    private_rule: str | None = "range",
    subset_state: str | None = "SP",
    keep: PanelFilter = ACTIVE_IN_SAO_PAULO,
    database: str | None = None,
) -> DataFrame:
    """Run the standard pipeline: ``monthly_load`` plus a validation summary, two subsets and a filtered panel.

    The subsets are private companies matching ``private_rule`` and establishments in ``subset_state``; pass None
    to skip either. ``keep`` filters the panel by state and status and controls whether it includes inactive
    establishments. The panel is only built for a complete month. A failed subset or panel is listed in the
    ``failed_outputs`` report and does not block publishing the month. Returns one summary row per table.
    """
    subsets = (
        {"empresa_privada": ("empresa", is_private_company(private_rule))}
        if private_rule
        else {}
    )
    if state := subset_state and codes.normalize_state_code(subset_state):
        subsets[f"uf_{state.lower()}"] = "estabelecimento", col("uf") == state
    deliveries_df = landing.read_deliveries(spark, data_dir)
    lake = Lake(spark, output)
    month = month or max(landing.list_month_folders(deliveries_df), default=None)
    if month is None:
        return literal_table(spark, [], _TABLE_SUMMARY_SCHEMA)

    load = MonthLoad(lake, deliveries_df, month)
    code_tables = available_code_tables(spark, data_dir)
    with storage.staging_folder(spark) as staging_dir:
        blocks = load.extract(ENTITIES, staging_dir)
        tasks = [
            partial(_validate_blocks, lake, blocks),
            partial(load.write_tables, blocks, ENTITIES),
        ]
        invalid_counts = dict.fromkeys(ENTITIES, 0) | run_concurrently(spark, tasks)[0]
    totals = _collect_control_totals(load.tables)
    row_counts = {entity: totals[entity][0] for entity in ENTITIES}
    is_complete = load.is_complete(row_counts)

    def write_derived_table(name: str) -> tuple[int, int, int]:
        if name in subsets:
            entity, condition = subsets[name]
            written_df = lake.write_month(
                name,
                month,
                load.tables[entity].filter(condition),
                may_empty=row_counts[entity] > 0,
            )
        else:
            written_df = lake.write_month(
                name,
                month,
                assemble_panel(load.tables, code_tables, keep),
                PANEL_COMPRESSION,
            )
        return (
            (0, 0, 0)
            if written_df is None
            else _collect_control_totals({name: written_df})[name]
        )

    derived_names = [*subsets, "painel"] if is_complete else list(subsets)
    totals |= for_each_table(spark, "write", derived_names, write_derived_table)
    lake.report(
        "failed_outputs",
        literal_table(spark, zip(derived_names - totals.keys()), "table_name string"),
    )
    is_published = is_complete and load.publish(
        code_tables, sum(row_counts.values()), database
    )
    table_names = [*ENTITIES, *subsets, "painel"]
    summary = [
        (
            name,
            month,
            *totals.get(name, (0, 0, 0)),
            invalid_counts.get(name),
            is_published,
        )
        for name in table_names
    ]
    return literal_table(spark, summary, _TABLE_SUMMARY_SCHEMA)


def _load_months(
    lake: Lake, deliveries_df: DataFrame, start_month: str, from_archives: bool
) -> DataFrame:
    """Load months as independent, concurrent runs. If one fails, the others finish before the error is raised."""
    spark = lake.spark
    months = [
        month
        for month in landing.list_month_folders(deliveries_df)
        if month >= start_month
    ]
    loads = [MonthLoad(lake, deliveries_df, month, from_archives) for month in months]
    run_concurrently(spark, [partial(load.run, ENTITIES) for load in loads])

    file_counts = [
        (load.month, entity, *load.file_counts(entity)[:2])
        for load in loads
        for entity in load.counts
    ]
    file_counts_df = literal_table(
        spark,
        file_counts,
        "snapshot string, entity string, files bigint, failed_files bigint",
    )
    cnpj_root = col("cnpj_basico")
    monthly_tables = [load.tables for load in loads] or [
        {"empresa": no_records(spark, "empresa")}
    ]
    row_stats_df = (
        union_all(map(roots_of, monthly_tables))
        .groupBy("snapshot", col("table_name").alias("entity"))
        .agg(
            count("*").alias("loaded_rows"),
            count_if(cnpj_root.isNull()).alias("null_roots"),
            F.min(cnpj_root).alias("min_root"),
            F.max(cnpj_root).alias("max_root"),
        )
    )
    return file_counts_df.join(row_stats_df, ["snapshot", "entity"], "left").fillna(
        0, ["loaded_rows", "null_roots"]
    )


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_month: str = "2024-11",
) -> DataFrame:
    """Load archives from ``start_month`` onward into monthly partitions, and summarize by month and entity."""
    summary_df = _load_months(
        Lake(spark, output), landing.read_deliveries(spark, data_dir), start_month, True
    )
    return summary_df.withColumnsRenamed(
        {"files": "archives", "failed_files": "failed_archives"}
    )


def ingest_extracted_files(
    spark: SparkSession, data_dir: str, output: str | None = None, start_month: str = ""
) -> DataFrame:
    """Load each month's extracted dump files, routed by file name, and summarize by month and entity.

    Non-text files and files with no records count as failed and are listed in the run log.
    """
    deliveries_df = landing.read_deliveries(spark, data_dir, landing.EXTRACTED)
    return _load_months(Lake(spark, output), deliveries_df, start_month, False)


def _get_or_extract_blocks(
    load: MonthLoad, entities: Sequence[str], force: bool
) -> DataFrame:
    """Return the extracted text blocks for ``entities``, saving them so that a restart can skip extraction."""
    lake, month = load.lake, load.month
    extract_dir = lake.folder("extracted", month)
    input_versions = [load.inputs[entity].deliveries for entity in entities]
    if not force and all(
        lake.is_made_from("extracted", month, version) for version in input_versions
    ):
        return read_blocks(lake.spark, extract_dir)
    blocks = load.extract(entities, extract_dir)
    for version in input_versions:
        lake.record_input("extracted", month, version)
    return blocks


def _build_panel_in_stages(
    lake: Lake, data_dir: str, area: str, month: str | None, force: bool
) -> DataFrame:
    spark = lake.spark
    from_archives = area != landing.EXTRACTED
    completed_months = lake.finished_months("estabelecimento")
    code_tables = available_code_tables(spark, data_dir)
    if completed_months and not landing.has_area(spark, data_dir, area):
        deliveries_df = literal_table(spark, [], SCHEMAS["landing_files"])
    else:
        deliveries_df = landing.read_deliveries(spark, data_dir, area)
    month = month or max(
        landing.list_month_folders(deliveries_df) or completed_months, default=None
    )
    empty_tables = {entity: no_records(spark, entity) for entity in PANEL_ENTITIES}
    if month is None:
        return assemble_panel(empty_tables, code_tables)

    load = MonthLoad(lake, deliveries_df, month, from_archives)
    delivered_entities = [entity for entity in PANEL_ENTITIES if entity in load.inputs]
    if entities_to_load := [
        entity
        for entity in delivered_entities
        if force or not load.is_up_to_date(entity)
    ]:
        load.write_tables(
            _get_or_extract_blocks(load, entities_to_load, force), entities_to_load
        )
        lake.report(
            "skipped_files",
            load.listing().filter(col("entity").isNull()).drop("entity"),
        )
    tables = {
        entity: lake.read(entity, month=month)
        for entity in empty_tables
        if lake.has(entity, month)
    } | load.tables
    missing_entities = sorted(empty_tables.keys() - tables.keys())
    lake.report(
        "absent_entities", literal_table(spark, zip(missing_entities), "entity string")
    )
    if missing_entities:
        log.warning(
            "%s has neither files nor a finished table for %s",
            month,
            ", ".join(missing_entities),
        )
        if not from_archives:
            return assemble_panel(empty_tables, code_tables)

    incomplete_entities = {
        *missing_entities,
        *(entity for entity in entities_to_load if not load.is_up_to_date(entity)),
    }
    source_paths = [
        lake.folder(entity, month) for entity in tables.keys() - incomplete_entities
    ]
    fingerprint = storage.fingerprint_paths(
        spark,
        source_paths
        + [table_path(data_dir, source_table_for(name)) for name in PANEL_CODE_TABLES],
    )
    if not force and lake.is_made_from("painel", month, fingerprint):
        written_df = lake.read("painel", month=month)
        return written_df.select(*get_panel_columns(written_df))
    panel_df = assemble_panel(empty_tables | tables, code_tables)
    written_df = lake.write_month(
        "painel", month, panel_df, PANEL_COMPRESSION, may_empty=not incomplete_entities
    )
    if written_df is None:
        return panel_df.limit(0)
    lake.record_input("painel", month, fingerprint)
    return written_df


def panel_from_archives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Build a month's panel from its archives in three stages: extract, load and join.

    Unless ``force`` is set, a stage is skipped if its result in ``output`` is up to date with its input.
    A completed entity table with no archives is reused as is. If ``data_dir`` has extracted files but no landing
    area, the job starts from the extracted files.
    """
    has_archives, has_extracted_files = (
        landing.has_area(spark, data_dir, area)
        for area in (landing.LANDING, landing.EXTRACTED)
    )
    area = (
        landing.EXTRACTED
        if has_extracted_files and not has_archives
        else landing.LANDING
    )
    return _build_panel_in_stages(Lake(spark, output), data_dir, area, month, force)


def panel_from_extracted_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Build a month's panel like ``panel_from_archives``, starting from extracted files.

    No panel is built if any of its three entities has neither an input file nor a completed table. See the
    ``absent_entities`` and ``skipped_files`` reports and the run log for missing or skipped inputs.
    """
    return _build_panel_in_stages(
        Lake(spark, output), data_dir, landing.EXTRACTED, month, force
    )


def repair_loaded_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and repair records from all monthly archives, returning each record's errors, status and lineage.

    Raw records are written to ``<output>/raw``, which serves as ``data_dir`` for the validation, history and report
    jobs. Repaired and rejected rows are written to monthly tables, as in ``repair.run_table_repair``.
    """
    lake = Lake(spark, output)
    deliveries_df = landing.read_deliveries(spark, data_dir).filter(
        landing.in_month_folder()
    )

    def load_and_repair(
        blocks: DataFrame, offsets_df: DataFrame, entity: str
    ) -> DataFrame:
        records_df = parse_raw_records(blocks, entity).join(
            broadcast_if_small(offsets_df), ["file_id", "member_no"]
        )
        raw_df = records_df.select(
            (col("offset") + col("line_no")).alias("line_id"), "*"
        ).drop("offset")
        raw_df = overwrite_month_partitions(
            raw_df, table_path(f"{lake.root}/raw", entity)
        )
        repaired_df = union_all(
            repair_and_write(lake, normalize_nulls(raw_df, entity), entity)
        )
        errors = col("initial_errors").alias("errors")
        return repaired_df.select(
            *LINEAGE_COLUMNS,
            "snapshot",
            lit(entity).alias("entity"),
            errors,
            "row_status",
            "cnpj_basico",
        )

    def quarantine_bad_input(blocks: DataFrame) -> None:
        malformed_df, source_df = (
            df.withColumn("snapshot", col("folder"))
            for df in (broken_lines(blocks), blocks)
        )
        archive_summary_df = summarize_archives(
            blocks, lake.write("broken_lines", malformed_df, source=source_df)
        )
        lake.report("failed_archives", archive_summary_df.dropna(subset="failure"))

    with storage.staging_folder(spark) as staging_dir, storage.saved_steps(
        spark
    ) as materialize:
        blocks = extract(
            landing.fetch_latest_files(landing.filter_dump_archives(deliveries_df)),
            staging_dir,
        )
        offsets_df = materialize(compute_line_id_offsets(blocks))
        tasks = [
            partial(quarantine_bad_input, blocks),
            *(
                partial(load_and_repair, blocks, offsets_df, entity)
                for entity in ENTITIES
            ),
        ]
        results_df = union_all(run_concurrently(spark, tasks)[1:])
        lake.report(
            "validation_summary",
            summarize_error_patterns(materialize(error_patterns(results_df))),
        )
    lake.report("repair_report", summarize_repairs(results_df))
    is_valid = col("row_status") != INVALID
    return results_df.withColumns(
        {
            "errors": format_errors("errors"),
            "row_status": when(is_valid, col("row_status")).otherwise("removed"),
            "cnpj_basico": when(is_valid, col("cnpj_basico")),
        }
    )
