"""Ingest raw registry tables into cleaned tables, subsets, exports and the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
)

from cartorio import codes
from cartorio.functions.dates import date_digits, parse_date
from cartorio.functions.text import null_if_blank
from cartorio.layouts import ENTITIES
from cartorio.operators.cleaning import clean
from cartorio.operators.joins import union_all
from cartorio.operators.transforms import Transform, apply_transforms
from cartorio.session import for_each_table, run_concurrently
from cartorio.sinks.catalog import (
    StoredTable,
    publish,
    store_version,
    unreadable_files,
    exclude_files,
)
from cartorio.sinks.lake import Lake
from cartorio.sinks.text import export_json
from cartorio.sources.delimited import lines_to_records
from cartorio.sources.dump_files import (
    number_malformed_lines,
    read_dump_lines,
    classify_files,
)
from cartorio.sources.registry import read_cleaned, read_raw
from cartorio.sources.tables import (
    CODE_TABLES,
    extract_code_table,
    source_table_for,
    read_table,
    table_path,
)
from cartorio.storage import resolve_output_folder, saved_steps
from cartorio.tuning import filter_in_place


def ingest(
    spark: SparkSession,
    data_dir: str,
    entity: str,
    output: str | None = None,
    then: Transform | None = None,
) -> DataFrame:
    """Clean an entity's dump, apply the optional ``then`` transform, and write it partitioned by month."""
    cleaned_df = read_cleaned(spark, data_dir, entity)
    return Lake(spark, output).write(
        entity,
        then(cleaned_df) if then else cleaned_df,
        source=cleaned_df if then else None,
    )


def ingest_empresa(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed, cleaned companies, moving sole traders' CPFs from their names to a separate column."""
    return ingest(spark, data_dir, "empresa", output)


def ingest_estabelecimento(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed, cleaned establishments with their full CNPJ and status type."""
    return ingest(spark, data_dir, "estabelecimento", output)


def ingest_simples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write tax regime records with yes/no values normalized to S and N."""
    return ingest(spark, data_dir, "simples", output)


def ingest_socio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write partners with normalized names, fixed-length document numbers and placeholders replaced by null."""
    return ingest(spark, data_dir, "socio", output)


def ingest_dump_files(
    spark: SparkSession,
    data_dir: str,
    entity: str,
    output: str | None = None,
    month: str | None = None,
    separator: str | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Ingest an entity's extracted dump files from ``data_dir``, quarantining malformed lines.

    Files are selected by name; unmatched and non-text files are listed in the ``skipped_files`` report.
    Pass ``month`` unless the files are in partition folders such as ``snapshot=2025-01``. The separator and encoding
    are detected per file unless specified. Spark splits the files, so this job suits multi-gigabyte inputs.
    """
    lake = Lake(spark, output)
    with saved_steps(spark) as materialize:
        files_df = materialize(classify_files(spark, data_dir, entity))
        lake.report("skipped_files", files_df.dropna(subset="reason"))
        lines_df = read_dump_lines(
            spark,
            data_dir,
            files_df.filter(col("reason").isNull()),
            separator,
            encoding,
            materialize,
        )
        if month is not None:
            lines_df = lines_df.withColumn("snapshot", lit(month))
        cleaned_df = clean(
            lines_to_records(lines_df.filter(col("line") != ""), entity, "snapshot"),
            entity,
        )
        write_tasks = [
            lambda: lake.write(entity, cleaned_df),
            lambda: lake.write(
                f"{entity}_broken_lines",
                number_malformed_lines(lines_df, materialize),
                source=lines_df,
            ),
        ]
        return run_concurrently(spark, write_tasks)[0]


def export_state_subsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Write establishments for each state (or only ``state``), partitioned by month, and return output counts."""
    establishments_df = read_cleaned(spark, data_dir, "estabelecimento")
    lake = Lake(spark, output)
    states = (
        [codes.normalize_state_code(state)]
        if state
        else [*codes.STATES, codes.FOREIGN_STATE_CODE]
    )
    table_names = [f"uf_{code.lower()}" for code in states]
    subfolder = concat(lit("uf_"), lower("uf"))
    # Rebalance so that small states produce one file each and large states are split across tasks.
    subset_df = filter_in_place(establishments_df, col("uf").isin(states)).hint(
        "rebalance", "snapshot", "uf"
    )
    lake.write_routed(table_names, subfolder, subset_df, source=establishments_df)
    return (
        lake.read(table_names, subset_df.schema)
        .groupBy("snapshot", "uf", subfolder.alias("subfolder"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("cnpj_completo").alias("establishments"),
            count_if(col("codigo_situacao") == codes.ACTIVE).alias("active_rows"),
        )
    )


def is_private_company(
    rule: str = "range", legal_forms: Sequence[int] = codes.PRIVATE_LEGAL_FORM_CODES
) -> Column:
    """Match private companies by business legal form ``range``, legal form ``list``, or extracted CPF (``person``)."""
    rules = {
        "range": col("natureza_juridica").between(*codes.PRIVATE_LEGAL_FORM_RANGE),
        "list": col("natureza_juridica").isin(*legal_forms),
        "person": col("cpf_extraido").isNotNull(),
    }
    if rule not in rules:
        raise ValueError(f"Unknown rule {rule!r}; expected one of {', '.join(rules)}")
    return rules[rule]


def export_private_companies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: str = "range",
    legal_forms: Sequence[int] = codes.PRIVATE_LEGAL_FORM_CODES,
) -> DataFrame:
    """Write private companies to a separate table; see ``is_private_company`` for the rules."""
    companies_df = read_cleaned(spark, data_dir, "empresa")
    private_df = filter_in_place(companies_df, is_private_company(rule, legal_forms))
    return Lake(spark, output).write("empresa_privada", private_df, source=companies_df)


def export_json_records(
    spark: SparkSession, data_dir: str, output: str | None = None, entity: str = "socio"
) -> DataFrame:
    """Export a cleaned table (partners by default) as JSON Lines."""
    return export_json(
        read_cleaned(spark, data_dir, entity),
        f"{resolve_output_folder(spark, output)}/exports/{entity}_json",
    )


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the cleaned tables (all months) and code tables, and return counts queried from the catalog.

    Unreadable input files are skipped and reported. If a table cannot be written or created, the failure is logged,
    its previously published version is retained, and the remaining tables are still published.
    """
    lake = Lake(spark, output)
    names = (*ENTITIES, *CODE_TABLES)
    skipped_files = unreadable_files(
        spark, {table_path(data_dir, source_table_for(name)) for name in names}
    )

    def write_table(name: str) -> StoredTable:
        source_df = exclude_files(
            read_table(spark, data_dir, source_table_for(name)), skipped_files
        )
        return store_version(
            lake,
            name,
            (
                clean(source_df, name)
                if name in ENTITIES
                else extract_code_table(source_df, name)
            ),
        )

    published_tables = publish(
        lake,
        for_each_table(spark, "write", names, write_table),
        database,
        skipped_files,
    )
    if not published_tables:
        raise RuntimeError("No table could be published")

    key_columns = {**dict.fromkeys(ENTITIES, "cnpj_basico"), "cnae": "id_subclasse"}
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key_columns.get(name, "codigo")).alias("distinct_keys"),
        )
        for name, df in published_tables.items()
    )


def null_empty_names(companies: DataFrame) -> DataFrame:
    """Replace blank legal names and responsible government entity names with null."""
    columns = ("razao_social", "ente_federativo_responsavel")
    return companies.withColumns(
        {column: null_if_blank(col(column)) for column in columns}
    )


def apply_named_transforms(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("normalize_root", "normalize_codes", "normalize_strings"),
    then: Transform | None = null_empty_names,
) -> DataFrame:
    """Apply the named transforms to the raw companies, followed by the optional ``then`` transform."""
    companies_df = apply_transforms(read_raw(spark, data_dir, "empresa"), names, then)
    return companies_df.drop("qualificacao_responsavel", "capital_social")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize establishment opening and status dates to eight digits, and add parsed date columns."""
    opening_date_col = "data_inicio_atividades"
    status_date_col = "data_situacao_cadastral"
    normalized_df = read_raw(spark, data_dir, "estabelecimento").select(
        "line_id",
        "snapshot",
        *(
            date_digits(col(field)).alias(field)
            for field in (opening_date_col, status_date_col)
        ),
    )
    return normalized_df.withColumns(
        {
            "opened_on": parse_date(col(opening_date_col)),
            "status_on": parse_date(col(status_date_col)),
        }
    )
