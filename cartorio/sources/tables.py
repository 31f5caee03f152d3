"""Input table readers. Each table is a Parquet file or folder, ``<table>.parquet``, read with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartorio import storage
from cartorio.layouts import LAYOUTS

CODE_LISTS = ("motivo", "natureza_juridica", "qualificacao_socio")
CODE_TABLES = ("municipio", "cnae", *CODE_LISTS)

SCHEMAS = {
    **{
        entity: "line_id bigint, snapshot string, "
        + ", ".join(f"{field} string" for field in fields)
        for entity, fields in LAYOUTS.items()
    },
    "municipio": (
        "codigo bigint, nome string, uf int, sigla_uf string, latitude string, latitudegm string, "
        "longitude string, longitudeg string, cod_mn_dados_abertos int"
    ),
    "cnae": (
        "id_subclasse bigint, desc_subclasse string, id_secao string, desc_secao string, id_divisao int, "
        "desc_divisao string, id_grupo int, desc_grupo string, id_classe int, desc_classe string"
    ),
    "dominio": "tabela string, codigo int, descricao string",
    **dict.fromkeys(
        ("landing_files", "mirror_files", "extracted_files"),
        "file_id bigint, folder string, name string, size bigint, mtime timestamp, content binary",
    ),
    "stored_files": (
        "path string, workspace string, area string, subfolder string, name string, size bigint, tail binary"
    ),
    "file_status": (
        "event_id bigint, folder string, name string, size bigint, mtime timestamp, status string, "
        "output_path string, message string, ts timestamp"
    ),
    "run_log": (
        "entry_id bigint, run_id bigint, stage string, filename string, url string, file_type string, "
        "size_bytes bigint, start_time double, end_time double, success boolean, error string, "
        "skip_reason string, records bigint, tables_created int"
    ),
    "failure_events": (
        "event_id bigint, run_id bigint, ts timestamp, received_at timestamp, failure_type string, "
        "criticality string, component string, message string"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _existing_path(spark: SparkSession, data_dir: str, table: str) -> str:
    path = table_path(data_dir, table)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"The input table {table} is absent: nothing at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table without transformations."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        _existing_path(spark, data_dir, table)
    )


def read_table_if_present(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing, as it may be on a first run."""
    table_exists = storage.exists(spark, table_path(data_dir, table))
    return (
        read_table(spark, data_dir, table)
        if table_exists
        else literal_table(spark, [], SCHEMAS[table])
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    path = _existing_path(spark, data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def source_table_for(name: str) -> str:
    """Return the name of the input table that contains the given table or code list."""
    return "dominio" if name in CODE_LISTS else name


def extract_code_table(source_df: DataFrame, name: str) -> DataFrame:
    """Extract a code list from ``dominio`` as (codigo, descricao), or return ``municipio`` or ``cnae`` unchanged."""
    return (
        source_df.where(col("tabela") == name).drop("tabela")
        if name in CODE_LISTS
        else source_df
    )


def read_code_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``CODE_TABLES``."""
    return extract_code_table(read_table(spark, data_dir, source_table_for(name)), name)


def available_code_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = CODE_TABLES
) -> dict[str, DataFrame]:
    """Read the requested code tables that exist in ``data_dir``, keyed by name."""
    return {
        name: read_code_table(spark, data_dir, name)
        for name in names
        if storage.exists(spark, table_path(data_dir, source_table_for(name)))
    }


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame embedded in the query plan. Using Arrow avoids starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
