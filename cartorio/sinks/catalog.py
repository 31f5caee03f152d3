"""Publish Parquet folders as catalog tables for SQL users."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartorio import storage
from cartorio.session import for_each_table, run_concurrently
from cartorio.sinks.lake import Lake, write_parquet
from cartorio.sources.files import map_files
from cartorio.sources.tables import literal_table

log = logging.getLogger(__name__)

PARQUET_MAGIC = b"PAR1"


class StoredTable(NamedTuple):
    """The location, schema and partition columns of a Parquet table."""

    folder: str
    schema: StructType
    partitioned_by: Sequence[str] = ()


def store_table(rows: DataFrame, folder: str) -> StoredTable:
    """Write a table to its own folder, partitioned by snapshot if it has that column."""
    partition_columns = ["snapshot"] if "snapshot" in rows.columns else []
    write_parquet(rows, folder, partition_columns)
    return StoredTable(folder, rows.schema, partition_columns)


def store_version(lake: Lake, name: str, rows: DataFrame) -> StoredTable:
    """Write a table to a new, immutable version folder, isolating its readers from later runs."""
    return store_table(rows, f"{lake.root}/catalog/{name}/version={time.time_ns()}")


def unreadable_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """List the files at or below ``paths`` that have no readable Parquet footer, regardless of size.

    The collected list is never larger than the file index Spark keeps for any table it reads.
    """
    paths, path = [path for path in paths if storage.exists(spark, path)], col(
        "_metadata.file_path"
    ).alias("file")
    if not paths:
        return []
    files = spark.read.load(
        paths, format="binaryFile", recursiveFileLookup=True
    ).select(path, "path")
    df = spark.read.load(
        paths,
        "parquet",
        "unused int",
        recursiveFileLookup=True,
        ignoreCorruptFiles=True,
    )
    files_without_rows = files.join(
        df.filter(col("_metadata.row_index") == 0).select(path), "file", "left_anti"
    )
    if not (candidates := files_without_rows.collect()):
        return []
    candidates_df = literal_table(spark, candidates, files_without_rows.schema)
    footers = map_files(
        candidates_df,
        lambda stream: [(pq.read_metadata(stream).num_rows,)],
        "rows bigint",
    )
    return sorted(
        row.file for row in footers.filter(~col("rows").eqNullSafe(0)).collect()
    )


def exclude_files(df: DataFrame, files: Sequence[str]) -> DataFrame:
    """Exclude files reported by ``unreadable_files`` from an untransformed file scan. Spark does not open them."""
    return df.filter(~col("_metadata.file_path").isin(files)) if files else df


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _create_table(
    spark: SparkSession, name: str, table: StoredTable, skip_unreadable: bool
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, table.partitioned_by))})"
        if table.partitioned_by
        else ""
    )
    location = (
        storage.qualify_path(spark, table.folder)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE {name} ({table.schema.toNullable().toDDL()}) USING parquet "
        f"OPTIONS (ignoreCorruptFiles {skip_unreadable}) {partition_clause} LOCATION '{location}'"
    )
    if table.partitioned_by:
        spark.catalog.recoverPartitions(name)


def _replace_table(
    spark: SparkSession,
    database: str,
    name: str,
    table: StoredTable,
    skip_unreadable: bool,
) -> None:
    """Create a staging table and swap it in by renaming, so that a failure leaves the existing table in place."""
    if not storage.exists(spark, table.folder):
        raise FileNotFoundError(table.folder)
    swap_id = uuid.uuid4().hex
    target, staging, backup = (
        _quote_identifier(database, f"{name}{suffix}")
        for suffix in ("", f"_new_{swap_id}", f"_old_{swap_id}")
    )
    target_exists = spark.catalog.tableExists(target)
    if target_exists and spark.catalog.getTable(target).tableType != "EXTERNAL":
        raise FileExistsError(
            f"{target} is not an external table; replacing it would destroy its contents"
        )
    with ExitStack() as rollback:
        rollback.callback(spark.sql, f"DROP TABLE IF EXISTS {staging}")
        _create_table(spark, staging, table, skip_unreadable)
        if target_exists:
            spark.sql(f"ALTER TABLE {target} RENAME TO {backup}")
            rollback.callback(spark.sql, f"ALTER TABLE {backup} RENAME TO {target}")
        spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")
        rollback.pop_all()
    if target_exists:
        spark.sql(f"DROP TABLE {backup}")


def publish(
    lake: Lake,
    tables: Mapping[str, StoredTable],
    database: str | None = None,
    skipped_inputs: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Register each folder as an external catalog table, and return the tables that were published.

    Unreadable files are skipped and listed with ``skipped_inputs`` in the ``unreadable_files`` report. If a
    table cannot be created, the error is logged, its previous version is kept, and the other tables proceed.
    """
    spark = lake.spark
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    database = database or spark.catalog.currentDatabase()

    skipped_files = [
        *skipped_inputs,
        *unreadable_files(spark, {table.folder for table in tables.values()}),
    ]
    lake.report(
        "unreadable_files", literal_table(spark, zip(skipped_files), "path string")
    )
    if skipped_files:
        log.warning(
            "Skipping %d unreadable files; see the reports in %s",
            len(skipped_files),
            lake.root,
        )

    def register_table(name: str) -> DataFrame:
        has_corrupt_files = bool(
            skipped_files and unreadable_files(spark, [tables[name].folder])
        )
        _replace_table(
            spark, database, name, tables[name], skip_unreadable=has_corrupt_files
        )
        return spark.table(_quote_identifier(database, name))

    return for_each_table(spark, "publish", tables, register_table)


def publish_table_group(
    lake: Lake, tables: Mapping[str, DataFrame], database: str | None = None
) -> int:
    """Write new versions of all related tables before publishing any. Return the number published."""
    stored_tables = run_concurrently(
        lake.spark,
        [partial(store_version, lake, name, df) for name, df in tables.items()],
    )
    return len(publish(lake, dict(zip(tables, stored_tables)), database))
