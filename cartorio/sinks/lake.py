"""Data lake storage: one folder per month, each containing one Parquet folder per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from cartorio import storage
from cartorio.operators.history import list_snapshots
from cartorio.sinks.text import export_json
from cartorio.sources.tables import literal_table

MAX_ROWS_PER_FILE = 500_000


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Overwrite the table in ``folder``."""
    writer = storage.overwrite_writer(rows, folder).partitionBy(*partition_by)
    writer.save(
        format="parquet", compression=compression, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )


def store(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table in ``folder`` and read it back."""
    write_parquet(rows, folder, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def overwrite_month_partitions(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the month partitions of ``folder`` that are present in ``rows``, and read them back."""
    spark = rows.sparkSession
    pattern = "snapshot=*/part-*"
    existing_files = set(storage.find(spark, folder, pattern))
    writer = rows.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.parquet(folder, mode="overwrite", partitionBy="snapshot")
    partitions = {
        file.split("/")[0]
        for file in storage.find(spark, folder, pattern)
        if file not in existing_files
    }
    return read_partitions(
        spark,
        folder,
        [f"{folder}/{partition}" for partition in partitions],
        rows.schema,
    )


def read_partitions(
    spark: SparkSession, root: str, folders: Sequence[str], schema: StructType | None
) -> DataFrame:
    """Read snapshot partition folders under ``root``. Return an empty DataFrame if ``folders`` is empty."""
    if not folders:
        return literal_table(spark, [], schema)
    df = (
        (spark.read.schema(schema) if schema else spark.read)
        .option("basePath", root)
        .parquet(*folders)
    )
    # Partition paths do not distinguish an empty string from null, and a snapshot is never null.
    df = df.withColumn("snapshot", coalesce(col("snapshot").cast("string"), lit("")))
    return df.select(*schema.names) if schema else df.drop("table")


class Lake:
    """Tables laid out as ``<root>/snapshot=<month>/table=<name>/``.

    Rewriting a month overwrites only the partition for that month and table. A failed write leaves the
    existing data in place.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = storage.resolve_output_folder(spark, root)

    def month_folder(self, month: str) -> str:
        """Return the path of the folder containing a month's tables."""
        return f"{self.root}/snapshot={storage.escape_partition_value(month)}"

    def folder(self, table: str, month: str) -> str:
        """Return the partition path for a table and month."""
        return (
            f"{self.month_folder(month)}/table={storage.escape_partition_value(table)}"
        )

    def has(self, table: str, month: str) -> bool:
        """Return whether the partition for this table and month is committed."""
        return storage.is_complete(self.spark, self.folder(table, month))

    def finished_months(self, table: str) -> list[str]:
        """List the table's committed months that match YYYY-MM, oldest first."""
        pattern = f"snapshot=????-??/table={storage.escape_partition_value(table)}/{storage.SUCCESS_MARKER}"
        return [
            path.split("/")[0].removeprefix("snapshot=")
            for path in storage.find(self.spark, self.root, pattern)
        ]

    def record_input(self, table: str, month: str, version: str) -> None:
        """Write an input version marker for a committed partition. Overwriting the partition removes it."""
        storage.touch(self.spark, f"{self.folder(table, month)}/_input-{version}")

    def is_made_from(self, table: str, month: str, version: str) -> bool:
        """Return whether the partition is committed and was built from this input version."""
        return self.has(table, month) and storage.exists(
            self.spark, f"{self.folder(table, month)}/_input-{version}"
        )

    def read(
        self,
        table: str | Sequence[str],
        schema: StructType | None = None,
        month: str | None = None,
    ) -> DataFrame:
        """Read one or all months of a table, or of several tables with the same schema.

        If ``schema`` is given, a missing table returns an empty DataFrame.
        """
        folders = self._folders([table] if isinstance(table, str) else table, month)
        if not folders and schema is None:
            raise FileNotFoundError(
                f"{self.root} has no table {table} for {month or 'any month'}"
            )
        return read_partitions(self.spark, self.root, folders, schema)

    def write_month(
        self,
        table: str,
        month: str,
        rows: DataFrame,
        compression: str = "snappy",
        may_empty: bool = True,
    ) -> DataFrame | None:
        """Overwrite one month of a table and read it back.

        If ``rows`` is empty and ``may_empty`` is false, leave the table unchanged and return None.
        """
        if not self._replace(
            [table],
            lit(table),
            rows.withColumn("snapshot", lit(month)),
            compression,
            month,
        ):
            if not may_empty:
                return None
            write_parquet(rows.drop("snapshot").limit(0), self.folder(table, month))
        return self.read(table, rows.schema, month)

    def write(
        self,
        table: str,
        rows: DataFrame,
        *,
        source: DataFrame | None = None,
        compression: str = "snappy",
    ) -> DataFrame:
        """Overwrite every month present in ``rows`` in a single pass, and read the table back.

        For a filtered table, pass the unfiltered ``source`` so that months with no remaining rows are truncated.
        """
        self.write_routed(
            [table], lit(table), rows, source=source, compression=compression
        )
        return self.read(table, rows.schema)

    def write_routed(
        self,
        tables: Sequence[str],
        target_table: Column,
        rows: DataFrame,
        *,
        source: DataFrame | None = None,
        compression: str = "snappy",
    ) -> None:
        """Like ``write``, but route each row to the table in ``tables`` named by the ``target_table`` expression."""
        months = (
            list_snapshots(source)
            if source is not None and self._folders(tables)
            else []
        )
        existing_folders = {
            folder for month in months for folder in self._folders(tables, month)
        }
        for folder in existing_folders - self._replace(
            tables, target_table, rows, compression
        ):
            write_parquet(rows.drop("snapshot").limit(0), folder)

    def _replace(
        self,
        tables: Sequence[str],
        target_table: Column,
        rows: DataFrame,
        compression: str,
        month: str | None = None,
    ) -> set[str]:
        """Overwrite the partitions that receive rows, add success markers, and return the partition paths."""

        def list_part_files() -> dict[str, list[str]]:
            return {
                folder: storage.find(self.spark, folder, "part-*")
                for folder in self._folders(tables, month)
            }

        existing_files = list_part_files()
        # Dynamic partition overwrite stages the new files and replaces the old ones only after all are written.
        writer = rows.withColumn("table", target_table).write.partitionBy(
            "snapshot", "table"
        )
        writer = writer.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        writer.parquet(self.root, mode="overwrite", compression=compression)
        written_folders = {
            folder
            for folder, files in list_part_files().items()
            if files != existing_files.get(folder)
        }
        for folder in written_folders:
            storage.touch(self.spark, f"{folder}/{storage.SUCCESS_MARKER}")
        return written_folders

    def _folders(self, tables: Sequence[str], month: str | None = None) -> list[str]:
        month_pattern = "*" if month is None else storage.escape_partition_value(month)
        folder_names = {
            f"table={storage.escape_partition_value(table)}" for table in tables
        }
        folders = storage.find(
            self.spark, self.root, f"snapshot={month_pattern}/table=*"
        )
        return [
            f"{self.root}/{folder}"
            for folder in folders
            if folder.split("/")[1] in folder_names
        ]

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report as JSON lines under ``<root>/reports/<name>`` and read it back."""
        return export_json(rows, f"{self.root}/reports/{name}")
