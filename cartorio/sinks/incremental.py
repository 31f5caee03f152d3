"""Incrementally written tables that stay readable when a write is interrupted."""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cartorio import storage
from cartorio.sinks.lake import read_partitions, write_parquet
from cartorio.sources.tables import literal_table


def _list_committed_suffixes(
    spark: SparkSession, folder: str, prefix: str
) -> list[str]:
    """List the names of committed subfolders that start with ``prefix``, with the prefix removed."""
    markers = storage.find(spark, folder, f"{prefix}*/{storage.SUCCESS_MARKER}")
    return [marker.split("/")[0].removeprefix(prefix) for marker in markers]


class VersionedTable:
    """A table for upserts. Each version is a ``version=<n>`` folder, and readers use the latest committed one.

    An instance retains the last ``retained`` versions it committed, for readers that are still using them. It
    never deletes versions written by other runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        retained: int = 2,
    ) -> None:
        if retained < 1:
            raise ValueError("The current state must be retained")
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.retained = retained
        self._removers: dict[int, Callable[[], object]] = {}

    def version(self) -> int:
        """Return the latest committed version number, or 0 if the table was never written."""
        return max(
            map(int, _list_committed_suffixes(self.spark, self.folder, "version=")),
            default=0,
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self.version()
        if version == 0:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/version={version}"
        )

    def commit(self, df: DataFrame) -> None:
        """Commit ``df`` as the next version. It may be derived from the current version."""
        version = self._write_next(df)
        self._remove_all_but(range(version - self.retained + 1, version + 1))

    def _write_next(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        version = self.version() + 1
        self._removers[version] = storage.prepare_cleanup(
            self.spark, f"{self.folder}/version={version}"
        )
        write_parquet(df, f"{self.folder}/version={version}", partition_by)
        return version

    def _remove_all_but(self, retained_versions: Iterable[int]) -> None:
        for version in self._removers.keys() - retained_versions:
            self._removers.pop(version)()


class BucketedTable(VersionedTable):
    """A versioned table whose keys are hashed into buckets. Each version stores only the buckets that changed.

    The number of ``buckets`` must stay the same for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int,
        retained: int = 2,
    ) -> None:
        if set(storage.find(spark, folder, "buckets=*")) - {f"buckets={buckets}"}:
            raise ValueError(f"{folder} does not have {buckets} buckets")
        super().__init__(spark, f"{folder}/buckets={buckets}", schema, retained)
        self.bucket = pmod(xxhash64(*keys), lit(buckets))

    def read(self, buckets: Container[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given buckets."""
        bucket_versions = self._homes(self.version()).items()
        folders = [
            f"version={version}/bucket={bucket}"
            for bucket, version in bucket_versions
            if buckets is None or bucket in buckets
        ]
        if not folders:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{folder}" for folder in folders)
        )

    def commit(self, df: DataFrame) -> None:
        """Replace the buckets that have rows in ``df``."""
        version = self._write_next(
            df.withColumn("bucket", self.bucket).hint("rebalance", "bucket"), ["bucket"]
        )
        bucket_maps = (self._homes(version - offset) for offset in range(self.retained))
        self._remove_all_but(
            {
                bucket_version
                for bucket_map in bucket_maps
                for bucket_version in bucket_map.values()
            }
        )

    def upsert(
        self, updates: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``updates`` into the affected buckets. ``merge`` reduces existing and new rows to one per key."""
        if affected_buckets := {
            row[0] for row in updates.select(self.bucket).distinct().collect()
        }:
            self.commit(merge(self.read(affected_buckets).unionByName(updates)))

    def _homes(self, as_of: int) -> dict[int, int]:
        """Map each bucket to the latest committed version that contains it, up to version ``as_of``."""
        committed_versions = {
            version
            for version in map(
                int, _list_committed_suffixes(self.spark, self.folder, "version=")
            )
            if version <= as_of
        }
        folders = storage.find(self.spark, self.folder, "version=*/bucket=*")
        partitions = sorted(
            tuple(map(int, re.findall("[0-9]+", folder))) for folder in folders
        )
        return {
            bucket: version
            for version, bucket in partitions
            if version in committed_versions
        }


class MonthlyHistory:
    """A Parquet table, partitioned by snapshot, to which each month is appended at most once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        compression: str = "snappy",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.compression = compression

    def append(self, month: str, df: DataFrame) -> bool:
        """Append a month unless it is already committed. Overwrites partial output from an interrupted append."""
        partition = f"{self.folder}/snapshot={storage.escape_partition_value(month)}"
        if storage.is_complete(self.spark, partition):
            return False
        write_parquet(df.drop("snapshot"), partition, compression=self.compression)
        return True

    def read(self) -> DataFrame:
        """Read all committed month partitions."""
        partitions = [
            f"{self.folder}/snapshot={month}"
            for month in _list_committed_suffixes(self.spark, self.folder, "snapshot=")
        ]
        return read_partitions(self.spark, self.folder, partitions, self.schema)


class BatchLog:
    """A streaming sink that writes each micro-batch to its own folder, making replays idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Can be passed to ``foreachBatch``."""
        write_parquet(df, f"{self.folder}/batch={batch_id}", self.partition_by)

    def read(self, numbered: bool = False) -> DataFrame:
        """Read all batches, including the ``batch`` ID column if ``numbered`` is set."""
        schema = (
            StructType([*self.schema]).add("batch", "long") if numbered else self.schema
        )
        if not storage.exists(self.spark, self.folder):
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.folder).select(*schema.names)
