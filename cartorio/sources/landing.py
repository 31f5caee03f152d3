"""Read the landing area as one row per file delivery: (file_id, folder, name, size, mtime).

File contents are stored in a ``content`` column or referenced by ``path``. Selecting files uses metadata only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    element_at,
    lit,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from cartorio import storage
from cartorio.functions.labels import any_of, first_matching_label
from cartorio.layouts import ARCHIVE_PREFIXES, DUMP_FILE_MARKERS, ENTITIES
from cartorio.sources.tables import read_table, stream_table, table_path

FILE_KEY = ("folder", "name")
VERSION_KEY = ("folder", "name", "size", "mtime")
LISTING_COLUMNS = ("file_id", *VERSION_KEY)

# Ingestion areas: archives, archives from a secondary source, and already extracted files.
LANDING = "landing"
MIRROR = "mirror"
EXTRACTED = "extracted"

PACKED_BYTES_PER_TASK = 32 * 1024 * 1024
MAX_BROADCAST_FILES = 1_000_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _to_deliveries(files: DataFrame) -> DataFrame:
    path_parts = split("path", "/")
    return files.select(
        xxhash64("path", "length", "modificationTime").alias("file_id"),
        element_at(path_parts, -2).alias("folder"),
        element_at(path_parts, -1).alias("name"),
        col("length").alias("size"),
        col("modificationTime").alias("mtime"),
        "path",
    )


def _find_raw_folder(spark: SparkSession, data_dir: str, area: str) -> str | None:
    folder = f"{data_dir.rstrip('/')}/{area}"
    table_exists = storage.exists(spark, table_path(data_dir, f"{area}_files"))
    return folder if not table_exists and storage.exists(spark, folder) else None


def has_area(spark: SparkSession, data_dir: str, area: str) -> bool:
    """Return whether ``area`` exists as a folder or table for ``read_deliveries`` to read."""
    return bool(_find_raw_folder(spark, data_dir, area)) or storage.exists(
        spark, table_path(data_dir, f"{area}_files")
    )


def read_deliveries(
    spark: SparkSession, data_dir: str, area: str = LANDING
) -> DataFrame:
    """Read the ``<area>_files`` table, falling back to the files in ``<data_dir>/<area>/<folder>/``."""
    folder = _find_raw_folder(spark, data_dir, area)
    if folder is None:
        return read_table(spark, data_dir, f"{area}_files")
    return _to_deliveries(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    )


def stream_deliveries(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read deliveries as a stream. With a folder source, Spark does not detect files overwritten in place."""
    folder = _find_raw_folder(spark, data_dir, LANDING)
    if folder is None:
        return stream_table(spark, data_dir, "landing_files", files_per_batch)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _to_deliveries(
        spark.readStream.load(
            folder, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True, **options
        )
    )


def in_month_folder() -> Column:
    """Return whether a file's folder name matches YYYY-MM."""
    return col("folder").rlike(r"^[0-9]{4}-[0-9]{2}\z")


def is_archive() -> Column:
    """Return whether a file has the ``.zip`` extension."""
    return col("name").endswith(".zip")


def is_dump_archive(entities: Iterable[str] = ENTITIES) -> Column:
    """Return whether a file name matches the archive naming pattern of any of the ``entities``."""
    return is_archive() & any_of(
        col("name").startswith(ARCHIVE_PREFIXES[entity]) for entity in entities
    )


def archive_entity() -> Column:
    """Return the entity of a dump archive, or null for any other file."""
    return first_matching_label(
        {entity: is_dump_archive([entity]) for entity in ENTITIES}
    )


def filter_dump_archives(
    deliveries: DataFrame, entities: Iterable[str] = ENTITIES
) -> DataFrame:
    """Filter deliveries to dump archives and add their ``entity``."""
    return deliveries.filter(is_dump_archive(entities)).withColumn(
        "entity", archive_entity()
    )


def dump_file_entity() -> Column:
    """Return the entity of an extracted dump file, or null for any other file."""
    name = col("name")
    matched_entity = first_matching_label(
        {entity: name.contains(marker) for entity, marker in DUMP_FILE_MARKERS.items()}
    )
    return when(name.endswith(".csv") | name.endswith(".CSV"), matched_entity)


def list_month_folders(deliveries: DataFrame) -> list[str]:
    """List the month folders, oldest first."""
    return sorted(
        row.folder
        for row in deliveries.select("folder")
        .distinct()
        .filter(in_month_folder())
        .collect()
    )


def list_latest_files(deliveries: DataFrame) -> DataFrame:
    """Return the metadata of each file's latest delivery. Ties on ``mtime`` are broken by arrival (``file_id``)."""
    latest = F.max(struct("mtime", "file_id", "size")).alias("newest")
    return (
        deliveries.groupBy("name", "folder")
        .agg(latest)
        .select("folder", "name", "newest.*")
    )


def _task_count_for_bytes(spark: SparkSession, packed_bytes: int | None) -> int:
    """Return the task count for ``packed_bytes``. Files cost far more to read than their stored size suggests."""
    return max(
        spark.sparkContext.defaultParallelism,
        (packed_bytes or 0) // PACKED_BYTES_PER_TASK,
    )


def estimate_task_count(files: DataFrame) -> int:
    """Estimate the number of tasks from the total file size."""
    return _task_count_for_bytes(
        files.sparkSession, files.agg(F.sum("size")).first()[0]
    )


def _repartition_by_size(
    files: DataFrame, listing: DataFrame, num_partitions: int
) -> DataFrame:
    """Assign the largest files to separate partitions to limit skew, and hash-partition the rest."""
    largest_files = (
        listing.select("file_id", "size")
        .orderBy(desc("size"), "file_id")
        .limit(num_partitions)
    )
    largest_ids = largest_files.agg(sort_array(collect_set("file_id")).alias("ids"))
    with_partition_id = files.join(
        broadcast(largest_ids.select(posexplode("ids").alias("seat", "file_id"))),
        "file_id",
        "left",
    )
    return with_partition_id.repartitionById(
        num_partitions, coalesce("seat", pmod(F.hash("file_id"), lit(num_partitions)))
    ).drop("seat")


def spread(files: DataFrame) -> DataFrame:
    """Repartition files across the cluster based on their size."""
    return _repartition_by_size(files, files, estimate_task_count(files))


def fetch_files(deliveries: DataFrame, listing: DataFrame) -> DataFrame:
    """Select and repartition the deliveries in ``listing``. The rest are dropped before any content is shuffled."""
    file_count, packed_bytes = listing.agg(count("*"), F.sum("size")).first()
    file_ids = listing.select("file_id").hint(
        "broadcast" if file_count <= MAX_BROADCAST_FILES else "shuffle_hash"
    )
    files = (
        deliveries.join(file_ids, "file_id", "left_semi")
        if file_count
        else deliveries.limit(0)
    )
    return _repartition_by_size(
        files, listing, _task_count_for_bytes(deliveries.sparkSession, packed_bytes)
    )


def fetch_latest_files(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file with its content, repartitioned by size."""
    return fetch_files(deliveries, list_latest_files(deliveries))


def file_set_fingerprint(*columns: str) -> Column:
    """Return an order-independent aggregate hash of the files' ``VERSION_KEY`` and any additional ``columns``."""
    return F.hex(bit_xor(xxhash64(*VERSION_KEY, *columns)))
