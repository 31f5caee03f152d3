"""Streaming jobs for file deliveries: deduplicate versions, load archives and track file status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from cartorio.functions.labels import null_to_false
from cartorio.layouts import ENTITIES
from cartorio.operators.joins import union_all
from cartorio.operators.manifest import COMPLETED, ERROR
from cartorio.sinks.archive_tables import ArchiveTables
from cartorio.sinks.incremental import BucketedTable
from cartorio.sources import landing
from cartorio.sources.tables import stream_table
from cartorio.storage import resolve_output_folder
from cartorio.streaming.runner import append_to_table, run_available_now


def stream_dedupe_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each file version to a work table exactly once, even with duplicate or late delivery events."""
    deliveries = landing.stream_deliveries(spark, data_dir, files_per_batch).select(
        *landing.VERSION_KEY, "file_id"
    )
    versions = deliveries.dropDuplicates(list(landing.VERSION_KEY))
    return append_to_table(
        versions, resolve_output_folder(spark, output), "file_versions"
    )


def _newer_than_loaded(deliveries: DataFrame, loaded: DataFrame) -> DataFrame:
    version = struct("mtime", "file_id")
    loaded = loaded.select(*landing.FILE_KEY, version.alias("loaded_version"))
    joined = deliveries.select(*landing.LISTING_COLUMNS).join(
        loaded, list(landing.FILE_KEY), "left"
    )
    return joined.filter(~null_to_false(version <= col("loaded_version")))


def _select_failed_or_latest_valid(outcomes: DataFrame) -> DataFrame:
    is_valid = col("failure").isNull()
    return union_all(
        [
            outcomes.filter(~is_valid),
            landing.list_latest_files(outcomes.filter(is_valid)),
        ]
    )


def stream_load_archives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally load dump archives and return the loaded row counts for each archive.

    A newer version replaces an archive's rows; older, duplicate or failed versions leave them unchanged.
    Read the loaded rows with ``ArchiveTables(spark, output).read(entity)``.
    """
    tables = ArchiveTables(spark, output)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_versions = _newer_than_loaded(batch_df, tables.loaded_versions())
        tables.load(
            landing.fetch_files(batch_df, new_versions),
            admit=_select_failed_or_latest_valid,
        )

    deliveries = landing.stream_deliveries(spark, data_dir, files_per_batch).filter(
        landing.in_month_folder()
    )
    run_available_now(
        {
            "archives": landing.filter_dump_archives(
                deliveries
            ).writeStream.foreachBatch(load_batch)
        },
        tables.root,
    )

    cnpj_roots = union_all(
        tables.read(entity).select("file_id", "cnpj_basico") for entity in ENTITIES
    )
    counts = cnpj_roots.groupBy("file_id").agg(
        count("*").alias("loaded_rows"),
        count_distinct("cnpj_basico").alias("distinct_roots"),
    )
    archives = tables.loaded_versions().select(
        "file_id", "folder", "name", "entity", "mtime"
    )
    return archives.join(counts, "file_id").drop("file_id")


def _to_status_records(events: DataFrame) -> DataFrame:
    """Convert each event to a standalone file status record. The structs sort by timestamp, then event ID."""
    latest = struct("ts", "event_id", "size", "mtime", "status", "output_path")
    outcome = when(
        col("status").isin(COMPLETED, ERROR),
        struct("ts", "event_id", "status", "message"),
    )
    return events.select(
        *landing.FILE_KEY, latest.alias("latest"), outcome.alias("outcome")
    )


def stream_file_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = 32,
    retained: int = 2,
) -> DataFrame:
    """Maintain a manifest of each file's latest status and open error. Only a completed event clears an error.

    The upsert keeps the maximum by timestamp and event ID, so late, duplicate or replayed events cannot
    revert a file's status. Each micro-batch rewrites only the ``buckets`` that contain its files.
    """
    output_dir = resolve_output_folder(spark, output)
    statuses = _to_status_records(
        stream_table(spark, data_dir, "file_status", files_per_batch)
    )
    manifest = BucketedTable(
        spark,
        f"{output_dir}/file_status",
        statuses.schema,
        landing.FILE_KEY,
        buckets,
        retained,
    )

    def keep_latest(df: DataFrame) -> DataFrame:
        return df.groupBy("name", "folder").agg(
            F.max("latest").alias("latest"), F.max("outcome").alias("outcome")
        )

    writer = statuses.writeStream.foreachBatch(
        lambda batch_df, _: manifest.upsert(batch_df, keep_latest)
    )
    run_available_now({"file_status": writer}, output_dir)
    has_open_error = null_to_false(col("outcome.status") == ERROR)
    return manifest.read().select(
        *landing.FILE_KEY,
        *(
            f"latest.{column}"
            for column in ("event_id", "size", "mtime", "status", "output_path", "ts")
        ),
        has_open_error.alias("has_open_error"),
        when(has_open_error, col("outcome.message")).alias("error_message"),
    )
