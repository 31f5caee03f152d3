"""Load recovery: identify pending work and resume interrupted loads incrementally."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cartorio.functions.failures import CASCADE_WINDOW, THRESHOLD_WINDOW
from cartorio.functions.labels import all_of, null_to_false, label
from cartorio.layouts import ENTITIES, PANEL_ENTITIES
from cartorio.operators.failures import first_stops
from cartorio.operators.joins import union_all
from cartorio.operators.loading import NO_RECORDS
from cartorio.operators.manifest import (
    COMPLETED,
    ERROR,
    get_latest_entries,
    with_pending_reason,
)
from cartorio.operators.profiling import count_rows_by_table
from cartorio.operators.ranking import add_running_totals
from cartorio.session import run_concurrently
from cartorio.sinks.archive_tables import NOT_LOADED, ArchiveTables
from cartorio.sinks.catalog import PARQUET_MAGIC, publish_table_group
from cartorio.sinks.lake import Lake
from cartorio.sources import landing
from cartorio.sources.outputs import list_lake_files
from cartorio.sources.tables import (
    available_code_tables,
    literal_table,
    read_table,
    read_table_if_present,
)
from cartorio.storage import Save, materialize, saved_steps

MIN_OUTPUT_BYTES = 1024
ARCHIVES_PER_CORE = 8
BATCH_GROWTH_FACTOR = 4

# Filename substrings that identify the panel's extracted files and archives, one per entity.
EXTRACTED_NAME_MARKERS = ("ESTABELE", "SIMPLES", "EMPRESAS")
ARCHIVE_NAME_MARKERS = ("Estabele", "Simples", "Empresas")

_ACTION_BY_STATUS = {COMPLETED: "loaded", ERROR: "failed", NOT_LOADED: "deferred"}


def _read_monthly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.filter_dump_archives(
        landing.read_deliveries(spark, data_dir).filter(landing.in_month_folder())
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending archives with a reason: new, changed, interrupted, retry or output_missing."""
    archives = landing.list_latest_files(_read_monthly_archives(spark, data_dir))
    manifest = get_latest_entries(read_table_if_present(spark, data_dir, "file_status"))
    pending = with_pending_reason(
        archives, manifest, read_table_if_present(spark, data_dir, "stored_files")
    )
    return pending.dropna(subset="reason").select(
        "folder", "name", "file_id", "reason", "last_ts"
    )


def _resolve_archive_actions(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the action taken for each planned archive. No outcome means it was already loaded or never opened."""
    status = coalesce("status", when(col("reason").isNotNull(), NOT_LOADED))
    return plan.join(
        outcomes.select("file_id", "status", "records"), "file_id", "left"
    ).select(
        "folder",
        "name",
        "file_id",
        landing.archive_entity().alias("entity"),
        label(status, _ACTION_BY_STATUS, "skipped").alias("action"),
        when(status == COMPLETED, col("records")).alias("loaded_rows"),
    )


def resume_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume an interrupted load, skipping archives whose output already exists.

    The job maintains its own copy of the manifest in ``output``. A rerun only retries failed archives.
    """
    archives = _read_monthly_archives(spark, data_dir)
    tables = ArchiveTables(spark, output)
    tables.adopt(
        get_latest_entries(read_table_if_present(spark, data_dir, "file_status"))
    )
    outputs = (
        read_table_if_present(spark, data_dir, "stored_files")
        .select("path")
        .union(tables.outputs())
        .distinct()
    )
    plan = materialize(
        with_pending_reason(
            landing.list_latest_files(archives), tables.manifest.read(), outputs
        )
    )
    return _resolve_archive_actions(
        plan, tables.load(landing.fetch_files(archives, plan.dropna(subset="reason")))
    )


class _FailureMonitor:
    """Circuit breaker that tracks load failures across batches until one triggers a stop rule.

    An archive found invalid in an earlier run is retried but not counted again, so every restart makes progress.
    Failures use the archive's arrival time as their event time, so the stop decision is deterministic across reruns.

    Batches are processed in event-time order, so only failures within the rules' lookback windows are retained.
    """

    def __init__(self, retried: DataFrame, save: Save) -> None:
        self.retried = retried.select("file_id", lit(True).alias("is_retried"))
        self.save = save
        self.recent: list[DataFrame] = []
        self.stop: Row | None = None

    def admit(self, outcomes: DataFrame) -> DataFrame:
        """Return the batch's archives up to and including the one that triggers a stop, or all if none does."""
        self._judge(
            self._events(outcomes.withColumn("write_error", lit(None).cast("string")))
        )
        if self.stop is None:
            return outcomes
        sort_key = struct("mtime", "file_id")
        return outcomes.filter(
            sort_key
            <= outcomes.filter(col("file_id") == self.stop.event_id)
            .select(sort_key)
            .scalar()
        )

    def note(self, outcomes: DataFrame) -> None:
        """Record a finished batch's failures, re-evaluating the stop rules if any writes failed."""
        events = self._events(outcomes.filter(col("status") == ERROR))
        if events.isEmpty():
            return
        if not outcomes.dropna(subset="write_error").isEmpty():
            self._judge(events)
        if self.stop is None:
            history = union_all([*self.recent, events])
            lookback = lit(max(THRESHOLD_WINDOW, CASCADE_WINDOW))
            self.recent = [
                self.save(
                    history.filter(
                        col("ts") >= history.agg(F.max("ts")).scalar() - lookback
                    )
                )
            ]

    def _judge(self, events: DataFrame) -> None:
        """Evaluate the stop rules only if there are new failures, since earlier ones did not trigger a stop."""
        if not events.isEmpty():
            self.stop = (
                first_stops(union_all([*self.recent, events]))
                .dropna(subset="reason")
                .first()
            )

    def _events(self, outcomes: DataFrame) -> DataFrame:
        failure = col("failure")
        outcomes = outcomes.join(self.retried, "file_id", "left")
        failure_type = when(failure == NO_RECORDS, "processing_failure").when(
            failure.isNotNull(), "data_corruption"
        )
        return outcomes.select(
            col("file_id").alias("event_id"),
            lit(0).alias("run_id"),
            col("mtime").alias("ts"),
            coalesce(
                "write_error", when(col("is_retried").isNull(), failure_type)
            ).alias("failure_type"),
            lit("moderate").alias("criticality"),
            col("entity").alias("component"),
        ).dropna(subset="failure_type")


def _iter_archive_batches(
    archives: DataFrame, pending: DataFrame, archives_per_wave: int | None, save: Save
) -> Iterator[DataFrame]:
    """Yield batches of pending archives with their contents, in arrival order.

    Each batch has a fixed overhead of dozens of Spark jobs and a manifest rewrite. Unless ``archives_per_wave`` is set,
    batches therefore grow by ``BATCH_GROWTH_FACTOR``, within a byte budget of one task per archive in the first batch.
    Only batches of small archives grow, which bounds the work lost to a stop or a crash.
    """
    min_batch_size = (
        archives_per_wave
        or ARCHIVES_PER_CORE * archives.sparkSession.sparkContext.defaultParallelism
    )
    increments = {"place": lit(1), "packed": coalesce("size", lit(0))}
    queue = save(
        add_running_totals(pending, ["folder"], ["mtime", "file_id"], increments)
    )
    position = col("place")
    mtime = col("mtime")
    mtime_micros = unix_micros("mtime")
    total = queue.count()
    offset = 0
    byte_offset = 0
    max_batch_size = min_batch_size
    while offset < total:
        within_budget = (position <= offset + min_batch_size) | (
            col("packed")
            <= byte_offset + min_batch_size * landing.PACKED_BYTES_PER_TASK
        )
        batch = queue.filter(
            position.between(offset + 1, offset + max_batch_size) & within_budget
        )
        offset, byte_offset, *mtime_bounds = batch.agg(
            F.max(position), F.max("packed"), F.min(mtime_micros), F.max(mtime_micros)
        ).first()
        # The mtime range filter lets the scan skip file contents that belong to other batches.
        in_range = mtime.between(
            *(timestamp_micros(lit(bound).cast("bigint")) for bound in mtime_bounds)
        )
        yield landing.fetch_files(archives.filter(in_range | mtime.isNull()), batch)
        max_batch_size = archives_per_wave or min(
            max_batch_size * BATCH_GROWTH_FACTOR, total
        )


def load_with_failure_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str | None = None,
    archives_per_wave: int | None = None,
    area: str = landing.LANDING,
    database: str | None = None,
) -> DataFrame:
    """Load a month (the latest by default) in archive arrival order until failures trigger a stop rule.

    Archives are processed in batches, which by default start at eight archives per core and grow. No batch starts after
    a stop. Invalid archives and write errors both count as failures. Archives that arrived before the stop are
    committed, the rest are ``deferred``, and ``stop_reason`` names the rule. Rerun with the same ``output`` to resume.
    The month is ``published`` once all its archives are loaded and every entity has readable rows.
    """
    deliveries = landing.read_deliveries(spark, data_dir, area)
    tables = ArchiveTables(spark, output)
    month = month or max(landing.list_month_folders(deliveries), default=None)
    archives = landing.filter_dump_archives(
        deliveries.filter(col("folder") == lit(month))
    )
    plan = materialize(
        with_pending_reason(
            landing.list_latest_files(archives),
            tables.manifest.read(),
            tables.outputs(),
        )
    )
    batch_outcomes = [
        literal_table(spark, [], "file_id bigint, status string, records bigint")
    ]
    with saved_steps(spark) as save:
        monitor = _FailureMonitor(plan.filter(col("reason") == "retry"), save)
        for batch in _iter_archive_batches(
            archives, plan.dropna(subset="reason"), archives_per_wave, save
        ):
            batch_outcomes.append(
                tables.load(batch, monitor.admit, survive_write_errors=True)
            )
            monitor.note(batch_outcomes[-1])
            if monitor.stop:
                break

    actions = _resolve_archive_actions(plan, union_all(batch_outcomes))
    all_loaded = actions.filter(col("action").isin("failed", "deferred")).isEmpty()
    published = all_loaded and _publish_month(
        tables, month, available_code_tables(spark, data_dir), database
    )
    stop_reason = lit(monitor.stop.reason if monitor.stop else None).cast("string")
    return actions.withColumns(
        {"stop_reason": stop_reason, "published": lit(published)}
    )


def load_mirror_with_failure_stop(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run ``load_with_failure_stop`` on the mirror, a secondary source whose transfers tend to fail in bursts."""
    return load_with_failure_stop(spark, data_dir, area=landing.MIRROR, **options)


def _publish_month(
    tables: ArchiveTables,
    month: str,
    code_tables: dict[str, DataFrame],
    database: str | None,
) -> bool:
    month_tables = {
        name: tables.read(name).filter(col("snapshot") == lit(month)).drop("snapshot")
        for name in ENTITIES
    }
    if any(
        run_concurrently(tables.spark, [df.isEmpty for df in month_tables.values()])
    ):
        return False
    month_tables |= code_tables
    return publish_table_group(
        Lake(tables.spark, tables.root), month_tables, database
    ) == len(month_tables)


def consolidate_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate the per-archive outputs in ``data_dir`` into monthly tables and return their row counts."""
    tables = ArchiveTables(spark, data_dir)
    lake = Lake(spark, output)
    written_tables = run_concurrently(
        spark, [partial(lake.write, entity, tables.read(entity)) for entity in ENTITIES]
    )
    versions = (
        tables.loaded_versions()
        .groupBy("entity", "folder")
        .agg(landing.file_set_fingerprint())
    )
    for entity, month, version in versions.collect():
        lake.record_input(entity, month, version)
    return count_rows_by_table(dict(zip(ENTITIES, written_tables)))


def _is_file_of(area: str, suffix: str) -> Column:
    return (col("area") == area) & col("name").endswith(suffix)


def _is_output_of(entity: str) -> Column:
    return _is_file_of("parquet", ".parquet") & null_to_false(
        col("subfolder") == entity
    )


def plan_restart_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which panel build stages still need to run, based on the files in each workspace."""

    def has_files(area: str, suffix: str, markers: tuple[str, ...]) -> Column:
        return all_of(
            bool_or(_is_file_of(area, suffix) & col("name").contains(marker))
            for marker in markers
        )

    stages = (
        read_table(spark, data_dir, "stored_files")
        .groupBy("workspace")
        .agg(
            all_of(bool_or(_is_output_of(entity)) for entity in PANEL_ENTITIES).alias(
                "has_parquet"
            ),
            has_files("unzip", ".csv", EXTRACTED_NAME_MARKERS).alias("has_csv"),
            has_files("zip", ".zip", ARCHIVE_NAME_MARKERS).alias("has_zip"),
        )
    )
    return (
        stages.withColumn("needs_processing", ~col("has_parquet"))
        .withColumn("needs_unzip", col("needs_processing") & ~col("has_csv"))
        .withColumn("needs_download", col("needs_unzip") & ~col("has_zip"))
    )


def audit_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every workspace listed in ``stored_files`` has valid Parquet files for each entity."""
    return _audit_files(read_table(spark, data_dir, "stored_files"))


def audit_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``audit_outputs`` checks on a load output directory, treating each month as a workspace."""
    return _audit_files(list_lake_files(spark, data_dir))


def _audit_files(files: DataFrame) -> DataFrame:
    is_intact = (col("size") >= MIN_OUTPUT_BYTES) & (col("tail") == lit(PARQUET_MAGIC))

    def audit_entity(entity: str) -> Column:
        is_valid = _is_output_of(entity) & is_intact
        return struct(
            lit(entity).alias("entity"),
            count_if(_is_output_of(entity)).alias("files"),
            count_if(is_valid).alias("valid_files"),
            F.sum(when(is_valid, col("size")).otherwise(0)).alias("valid_bytes"),
            (count_if(is_valid) == 0).alias("is_missing"),
        )

    workspaces = files.groupBy("workspace").agg(
        array(*map(audit_entity, ENTITIES)).alias("entities")
    )
    is_complete = ~array_contains("entities.is_missing", True)
    return workspaces.select(
        "workspace", inline("entities"), is_complete.alias("is_complete")
    )
