"""Entity tables loaded incrementally from archives. Loads can be interrupted and restarted at any point."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, current_timestamp, lit, when

from cartorio import storage
from cartorio.functions.failures import classify_write_error
from cartorio.functions.labels import first_matching_label, label
from cartorio.layouts import ENTITIES
from cartorio.operators.history import get_latest_records
from cartorio.operators.joins import broadcast_if_small, union_all
from cartorio.operators.loading import (
    summarize_archives,
    broken_lines,
    parse_cleaned_records,
    no_records,
)
from cartorio.operators.manifest import COMPLETED, ERROR
from cartorio.session import JOB_ERRORS, run_concurrently
from cartorio.sinks.incremental import VersionedTable
from cartorio.sinks.lake import store, write_parquet
from cartorio.sources.archives import extract
from cartorio.sources.landing import FILE_KEY, LISTING_COLUMNS, VERSION_KEY
from cartorio.sources.tables import literal_table

log = logging.getLogger(__name__)

NOT_LOADED = "not_loaded"

MANIFEST_SCHEMA = (
    "folder string, name string, size bigint, mtime timestamp, status string, output_path string, "
    "message string, ts timestamp, file_id bigint, entity string, load int"
)

# Filters the outcomes of candidate archives to those to load or, if they failed, to record as errors.
AdmissionFilter = Callable[[DataFrame], DataFrame]


class ArchiveTables:
    """Cleaned rows in ``<root>/<entity>/load=<n>/``, with a manifest that tracks which are current.

    A load writes its data first and commits the manifest last. Uncommitted rows are invisible to readers,
    and a restart reuses the load number, overwriting any partial output. The same commit supersedes
    older versions of an archive with the newer one.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = storage.resolve_output_folder(spark, root)
        self.manifest = VersionedTable(spark, f"{self.root}/manifest", MANIFEST_SCHEMA)

    def adopt(self, entries: DataFrame) -> None:
        """Initialize the manifest from another loader's latest entries, unless it already exists."""
        if self.manifest.version() == 0:
            self.manifest.commit(
                entries.select(*VERSION_KEY, "status", "output_path", "message", "ts")
            )

    def outputs(self) -> DataFrame:
        """Return the ``path`` of every output folder that has a success marker."""
        markers = storage.find(
            self.spark, self.root, f"*/load=*/{storage.SUCCESS_MARKER}"
        )
        paths = [(f"{self.root}/{marker.rpartition('/')[0]}",) for marker in markers]
        return literal_table(self.spark, paths, "path string")

    def loaded_versions(self) -> DataFrame:
        """Return the manifest entry for the latest loaded version of each archive."""
        return get_latest_records(
            self.manifest.read().filter(self._holds_rows()),
            FILE_KEY,
            ["mtime", "file_id"],
        )

    def read(self, entity: str) -> DataFrame:
        """Read the rows of ``entity`` from the latest loaded version of each archive."""
        empty_df = no_records(self.spark, entity)
        folder = f"{self.root}/{entity}"
        if not storage.exists(self.spark, folder):
            return empty_df
        df = self.spark.read.schema(empty_df.withColumn("load", lit(0)).schema).parquet(
            folder
        )
        current_versions = broadcast_if_small(
            self.loaded_versions().select("file_id", "load")
        )
        return df.join(current_versions, ["file_id", "load"], "left_semi").select(
            *empty_df.columns
        )

    def load(
        self,
        archives: DataFrame,
        admit: AdmissionFilter = lambda outcomes: outcomes,
        survive_write_errors: bool = False,
    ) -> DataFrame:
        """Load the valid dump archives selected by ``admit``, and quarantine malformed lines.

        Returns each archive's outcome with its ``status``: completed, error or not_loaded. With
        ``survive_write_errors``, a failed write sets ``write_error`` on the affected archives instead of raising.
        """
        load_id = self.manifest.version() + 1
        with storage.staging_folder(self.spark) as staging:
            blocks = extract(archives, f"{staging}/blocks")
            quarantined = store(
                broken_lines(blocks), f"{self.root}/broken_lines/load={load_id}"
            )
            summaries = storage.materialize(
                summarize_archives(blocks, quarantined), f"{staging}/outcomes"
            )
            status_df = self._decide(summaries, admit)
            is_completed = col("status") == COMPLETED
            completed_ids = storage.materialize(
                status_df.filter(is_completed).select("file_id"), f"{staging}/completed"
            )
            blocks = blocks.join(
                broadcast_if_small(completed_ids), "file_id", "left_semi"
            )
            writes = [
                partial(self._write_rows, blocks, entity, load_id, survive_write_errors)
                for entity in ENTITIES
            ]
            errors = {
                entity: error
                for entity, error in zip(ENTITIES, run_concurrently(self.spark, writes))
                if error
            }
            write_error = when(is_completed, label(col("entity"), errors)).cast(
                "string"
            )
            status = when(write_error.isNotNull(), ERROR).otherwise(col("status"))
            outcomes = status_df.withColumns(
                {"write_error": write_error, "status": status}
            )
            outcomes = store(outcomes, f"{self.root}/outcomes/load={load_id}")
        self._record(outcomes, load_id)
        return outcomes

    @staticmethod
    def _holds_rows() -> Column:
        return (col("status") == COMPLETED) & col("load").isNotNull()

    @staticmethod
    def _decide(outcomes: DataFrame, admit: AdmissionFilter) -> DataFrame:
        admitted = admit(outcomes).select("file_id", lit(True).alias("is_admitted"))
        status_rules = {
            NOT_LOADED: col("is_admitted").isNull(),
            ERROR: col("failure").isNotNull(),
        }
        status_df = outcomes.join(admitted, "file_id", "left").withColumn(
            "status", first_matching_label(status_rules, COMPLETED)
        )
        return status_df.drop("is_admitted")

    def _write_rows(
        self, blocks: DataFrame, entity: str, load_id: int, continue_on_error: bool
    ) -> str | None:
        try:
            write_parquet(
                parse_cleaned_records(blocks, entity),
                f"{self.root}/{entity}/load={load_id}",
                ["snapshot"],
            )
        except JOB_ERRORS as error:
            if not continue_on_error:
                raise
            log.exception("Could not write the rows of %s", entity)
            return classify_write_error(error)
        return None

    def _record(self, outcomes: DataFrame, load_id: int) -> None:
        output_path = concat(lit(f"{self.root}/"), "entity", lit(f"/load={load_id}"))
        entries = outcomes.select(
            *LISTING_COLUMNS,
            "entity",
            "status",
            when(col("status") == COMPLETED, output_path).alias("output_path"),
            coalesce("failure", "write_error").alias("message"),
            current_timestamp().alias("ts"),
            lit(load_id).alias("load"),
        )
        # Prefer loaded entries so that a corrupt redelivery of a version cannot supersede a successful load.
        order_by = [self._holds_rows(), "load", "file_id"]
        self.manifest.commit(
            get_latest_records(
                union_all([self.manifest.read(), entries]), VERSION_KEY, order_by
            )
        )
