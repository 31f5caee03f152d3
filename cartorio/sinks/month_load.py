"""Load one month's delivered files into the lake tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from cartorio import storage
from cartorio.operators.joins import broadcast_if_small, union_all
from cartorio.operators.loading import (
    summarize_archives,
    broken_lines,
    parse_cleaned_records,
    no_records,
)
from cartorio.session import run_concurrently
from cartorio.sinks.catalog import publish_table_group
from cartorio.sinks.lake import Lake, store
from cartorio.sources import landing
from cartorio.sources.archives import extract
from cartorio.sources.tables import literal_table

log = logging.getLogger(__name__)


class MonthLoad:
    """A single run that loads one month from archives or already extracted files.

    Malformed lines and run statistics are written under ``<root>/logs``. The statistics use the
    ``run_log`` schema, so that folder can be passed to the jobs in ``plans.runs`` as their ``data_dir``.
    """

    def __init__(
        self, lake: Lake, deliveries: DataFrame, month: str, are_archives: bool = True
    ) -> None:
        self.lake = lake
        self.month = month
        self.are_archives = are_archives
        self.run_id = time.time_ns()
        self.started = time.time()
        self.tables: dict[str, DataFrame] = {}
        self.counts: dict[str, Row] = {}
        self._entity = (
            landing.archive_entity() if are_archives else landing.dump_file_entity()
        )
        self._deliveries = deliveries.filter(col("folder") == month).withColumn(
            "entity", self._entity
        )

    def listing(self) -> DataFrame:
        """List the month's latest files with their ``entity``, which is null for non-dump files."""
        return landing.list_latest_files(self._deliveries).withColumn(
            "entity", self._entity
        )

    @cached_property
    def inputs(self) -> dict[str, Row]:
        """Fingerprints of the file ``versions`` and of the specific ``deliveries``, for each entity with files."""
        fingerprints = landing.file_set_fingerprint().alias(
            "versions"
        ), landing.file_set_fingerprint("file_id").alias("deliveries")
        return {
            row.entity: row
            for row in self.listing().groupBy("entity").agg(*fingerprints).collect()
            if row.entity
        }

    def is_up_to_date(self, entity: str) -> bool:
        """Return whether the entity's table was built from the latest files."""
        _, *fingerprints = self.inputs[entity]
        return any(
            self.lake.is_made_from(entity, self.month, fingerprint)
            for fingerprint in fingerprints
        )

    def extract(self, entities: Sequence[str], folder: str) -> DataFrame:
        """Validate and extract the latest files for the given entities into ``folder``."""
        files = landing.fetch_latest_files(
            self._deliveries.filter(col("entity").isin(*entities))
        )
        return extract(files, folder, self.are_archives)

    def write_tables(self, blocks: DataFrame, entities: Sequence[str]) -> None:
        """Overwrite the month's entity tables, and populate ``tables`` and the per-entity file ``counts``.

        An entity with no incoming records keeps its existing table, but its entry in ``tables`` is empty.
        """
        spark, blocks = self.lake.spark, blocks.filter(col("entity").isin(*entities))
        writes = [partial(self._write_table, blocks, entity) for entity in entities]
        self.counts, inputs, *tables = run_concurrently(
            spark, [partial(self._log, blocks), lambda: self.inputs, *writes]
        )
        for entity, df in zip(entities, tables):
            if (
                df is None
                and entity in inputs
                and not self.lake.has(entity, self.month)
            ):
                df = self.lake.write_month(
                    entity, self.month, no_records(spark, entity)
                )
            self.tables[entity] = no_records(spark, entity) if df is None else df
            if df is not None:
                # After a failure, even a redelivery of the same version should trigger a reload.
                fingerprint_field = (
                    "deliveries" if self.counts[entity].failed else "versions"
                )
                self.lake.record_input(
                    entity, self.month, inputs[entity][fingerprint_field]
                )
        if failed_count := sum(counts.failed for counts in self.counts.values()):
            log.warning(
                "%d files of %s failed; see the run log in %s",
                failed_count,
                self.month,
                self.lake.root,
            )

    def run(self, entities: Sequence[str]) -> None:
        """Extract the files and write the tables. The extracted text is discarded afterwards."""
        with storage.staging_folder(self.lake.spark) as staging:
            self.write_tables(self.extract(entities, f"{staging}/blocks"), entities)

    def file_counts(self, entity: str) -> tuple[int, int, int]:
        """Return an entity's counts of processed files, failed files, and malformed lines in successful files."""
        return self.counts[entity][1:] if entity in self.counts else (0, 0, 0)

    def is_complete(self, readable_row_counts: Mapping[str, int]) -> bool:
        """Return whether no file failed and every entity has rows that could be read back."""
        incomplete_entities = [
            entity
            for entity in self.tables
            if self.file_counts(entity)[1] or not readable_row_counts.get(entity)
        ]
        if incomplete_entities:
            log.warning(
                "%s is not published; incomplete: %s",
                self.month,
                ", ".join(incomplete_entities),
            )
        return not incomplete_entities

    def publish(
        self,
        lookup_tables: Mapping[str, DataFrame],
        record_count: int,
        database: str | None,
    ) -> bool:
        """Publish this month's tables and the lookup tables. Return whether all were published."""
        start_time = time.time()
        tables = {entity: df.drop("snapshot") for entity, df in self.tables.items()}
        published_count = publish_table_group(
            self.lake, tables | lookup_tables, database
        )
        succeeded = published_count == len(tables) + len(lookup_tables)
        entry = literal_table(
            self.lake.spark,
            [
                (
                    self.run_id,
                    "publish",
                    start_time,
                    time.time(),
                    succeeded,
                    record_count,
                    published_count,
                )
            ],
            "entry_id bigint, stage string, start_time double, end_time double, success boolean, "
            "records bigint, tables_created int",
        )
        entry.write.parquet(self._log_folder("run_log"), mode="append")
        return succeeded

    def _log_folder(self, name: str) -> str:
        return f"{self.lake.root}/logs/{name}.parquet/run_id={self.run_id}"

    def _write_table(self, blocks: DataFrame, entity: str) -> DataFrame | None:
        return self.lake.write_month(
            entity, self.month, parse_cleaned_records(blocks, entity), may_empty=False
        )

    def _log(self, blocks: DataFrame) -> dict[str, Row]:
        """Write the run statistics and the malformed lines of successful files. Return counts by entity."""
        succeeded = col("failure").isNull()
        with storage.saved_steps(self.lake.spark) as materialize:
            malformed_lines = materialize(broken_lines(blocks))
            entries = summarize_archives(blocks, malformed_lines).select(
                xxhash64(lit(self.run_id), "file_id").alias("entry_id"),
                lit("process").alias("stage"),
                col("folder").alias("snapshot"),
                col("name").alias("filename"),
                col("entity").alias("file_type"),
                col("size").alias("size_bytes"),
                lit(self.started).alias("start_time"),
                (unix_micros(current_timestamp()) / 1e6).alias("end_time"),
                succeeded.alias("success"),
                col("failure").alias("error"),
                "file_id",
                "records",
                when(succeeded, col("broken_lines")).otherwise(0).alias("broken_lines"),
            )
            entries = store(entries, self._log_folder("run_log"))
            quarantined = malformed_lines.join(
                broadcast_if_small(entries.filter("success")), "file_id", "left_semi"
            )
            failed_count = count_if(~col("success")).alias("failed")
            counts = entries.groupBy("file_type").agg(
                count("*"), failed_count, F.sum("broken_lines")
            )
            actions = [
                counts.collect,
                partial(store, quarantined, self._log_folder("broken_lines")),
            ]
            return {
                row.file_type: row
                for row in run_concurrently(self.lake.spark, actions)[0]
            }


def roots_of(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name``, snapshot and CNPJ root of every row in the given tables."""
    return union_all(
        df.select(lit(name).alias("table_name"), "snapshot", "cnpj_basico")
        for name, df in tables.items()
    )
