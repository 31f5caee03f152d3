"""Query the loader's manifest for the status of each file and the files pending processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartorio.functions.labels import first_matching_label
from cartorio.operators.history import get_latest_records
from cartorio.sources.landing import FILE_KEY, VERSION_KEY

COMPLETED, ERROR = "completed", "error"


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest status entry for each file version."""
    return get_latest_records(entries, VERSION_KEY, ["ts", "event_id"])


def with_pending_reason(
    files: DataFrame, manifest: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Add ``last_ts`` and the ``reason`` each file needs processing, which is null for completed files.

    ``manifest`` has one entry per file version, and ``outputs`` has one ``path`` per existing output.
    """
    existing_outputs = outputs.select(
        col("path").alias("output_path"), lit(True).alias("is_stored")
    )
    entries = manifest.join(existing_outputs, "output_path", "left").select(
        *VERSION_KEY, "status", "ts", "is_stored"
    )
    known_files = (
        manifest.select(*FILE_KEY).distinct().withColumn("is_known", lit(True))
    )
    status = col("status")
    pending_conditions = {
        "new": col("is_known").isNull(),
        "changed": status.isNull(),
        "retry": status == ERROR,
        "interrupted": status != COMPLETED,
        "output_missing": col("is_stored").isNull(),
    }
    joined = files.join(known_files, list(FILE_KEY), "left").join(
        entries, list(VERSION_KEY), "left"
    )
    return joined.select(
        *files.columns,
        first_matching_label(pending_conditions).alias("reason"),
        col("ts").alias("last_ts"),
    )
