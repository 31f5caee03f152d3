"""Reports on the loader's logs: downloads, processing, publishing and failures.

Logs can contain exact duplicate rows, so every report deduplicates its input first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from cartorio.codes import ALL, UNKNOWN
from cartorio.functions.failures import is_severe
from cartorio.functions.labels import null_to_false
from cartorio.functions.numbers import MEGABYTE, null_if_not_finite
from cartorio.operators.failures import first_stops, with_trailing_counts
from cartorio.sinks.lake import Lake
from cartorio.sources.tables import read_table


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the run log, excluding its long text columns."""
    start = null_if_not_finite(col("start_time"))
    end = null_if_not_finite(col("end_time"))
    return (
        read_table(spark, data_dir, "run_log")
        .select(
            "entry_id",
            "run_id",
            "stage",
            "success",
            "records",
            "tables_created",
            coalesce("file_type", lit(UNKNOWN)).alias("file_type"),
            null_to_false(col("skip_reason") != "").alias("skipped"),
            (col("size_bytes") / MEGABYTE).alias("mb"),
            start.alias("start_time"),
            end.alias("end_time"),
        )
        .distinct()
        .withColumn("seconds", col("end_time") - col("start_time"))
    )


def _if_successful(value: Column) -> Column:
    return when(col("success"), value)


def _summary_stats(value: Column, name: str) -> list[Column]:
    return [
        avg(value).alias(f"avg_{name}"),
        F.max(value).alias(f"max_{name}"),
        F.min(value).alias(f"min_{name}"),
    ]


def download_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize downloads per run: outcome counts, plus size, duration and speed of successful downloads."""
    mb = _if_successful(col("mb"))
    seconds = _if_successful(col("seconds"))
    speed = when(seconds > 0, mb / seconds).when(
        mb.isNotNull() & seconds.isNotNull(), 0.0
    )
    downloads = _read_run_log(spark, data_dir).filter(col("stage") == "download")
    return downloads.groupBy("run_id").agg(
        count("*").alias("total_files"),
        count_if("success").alias("successful"),
        count_if("skipped").alias("skipped"),
        count_if(~col("success") & ~col("skipped")).alias("failed"),
        F.sum(mb).alias("total_mb"),
        F.max(mb).alias("largest_mb"),
        F.min(mb).alias("smallest_mb"),
        F.sum(seconds).alias("total_seconds"),
        *_summary_stats(seconds, "seconds"),
        *_summary_stats(speed, "speed"),
    )


def processing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processing outcomes, volume, duration and throughput per run, by file type and overall."""
    seconds = _if_successful(col("seconds"))
    total_records = F.sum(greatest(_if_successful(col("records")), lit(0)))
    processed = _read_run_log(spark, data_dir).filter(col("stage") == "process")
    summary = processed.groupingSets(
        [["run_id", "file_type"], ["run_id"]], "run_id", "file_type"
    ).agg(
        count("*").alias("total_files"),
        count_if("success").alias("successful"),
        count_if(~col("success")).alias("failed"),
        F.sum(_if_successful(col("mb"))).alias("total_mb"),
        F.sum(seconds).alias("total_seconds"),
        *_summary_stats(seconds, "seconds"),
        total_records.alias("total_records"),
        when(F.sum(seconds) > 0, total_records / F.sum(seconds))
        .otherwise(0.0)
        .alias("records_per_second"),
    )
    is_total = col("file_type").isNull().alias("is_total")
    return summary.select("run_id", is_total, *summary.columns[1:]).fillna(
        {"file_type": ALL}
    )


def run_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a JSON report with one row per run, covering downloads, processing and the latest publish step."""
    stage, success = col("stage"), col("success")
    is_file_stage = stage.isin("download", "process")

    def get_latest_publish_value(column: str) -> Column:
        return max_by(column, when(stage == "publish", col("entry_id")))

    summary = (
        _read_run_log(spark, data_dir)
        .groupBy("run_id")
        .agg(
            count_if(is_file_stage).alias("total_files"),
            coalesce(F.sum(when(is_file_stage & success, col("mb"))), lit(0.0)).alias(
                "total_mb"
            ),
            count_if((stage == "download") & success).alias("successful_downloads"),
            count_if((stage == "process") & success).alias("successful_processing"),
            count_if((stage == "process") & ~success).alias("failed_processing"),
            (F.max("end_time") - F.min("start_time")).alias("elapsed_seconds"),
            get_latest_publish_value("success").alias("published"),
            get_latest_publish_value("seconds").alias("publish_seconds"),
            get_latest_publish_value("tables_created").alias("tables_created"),
            get_latest_publish_value("records").alias("published_records"),
            get_latest_publish_value("mb").alias("database_mb"),
        )
    )
    return Lake(spark, output).report("run_summary", summary)


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures by component and failure type, including the latest message for each group."""
    events = (
        read_table(spark, data_dir, "failure_events").drop("received_at").distinct()
    )
    return (
        events.fillna({"component": UNKNOWN})
        .groupBy("component", "failure_type")
        .agg(
            count("*").alias("event_count"),
            count_if(is_severe()).alias("severe_events"),
            count_distinct("run_id").alias("runs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("message", struct("ts", "event_id")).alias("last_message"),
        )
    )


def trailing_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failure, compute its run's failure counts over trailing ten- and five-minute windows."""
    events = read_table(spark, data_dir, "failure_events").drop(
        "received_at", "criticality", "message"
    )
    return with_trailing_counts(events).drop("component")


def first_stop_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failure that should have stopped each run, and the stop rule it matches."""
    return first_stops(read_table(spark, data_dir, "failure_events"))
