"""Streaming alerts on failure events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    window,
)

from cartorio.functions import failures
from cartorio.functions.labels import first_matching_label
from cartorio.sinks.incremental import BatchLog
from cartorio.sources.tables import stream_table
from cartorio.storage import resolve_output_folder
from cartorio.streaming.runner import append_to_table, run_available_now

WINDOW_STEP = timedelta(minutes=1)
FILES_PER_BATCH = 1000

_EVENT_COLUMNS = ("event_id", "run_id", "ts", "failure_type", "component")


def _interval(period: timedelta) -> str:
    return f"{failures.microseconds(period)} microseconds"


class _WindowRule(NamedTuple):
    """A sliding-window alert rule for events grouped by ``keys``. Measures must not decrease as events are added."""

    table: str
    period: timedelta
    keys: Sequence[str]
    measures: Mapping[str, Column]
    is_alert: Column

    def alerts(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return the windows that meet the alert condition and contain an event first seen in this batch."""
        deduplicated = events.groupBy(*_EVENT_COLUMNS).agg(
            (F.min("batch") == batch_id).alias("is_new")
        )
        windows = deduplicated.groupBy(
            *self.keys, window("ts", _interval(self.period), _interval(WINDOW_STEP))
        )
        measures = (expr.alias(name) for name, expr in self.measures.items())
        changed_windows = windows.agg(
            bool_or("is_new").alias("has_changed"), *measures
        ).filter("has_changed")
        bounds = col("window.start").alias("window_start"), col("window.end").alias(
            "window_end"
        )
        return changed_windows.filter(self.is_alert).select(
            *self.keys, *bounds, *self.measures
        )


def _stream_window_alerts(
    events: DataFrame, rule: _WindowRule, lateness: timedelta, root: str
) -> DataFrame:
    """Write an alert as soon as a window triggers the rule, and again when its counts grow. Return the final counts.

    Lateness is ``received_at - ts`` per event. No watermark is used, as it would also drop on-time events from
    out-of-order files. Instead, on-time events are logged and each batch recomputes its windows from the surrounding
    time range of the log. No streaming state is kept, and the result is independent of batch order and size.
    """
    is_on_time = unix_micros("received_at") - unix_micros(
        "ts"
    ) <= failures.microseconds(lateness)
    spark = events.sparkSession
    on_time_events = events.filter(is_on_time).select(*_EVENT_COLUMNS)
    event_log = BatchLog(spark, f"{root}/{rule.table}_events", on_time_events.schema)
    alert_log = BatchLog(
        spark,
        f"{root}/{rule.table}",
        rule.alerts(event_log.read(numbered=True), 0).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log.write(batch_df, batch_id)
        logged_events = event_log.read(numbered=True)
        ts_micros = unix_micros("ts")
        time_range = (
            logged_events.filter(col("batch") == batch_id)
            .agg(F.min(ts_micros), F.max(ts_micros))
            .first()
        )
        min_ts, max_ts = (timestamp_micros(lit(bound)) for bound in time_range)
        events_in_range = logged_events.filter(
            col("ts").between(min_ts - rule.period, max_ts + rule.period)
        )
        alert_log.write(rule.alerts(events_in_range, batch_id), batch_id)

    run_available_now(
        {rule.table: on_time_events.writeStream.foreachBatch(process_batch)}, root
    )
    windows = alert_log.read().groupBy(*rule.keys, "window_start", "window_end")
    return windows.agg(*(F.max(name).alias(name) for name in rule.measures))


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = failures.THRESHOLD_WINDOW,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Alert on every sliding ten-minute window in which a run reaches the threshold for a failure type."""
    measures = {"event_count": count("*")}
    is_alert = col("event_count") >= failures.threshold()
    rule = _WindowRule(
        "threshold_alerts",
        failures.THRESHOLD_WINDOW,
        ["run_id", "failure_type"],
        measures,
        is_alert,
    )
    events = stream_table(spark, data_dir, "failure_events", files_per_batch)
    return _stream_window_alerts(
        events, rule, lateness, resolve_output_folder(spark, output)
    ).withColumn("threshold", failures.threshold())


def stream_cascade_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = failures.CASCADE_WINDOW,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Alert on every sliding five-minute window in which a run's failures span several types and components."""
    # Failure types and loader components have low cardinality, so the sets stay small regardless of event volume.
    measures = {
        "event_count": count("*"),
        "type_count": size(collect_set("failure_type")).cast("bigint"),
        "component_count": size(collect_set("component")).cast("bigint"),
    }
    is_alert = failures.is_cascade(*map(col, measures))
    rule = _WindowRule(
        "cascade_alerts", failures.CASCADE_WINDOW, ["run_id"], measures, is_alert
    )
    events = stream_table(spark, data_dir, "failure_events", files_per_batch)
    return _stream_window_alerts(
        events, rule, lateness, resolve_output_folder(spark, output)
    )


def stream_immediate_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert once on each severe failure and each disk, memory or permission failure, regardless of lateness.

    There is no watermark, so the deduplication state retains the event ID of every alert.
    """
    reasons = {
        "criticality": failures.is_severe(),
        "system": failures.is_system_failure(),
    }
    events = stream_table(spark, data_dir, "failure_events", files_per_batch).drop(
        "received_at"
    )
    alerts = events.withColumn("reason", first_matching_label(reasons)).dropna(
        subset="reason"
    )
    return append_to_table(
        alerts.dropDuplicates(["event_id"]),
        resolve_output_folder(spark, output),
        "immediate_alerts",
    )
