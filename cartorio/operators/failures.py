"""Compute exact trailing failure counts and find the event at which each run should stop."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    pmod,
    stack,
    struct,
    unix_micros,
    when,
)

from cartorio.functions import failures as rules
from cartorio.functions.failures import CASCADE_WINDOW, THRESHOLD_WINDOW, microseconds
from cartorio.functions.labels import first_matching_label, null_to_false
from cartorio.operators.joins import JoinSide, salted_join, union_all
from cartorio.operators.ranking import top_n_per_group, add_running_totals
from cartorio.storage import materialize

TRAILING_COUNTS = ("same_type_10m", "events_5m", "types_5m", "components_5m")

# Maximum number of events per run and time bucket that a single task should process.
MAX_EVENTS_PER_SLICE = 250_000


def _time_bucket_start() -> Column:
    """Return the start of the event's time bucket in microseconds. Bucket size equals the longer trailing window."""
    time = unix_micros("ts")
    return time - pmod(time, lit(microseconds(THRESHOLD_WINDOW)))


def _assign_time_buckets(events: DataFrame) -> DataFrame:
    """Assign each event to its time bucket and replicate it to the next bucket for lookback."""
    buckets = array(
        _time_bucket_start(), _time_bucket_start() + microseconds(THRESHOLD_WINDOW)
    )
    timed_events = events.withColumn("time", unix_micros("ts"))
    return timed_events.withColumn("slice", explode(buckets)).repartition(
        "run_id", "slice"
    )


def _with_session_boundaries(events: DataFrame, column: str) -> DataFrame:
    """Flag session starts and ends per value of ``column``. A gap longer than ``CASCADE_WINDOW`` ends a session."""
    window = Window.partitionBy("run_id", "slice", column).orderBy("time", "event_id")
    time = col("time")
    max_gap = microseconds(CASCADE_WINDOW)
    has_value = col(column).isNotNull()
    return events.withColumns(
        {
            f"{column}_opens": has_value
            & ~null_to_false(time - lag(time).over(window) <= max_gap),
            f"{column}_closes": has_value
            & ~null_to_false(lead(time).over(window) - time <= max_gap),
        }
    )


def _count_by_time_bucket(events: DataFrame, later_ties: bool) -> DataFrame:
    """Add the trailing counts and ``slice`` in one shuffle, using window partitions of twenty minutes per run.

    If ``later_ties`` is false, an event's counts exclude events with the same timestamp and a greater id.

    Each count is a running total of events that entered the window minus a running total of those that expired.
    This stays linear during a burst, where a sliding frame would be quadratic. Distinct values are counted as
    open sessions.
    """

    def trailing_count(
        duration: timedelta, is_start: Column, is_end: Column, *partition_cols: str
    ) -> Column:
        window = Window.partitionBy("run_id", "slice", *partition_cols)
        row_frame = window.orderBy("time", "event_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cumulative_frame = window.orderBy("time") if later_ties else row_frame
        expired_frame = window.orderBy("time").rangeBetween(
            Window.unboundedPreceding, -microseconds(duration) - 1
        )
        return count_if(is_start).over(cumulative_frame) - count_if(is_end).over(
            expired_frame
        )

    def trailing_distinct_count(column: str) -> Column:
        return trailing_count(
            CASCADE_WINDOW, col(f"{column}_opens"), col(f"{column}_closes")
        )

    match_all = lit(True)
    by_type = _with_session_boundaries(_assign_time_buckets(events), "failure_type")
    by_type = by_type.withColumn(
        "same_type_10m",
        trailing_count(THRESHOLD_WINDOW, match_all, match_all, "failure_type"),
    )
    with_counts = _with_session_boundaries(by_type, "component").withColumns(
        {
            "events_5m": trailing_count(CASCADE_WINDOW, match_all, match_all),
            "types_5m": trailing_distinct_count("failure_type"),
            "components_5m": trailing_distinct_count("component"),
        }
    )
    in_bucket_events = with_counts.filter(col("time") >= col("slice"))
    return in_bucket_events.select(*events.columns, "slice", *TRAILING_COUNTS)


def _compute_count_changes(
    events: DataFrame, column: str, duration: timedelta
) -> DataFrame:
    """Return trailing count changes per run and ``column`` value: ``time``, delta (``step``), new count (``level``)."""
    event_time = unix_micros("ts")
    deltas = stack(
        lit(2), event_time, lit(1), event_time + microseconds(duration) + 1, lit(-1)
    ).alias("time", "step")
    net_deltas = (
        events.select("run_id", column, deltas)
        .groupBy("run_id", column, "time")
        .agg(F.sum("step").alias("step"))
    )
    return add_running_totals(
        net_deltas, ["run_id", column], ["time"], {"level": col("step")}
    )


def _count_by_running_totals(events: DataFrame) -> DataFrame:
    """Add trailing counts using per-run running totals. Takes several shuffles, but spreads any burst across tasks."""
    delta, count = col("step"), col("level")
    distinct_delta = (count > 0).cast("int") - (count - delta > 0).cast("int")
    type_changes = _compute_count_changes(
        events, "failure_type", CASCADE_WINDOW
    ).withColumns({"events_5m": delta, "types_5m": distinct_delta})
    component_changes = _compute_count_changes(
        events.dropna(subset="component"), "component", CASCADE_WINDOW
    )
    changes = union_all(
        [type_changes, component_changes.withColumn("components_5m", distinct_delta)]
    )
    count_cols = TRAILING_COUNTS[1:]
    net_deltas = (
        changes.fillna(0, count_cols)
        .groupBy("run_id", "time")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )

    totals_by_join_keys = {
        ("run_id", "time"): add_running_totals(
            net_deltas, ["run_id"], ["time"], {name: col(name) for name in count_cols}
        ),
        ("run_id", "time", "failure_type"): _compute_count_changes(
            events, "failure_type", THRESHOLD_WINDOW
        ),
    }
    with_counts = timed_events = events.withColumn("time", unix_micros("ts"))
    for join_keys, totals in totals_by_join_keys.items():
        with_counts = salted_join(
            [
                JoinSide(with_counts, row_id=["event_id"], stored_like=timed_events),
                JoinSide(totals),
            ],
            join_keys,
        )
    return with_counts.withColumnRenamed("level", "same_type_10m")


def with_trailing_counts(events: DataFrame) -> DataFrame:
    """For each distinct event, count the run's events in the trailing windows ending at it, bounds inclusive.

    Adds the columns in ``TRAILING_COUNTS``. Partitions runs into time buckets, falling back to running totals
    if any bucket exceeds ``MAX_EVENTS_PER_SLICE``.
    """
    bucket_counts = events.groupBy("run_id", _time_bucket_start()).count()
    if bucket_counts.filter(col("count") > MAX_EVENTS_PER_SLICE).isEmpty():
        with_counts = _count_by_time_bucket(events.distinct(), later_ties=True)
    else:
        with_counts = _count_by_running_totals(materialize(events.distinct()))
    return with_counts.select(*events.columns, *TRAILING_COUNTS)


def _prune_events_after_stop(events: DataFrame) -> DataFrame:
    """Drop events guaranteed to follow their run's stop, so a burst cannot overload a task.

    Events of the same type in a bucket fall within one threshold window, so the run has stopped by the time
    their count reaches the highest threshold.
    """
    max_threshold = max(rules.DEFAULT_THRESHOLD, *rules.THRESHOLDS.values())
    bucketed = events.withColumn("slice", _time_bucket_start())
    earliest_events = top_n_per_group(
        bucketed, ["run_id", "slice", "failure_type"], ["ts", "event_id"], max_threshold
    )
    return earliest_events.select(*events.columns)


def first_stops(events: DataFrame) -> DataFrame:
    """Return each run's first event that triggers a stop rule, with its ``reason`` and ``events_before`` count."""
    stop_conditions = {
        "criticality": rules.is_severe(),
        "threshold": col("same_type_10m") >= rules.threshold(),
        "system": rules.is_system_failure(),
        "cascade": rules.is_cascade(
            col("events_5m"), col("types_5m"), col("components_5m")
        ),
    }
    events = events.select(
        "event_id", "run_id", "ts", "failure_type", "criticality", "component"
    )
    with_counts = _count_by_time_bucket(
        _prune_events_after_stop(events.distinct()), later_ties=False
    )
    with_reason = with_counts.withColumn(
        "reason", first_matching_label(stop_conditions)
    )

    # Aggregate per bucket, then per run, keeping the first stop and the event count up to and including it.
    stop = when(col("reason").isNotNull(), struct("ts", "event_id", "reason"))
    summary = with_reason.withColumns({"stop": stop, "events_before": lit(1)})
    for group_cols, order_cols in (
        (["run_id", "slice"], ["ts", "event_id"]),
        (["run_id"], ["slice"]),
    ):
        preceding_frame = (
            Window.partitionBy(*group_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        up_to_stop = summary.withColumn(
            "earlier_stops", F.count("stop").over(preceding_frame)
        ).filter(col("earlier_stops") == 0)
        summary = up_to_stop.groupBy(*group_cols).agg(
            F.min("stop").alias("stop"), F.sum("events_before").alias("events_before")
        )
    events_before = col("events_before") - col("stop").isNotNull().cast("int")
    return summary.select(
        "run_id",
        "stop.event_id",
        "stop.ts",
        "stop.reason",
        events_before.alias("events_before"),
    )
