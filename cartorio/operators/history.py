"""Records over time: the row that counts within a snapshot, and what changes between snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from cartorio.functions.labels import all_matching_labels, null_to_false, label


def list_snapshots(rows: DataFrame) -> list[str]:
    """The months that a table holds, oldest first. The list grows by twelve a year, not with the rows."""
    return sorted(row.snapshot for row in rows.select("snapshot").distinct().collect())


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """For each key, the row that is greatest in ``order``. Repeats are folded before the shuffle."""
    others = [column for column in rows.columns if column not in keys]
    latest = max_by(struct(*others), struct(*order)).alias("latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*rows.columns)
    )


def deduplicate_per_snapshot(rows: DataFrame, key: str) -> DataFrame:
    """For each snapshot and non-null ``key``, the row with the greatest ``line_id``.

    Each column has an aggregate of its own, so that those a job does not use are never read.
    """
    others = [
        column for column in rows.columns if column not in (key, "snapshot", "line_id")
    ]
    # Null keys are dropped after the aggregate: a filter before it would compute the key a second time.
    last_line = F.max(when(col(key).isNotNull(), col("line_id"))).alias("line_id")
    values = [max_by(column, "line_id").alias(column) for column in others]
    return (
        rows.groupBy(key, "snapshot")
        .agg(last_line, *values)
        .filter(col("line_id").isNotNull())
    )


def get_last_known_records(rows: DataFrame, key: str) -> DataFrame:
    """For each non-null ``key``, its standing row in the last snapshot that has it."""
    order = struct("snapshot", "line_id")
    values = [
        max_by(column, order).alias(column) for column in rows.columns if column != key
    ]
    counted = rows.groupBy(key).agg(count(key).alias("sightings"), *values)
    return counted.filter(col("sightings") > 0).drop("sightings")


def _next_snapshot(snapshot: Column, snapshots: Sequence[str]) -> Column:
    return label(snapshot, dict(pairwise(snapshots)))


def diff_snapshots(
    standing: DataFrame, key: str, compared: Sequence[str], snapshots: Sequence[str]
) -> DataFrame:
    """What was added, removed or changed from each snapshot to the next.

    The structs ``old`` and ``new`` hold the compared columns and are null for the absent side. A
    record has one standing row per month, which bounds the window.
    """
    snapshot = col("snapshot")
    values = col("values")
    timeline = Window.partitionBy(key).orderBy("snapshot")
    before = _next_snapshot(snapshot, snapshots[::-1])
    after = _next_snapshot(snapshot, snapshots)
    neighbours = standing.select(
        key, "snapshot", struct(*compared).alias("values")
    ).select(
        "*",
        when(lag(snapshot).over(timeline) == before, lag(values).over(timeline)).alias(
            "earlier"
        ),
        when(~null_to_false(lead(snapshot).over(timeline) == after), after).alias(
            "gone_in"
        ),
    )

    def step(start: Column, end: Column, old: Column, new: Column) -> Column:
        return struct(
            start.alias("previous_snapshot"),
            end.alias("snapshot"),
            old.alias("old"),
            new.alias("new"),
        )

    arrival = step(before, snapshot, col("earlier"), values)
    departure = step(snapshot, col("gone_in"), values, lit(None))
    steps = neighbours.select(key, inline(array(arrival, departure))).dropna(
        subset=["previous_snapshot", "snapshot"]
    )
    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()
    return steps.filter(~old.eqNullSafe(new)).withColumns(
        {
            "change": when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed"),
            "changed_fields": all_matching_labels(
                {name: in_both & ~old[name].eqNullSafe(new[name]) for name in compared}
            ),
        }
    )


def versions(
    standing: DataFrame, key: str, tracked: Sequence[str], snapshots: Sequence[str]
) -> DataFrame:
    """Fold runs of consecutive snapshots with equal ``tracked`` values into numbered versions.

    ``valid_to`` is the first snapshot in which the version no longer holds, or null.
    """
    timeline = Window.partitionBy(key).orderBy("snapshot")
    values = col("values")
    following = col("following")
    continues = null_to_false(
        lag(following).over(timeline) == col("snapshot")
    ) & values.eqNullSafe(lag(values).over(timeline))
    return (
        standing.select(
            key,
            "snapshot",
            struct(*tracked).alias("values"),
            _next_snapshot(col("snapshot"), snapshots).alias("following"),
        )
        .withColumn("starts", ~continues)
        .withColumn("version", count_if("starts").over(timeline).cast("int"))
        .groupBy(key, "version")
        .agg(
            F.min("snapshot").alias("valid_from"),
            max_by(following, "snapshot").alias("valid_to"),
            any_value(values).alias("values"),
        )
        .select(key, "version", "valid_from", "valid_to", "values.*")
    )


def merge_snapshot(current: DataFrame | None, dump: DataFrame, key: str) -> DataFrame:
    """Upsert a dump into the table of current records, which tracks each one's first and last snapshot.

    The row of the greatest snapshot wins, so dumps may be merged in any order and more than once; a revised
    dump replaces what it brought before. Rows with a null key are left out.
    """
    snapshot = col("snapshot")
    rows = dump.withColumns(
        {"first_snapshot": snapshot, "last_snapshot": snapshot}
    ).drop("snapshot")
    values = [
        column
        for column in rows.columns
        if column not in (key, "first_snapshot", "last_snapshot", "line_id")
    ]
    both = rows.withColumn("is_new", lit(True))
    if current is not None:
        both = both.unionByName(current, allowMissingColumns=True)
    newest = F.max(struct("last_snapshot", "is_new", "line_id", *values)).alias(
        "newest"
    )
    first_seen = F.min(when(col(key).isNotNull(), col("first_snapshot"))).alias(
        "first_snapshot"
    )
    merged = both.groupBy(key).agg(newest, first_seen).dropna(subset="first_snapshot")
    return merged.select(key, "first_snapshot", "newest.*").select(*rows.columns)
