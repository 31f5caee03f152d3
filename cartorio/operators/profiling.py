"""Counts, distributions and column statistics. Each scans its table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from cartorio.functions.numbers import percent
from cartorio.operators.joins import union_all
from cartorio.sources.tables import literal_table


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``row_count``."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def rank_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add each count's percentage of its group total as ``pct``, and its descending rank as ``position``.

    Each group is processed by a single task, so use this on tables already aggregated by label or code.
    """
    group_window = Window.partitionBy(*group_cols)
    return counts.withColumns(
        {
            "pct": percent(col(count_col), F.sum(count_col).over(group_window)),
            "position": row_number().over(
                group_window.orderBy(desc(count_col), *tiebreak_cols)
            ),
        }
    )


def compute_distribution(
    df: DataFrame,
    dimensions: Sequence[str],
    group_cols: Sequence[str],
    null_label: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute each dimension's frequency distribution per group, optionally weighted by the ``weight`` column."""
    labels = [
        coalesce(col(name).cast("string"), lit(null_label)).alias(name)
        for name in dimensions
    ]
    # Aggregate before unpivoting so that only distinct combinations, not all rows, are repeated per dimension.
    combinations = df.groupBy(*group_cols, *labels).agg(
        F.sum(weight or lit(1)).alias("count")
    )
    unpivoted_df = combinations.unpivot(
        [*group_cols, "count"], list(dimensions), "dimension", "label"
    )
    counts = unpivoted_df.groupBy(*group_cols, "dimension", "label").agg(
        F.sum("count").alias("row_count")
    )
    return rank_counts(counts, [*group_cols, "dimension"], "row_count", ["label"])


def profile_columns(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each string column's null count, exact distinct count, min/max in code-point order and max length."""
    value = col("value")
    # Grouping by value first combines frequent values map-side and distributes the rest evenly.
    value_counts = (
        df.select(posexplode(array(*fields)).alias("place", "value"))
        .groupBy("value", "place")
        .count()
    )
    statistics = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(value.isNull(), col("count"))).alias("missing_rows"),
        count(value).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(length(value)).alias("max_length"),
    )
    field_names_df = literal_table(
        df.sparkSession, enumerate(fields), "place int, field string"
    )
    profile = field_names_df.join(statistics, "place", "left").drop("place")
    return profile.fillna(0, ["row_count", "missing_rows", "distinct_values"])


def infer_storage_types(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Infer whether each string column can be ``dropped``, stored as ``bigint``, or must stay a ``string``."""

    def count_values(field: str):
        text = col(field)
        integer_value = when(text.rlike(r"^[+-]?+[0-9]++\z"), text).try_cast("bigint")
        non_null_count = count(text).alias("filled_rows")
        integer_count = count(integer_value).alias("integer_rows")
        return struct(lit(field).alias("field"), non_null_count, integer_count)

    non_null_count = col("filled_rows")
    integer_count = col("integer_rows")
    storage_type = (
        when(non_null_count == 0, "dropped")
        .when(integer_count == non_null_count, "bigint")
        .otherwise("string")
    )
    totals = df.agg(array(*map(count_values, fields)).alias("fields"))
    return totals.select(inline("fields")).withColumn("decision", storage_type)


def apply_storage_types(df: DataFrame, storage_types: Mapping[str, str]) -> DataFrame:
    """Drop or cast columns as inferred by ``infer_storage_types``. Unlisted columns are left unchanged."""
    pruned_df = df.drop(
        *(
            field
            for field, storage_type in storage_types.items()
            if storage_type == "dropped"
        )
    )
    integer_fields = [
        field
        for field, storage_type in storage_types.items()
        if storage_type == "bigint"
    ]
    return pruned_df.withColumns(
        {field: col(field).cast("bigint") for field in integer_fields}
    )
