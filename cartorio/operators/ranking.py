"""Ranks and running totals within groups, without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from cartorio.operators.joins import union_all
from cartorio.session import get_shuffle_partitions
from cartorio.storage import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order_cols``, numbered from 1 in ``position``.

    Spark's window group limit optimization caps each map task's output at ``n`` rows per group, but only for
    small ``n``. Above that threshold, the limit is first applied within salted subgroups.
    """

    def take_top_n(
        input_df: DataFrame, partition_cols: Sequence[str | Column]
    ) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return input_df.withColumn("position", position).filter(col("position") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df,
            [
                *group_cols,
                pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark))),
            ],
        )
    return take_top_n(df, group_cols)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``measures`` with its running total per group, including the current row.

    The rows are range-partitioned into evenly sized partitions. Each partition is summed independently, starting
    from an offset row that holds the group's totals from preceding partitions. Range bounds are sampled, so the
    partitioned data is materialized to keep them consistent across its two uses.
    """
    partitioned_df = df.withColumns(dict(measures)).repartitionByRange(
        *group_cols, *order_cols
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("range", spark_partition_id())
    )
    partition_cols = [*group_cols, "range"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned_df.groupBy(*partition_cols).agg(
        lit(True).alias("is_carried"),
        *(F.sum(F.sum(name)).over(offset_window).alias(name) for name in measures),
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(desc("is_carried"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = union_all([partitioned_df, offsets]).withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )
    return totals.filter(col("is_carried").isNull()).drop("range", "is_carried")
