"""Joins that handle data skew, where one company or code accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    rand,
    sequence,
    when,
    xxhash64,
)

from cartorio.codes import NOT_INFORMED
from cartorio.functions.labels import null_to_false
from cartorio.session import get_shuffle_partitions
from cartorio.storage import materialize

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024

# Below this size one task joins even the hottest key quickly, so hot key detection is not worth the cost.
SALTING_FLOOR_BYTES = 16 * 1024 * 1024
HOT_KEY_SAMPLE = 0.01

# Hot key threshold and target salt bucket size, as fractions of the average partition size. Buckets are hash
# partitioned, so they must be small enough for several to share a task without causing a straggler.
HOT_LOAD, PIECE_LOAD = 1 / 4, 1 / 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit. Larger tables are shuffled as usual."""
    return (
        broadcast(rows) if estimate_size_bytes(rows) <= BROADCAST_LIMIT_BYTES else rows
    )


def with_code_description(
    rows: DataFrame, code: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the description of ``code`` from a (codigo, descricao) lookup table, defaulting to ``NOT_INFORMED``."""
    descriptions = lookup_df.select(
        col("codigo").alias(code), col("descricao").alias(output_col)
    )
    joined = rows.join(broadcast_if_small(descriptions), code, "left")
    return joined.select(
        *rows.columns, coalesce(output_col, lit(NOT_INFORMED)).alias(output_col)
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name. Missing columns become null and differing types are widened."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


class JoinSide(NamedTuple):
    """One input of a ``salted_join``.

    ``row_id`` lists the columns that distinguish rows with the same join key. Omit it if no key can have many rows.
    The first side may set ``stored_like``, a table with similar keys that is cheaper to sample than ``rows``.
    """

    rows: DataFrame
    how: Literal["inner", "left"] = "inner"
    row_id: Sequence[str] = ()
    stored_like: DataFrame | None = None


def _find_hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Detect hot keys by sampling and return each with its number of salt buckets (``ways``)."""
    # Unlike ``sample``, a filter is pushed down to the scan, so keys are only computed for the sampled rows.
    sample_counts = (
        rows.filter(rand(seed=1) < HOT_KEY_SAMPLE).groupBy(*join_keys).count()
    )
    row_fraction = col("count") / HOT_KEY_SAMPLE / rows.agg(count("*")).scalar()
    key_loads = sample_counts.withColumn(
        "load", row_fraction * get_shuffle_partitions(rows.sparkSession)
    )
    return key_loads.filter(col("load") > HOT_LOAD).select(
        *join_keys, ceil(col("load") / PIECE_LOAD).alias("ways")
    )


def plan_salt_splits(
    sides: Sequence[JoinSide], join_keys: Sequence[str]
) -> DataFrame | None:
    """Return each hot key with an array of salt bucket counts per side (``ways``), or None for small tables.

    A side has fewer than four hot keys per shuffle partition, regardless of its size. Sampling only affects the
    partitioning of a join, never its result. The plan is materialized to keep it consistent across sides and retries.
    """
    hot_key_dfs = []
    for side_index, side in enumerate(sides):
        sample_source = side.rows if side.stored_like is None else side.stored_like
        if side.row_id and estimate_size_bytes(sample_source) >= SALTING_FLOOR_BYTES:
            hot_key_dfs.append(
                _find_hot_keys(sample_source, join_keys).withColumn(
                    "side", lit(side_index)
                )
            )
    if not hot_key_dfs:
        return None
    bucket_counts = (
        F.max(when(col("side") == side_index, col("ways")).otherwise(1))
        for side_index in range(len(sides))
    )
    return materialize(
        union_all(hot_key_dfs)
        .groupBy(*join_keys)
        .agg(array(*bucket_counts).alias("ways"))
    )


def _add_salt(
    sides: Sequence[JoinSide], place: int, join_keys: list[str], salt_plan: DataFrame
) -> DataFrame:
    """Add ``salt`` to the side at index ``place``, replicating each row for every salt value it must join on.

    A key's salt values form a grid with one axis per side. Each row is hashed to a bucket on its own axis
    and replicated along the others. Keys that are not hot get the single salt value 0.
    """
    side = sides[place]
    bucket_counts = [coalesce(col("ways")[axis], lit(1)) for axis in range(len(sides))]
    stride = math.prod(bucket_counts[:place], start=lit(1))
    outer_size = math.prod(bucket_counts[place + 1 :], start=lit(1))
    bucket = (
        pmod(xxhash64(*side.row_id), bucket_counts[place]) if side.row_id else lit(0)
    )
    replica_id = col("copy")
    salt = replica_id % stride + stride * (
        bucket + bucket_counts[place] * floor(replica_id / stride)
    )
    replica_ids = explode(sequence(lit(0), stride * outer_size - 1))
    return (
        side.rows.join(salt_plan, join_keys, "left")
        .withColumn("copy", replica_ids)
        .withColumn("salt", salt)
        .drop("copy")
    )


def salted_join(sides: Sequence[JoinSide], join_keys: Sequence[str]) -> DataFrame:
    """Join the first side to each of the others in turn, with one shuffle per side.

    Hot keys on any side are salted to spread their rows across tasks. Only the matching rows on the other
    sides are replicated to those tasks.
    """
    join_keys, salt_plan = list(join_keys), plan_salt_splits(sides, join_keys)
    if salt_plan is None:
        return reduce(
            lambda joined, side: joined.join(side.rows, join_keys, side.how),
            sides[1:],
            sides[0].rows,
        )

    salt_plan = broadcast_if_small(salt_plan)
    joined = _add_salt(sides, 0, join_keys, salt_plan)
    for side_index, side in enumerate(sides[1:], 1):
        salted = (
            _add_salt(sides, side_index, join_keys, salt_plan)
            .drop("ways")
            .withColumn("matched", lit(True))
        )
        joined = joined.join(salted, [*join_keys, "salt"], side.how)
        if side.how == "left" and side.row_id:
            # A key that is hot on this side has a match in some salt bucket, so drop its unmatched replicas.
            joined = joined.filter(
                col("matched") | ~null_to_false(col("ways")[side_index] > 1)
            )
        joined = joined.drop("matched")
    return joined.drop("salt", "ways")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join possibly skewed ``rows`` to a materialized lookup table, broadcasting if small and salting otherwise."""
    if estimate_size_bytes(lookup_df) <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(
        [JoinSide(rows, row_id=row_id), JoinSide(lookup_df, how)], join_keys
    )
