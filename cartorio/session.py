"""Spark session setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

MAX_CONCURRENT_ACTIONS = 8

# Exceptions a Spark action raises on bad data or a storage failure.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError)

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next join then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each task writes only a few month partitions, so use concurrent writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Some streams keep state for every key, so store it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The JVM does not JIT-compile larger methods, so fall back from whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single load generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("cartorio").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def for_each_table[T](
    spark: SparkSession,
    action_name: str,
    names: Iterable[str],
    action: Callable[[str], T],
) -> dict[str, T]:
    """Run ``action`` on each table concurrently. Failed tables are logged and omitted from the result."""

    def try_action(name: str) -> list[tuple[str, T]]:
        try:
            return [(name, action(name))]
        except JOB_ERRORS:
            log.exception(
                "Could not %s the table %s; going on without it", action_name, name
            )
            return []

    results = run_concurrently(spark, [partial(try_action, name) for name in names])
    return {name: result for pairs in results for name, result in pairs}
