"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writers: Mapping[str, DataStreamWriter], output_dir: str) -> None:
    """Run the named queries concurrently over all available input, checkpointing under ``output_dir``."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint = f"{output_dir}/progress/{name}"
            queries.append(
                writer.option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append_to_table(stream: DataFrame, output_dir: str, table: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the table."""
    table_path = f"{output_dir}/{table}"
    run_available_now(
        {table: stream.writeStream.format("parquet").option("path", table_path)},
        output_dir,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path)
