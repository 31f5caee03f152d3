"""Batch jobs.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` holds the
input tables as ``<name>.parquet``. Jobs that write also take ``output``, a directory accessible to all
executors; it defaults to a new directory under ``spark.checkpoint.dir``.

Each ``<name>_sql`` module is a DuckDB SQL reference implementation of ``<name>``, which the tests compare against.
"""
