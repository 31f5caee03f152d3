"""Utilities for the cluster's shared file system, accessed through the session's Hadoop configuration."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

Save = Callable[[DataFrame], DataFrame]

# Glob for the files and folders left by a completed or interrupted Spark write.
_SPARK_OUTPUT = "{part-*,*=*,_SUCCESS,_input-*,_temporary,__magic*,_*metadata,.*.crc,.spark-staging-*}"

# Restarts rely on the success marker, so writers enable it even on clusters that disable it.
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, qualified with its file system so it is unambiguous wherever it is recorded."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in _glob(spark, folder, pattern))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def fingerprint_paths(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the name, size and modification time of data files at or directly under ``paths`` to detect changes."""
    resolved_paths = (
        _resolve_hadoop_path(spark, path) for path in paths if exists(spark, path)
    )
    statuses = (
        status
        for file_system, hadoop_path in resolved_paths
        for status in file_system.listStatus(hadoop_path)
    )
    metadata = sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )
    return hashlib.sha256(
        repr([entry for entry in metadata if entry[0][0] not in "_."]).encode()
    ).hexdigest()


def overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites ``folder`` and writes a success marker on completion.

    Raise ``FileExistsError`` if the folder contains anything but Spark output, so a mistyped path cannot delete it.
    """
    spark = rows.sparkSession
    if len(_glob(spark, folder, "*")) > len(_glob(spark, folder, _SPARK_OUTPUT)):
        raise FileExistsError(
            f"{folder} holds files that are not the output of an earlier run"
        )
    return rows.write.mode("overwrite").options(
        path=folder, partitionOverwriteMode="static", **_MARK_SUCCESS
    )


def escape_partition_value(value: str) -> str:
    """Escape a value for use in a partition folder name, so that Spark reads the same value back."""
    escaped = re.sub(
        r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        value,
    )
    return escaped or "__HIVE_DEFAULT_PARTITION__"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cartorio-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path under the checkpoint root."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/cartorio-{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's fully qualified output path, defaulting to a new scratch folder."""
    return qualify_path(spark, output or new_scratch_folder(spark, "output"))


def prepare_cleanup(spark: SparkSession, folder: str) -> Callable[[], object]:
    """Return a callback that deletes ``folder`` unless it already existed. Call this before creating the folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    is_new = not file_system.exists(hadoop_path)
    return lambda: is_new and file_system.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder for intermediate tables and delete it on exit."""
    folder = new_scratch_folder(spark, "staging")
    cleanup = prepare_cleanup(spark, folder)
    try:
        yield folder
    finally:
        cleanup()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new folder and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics. If ``folder`` is omitted, the data is deleted when the application exits.
    """
    spark = rows.sparkSession
    target = folder or new_scratch_folder(spark, "step")
    rows.write.parquet(target)
    if folder is None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, target)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(target)


@contextmanager
def saved_steps(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that materializes intermediate DataFrames. Their files are deleted on exit."""
    with staging_folder(spark) as folder:
        step_ids = count()
        yield lambda rows: materialize(rows, f"{folder}/{next(step_ids)}")
