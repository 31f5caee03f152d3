"""Apply a Python function to each file in a listing, in parallel and with per-file error isolation."""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FileFunction = Callable[[BinaryIO], Iterable[tuple]]

BLOCK_BYTES = 64 * 1024
_READ_AHEAD_BYTES = 4 * 1024 * 1024

# Result rows can contain whole blocks of text, so return them to the JVM in small batches.
_ROWS_PER_BATCH = 128

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StorageError(RuntimeError):
    """A file could not be read from storage. This does not imply the file is invalid, so it must fail the task."""


class GuardedStream(io.BufferedIOBase):
    """Stream wrapper that raises read failures as ``StorageError`` to distinguish them from parsing errors."""

    def __init__(self, stream: BinaryIO) -> None:
        self.seek = stream.seek
        self.tell = stream.tell
        self.seekable = stream.seekable
        self.readable = stream.readable
        self.read = partial(_call_storage, stream.read)
        self.readline = partial(_call_storage, stream.readline)


def _call_storage[T](fetch: Callable[..., T], *arguments: object) -> T:
    try:
        return fetch(*arguments)
    except OSError as error:
        raise StorageError(describe_error(error)) from error


def describe_error(error: Exception) -> str:
    """Format an exception's type and message for an ``error`` column."""
    return f"{type(error).__name__}: {error}"


def line_blocks(stream: BinaryIO, head: bytes = b"") -> Iterator[tuple[int, bytes]]:
    """Yield (first line number, block) for each block of complete lines. ``head`` holds any bytes already read."""
    line_no = 1
    while block := head + stream.read(BLOCK_BYTES) + stream.readline():
        yield line_no, block
        head, line_no = b"", line_no + block.count(b"\n")


def _open(content_or_path: bytes | str) -> BinaryIO:
    if isinstance(content_or_path, bytes):
        return io.BytesIO(content_or_path)
    file_system, path = FileSystem.from_uri(
        quote(content_or_path, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(file_system.open_input_file(path), _READ_AHEAD_BYTES)


def _iter_file_results(
    sources: pa.Array, func: FileFunction, width: int, isolate: bool
) -> Iterator[tuple]:
    """Yield (file index, *values, error) for each tuple that ``func`` produces."""
    for index, source in enumerate(sources):
        try:
            with _call_storage(_open, source.as_py()) as stream:
                for values in func(GuardedStream(stream)):
                    yield index, *values, None
        except Exception as error:
            if not isolate or isinstance(error, StorageError):
                raise
            yield index, *[None] * width, describe_error(error)


def map_files(
    files: DataFrame, func: FileFunction, schema: str, isolate: bool = True
) -> DataFrame:
    """Apply ``func`` to each file, opened as a seekable stream. It must yield tuples that match ``schema``.

    ``files`` provides the bytes in ``content`` or their location in ``path``. Each result row keeps the file's
    other columns. An exception produces a row with the message in ``error`` and does not affect other files.
    Disable ``isolate`` when partial results are unsafe: the task then fails and Spark retries it. A
    ``StorageError`` always fails the task.
    """
    source_col = "content" if "content" in files.columns else "path"
    passthrough_schema = files.drop("content").schema
    result_schema = StructType.fromDDL(f"{schema}, error string")
    result_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = _iter_file_results(
                batch.column(source_col), func, len(result_schema) - 1, isolate
            )
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                indices, *columns = zip(*chunk)
                arrays = (
                    batch.select(passthrough_schema.names).take(list(indices)).columns
                )
                arrays += [
                    pa.array(values, data_type)
                    for values, data_type in zip(columns, result_types)
                ]
                yield pa.RecordBatch.from_arrays(
                    arrays, passthrough_schema.names + result_schema.names
                )

    return files.mapInArrow(
        process_batches, StructType([*passthrough_schema, *result_schema]).toNullable()
    )


def explode_lines(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode (first_line_no, text) blocks into non-empty lines. Empty lines still count toward ``line_no``."""
    lines = blocks.select(
        *passthrough_cols,
        "first_line_no",
        posexplode(split("text", "\n")).alias("offset", "line"),
    )
    line_no = (col("first_line_no") + col("offset")).alias("line_no")
    return lines.where(col("line") != "").select(*passthrough_cols, line_no, "line")


def read_utf8_lines(files: DataFrame, num_partitions: int) -> DataFrame:
    """Read UTF-8 files as (file_id, line_no, line). Blocks are repartitioned to process large files in parallel."""
    blocks = map_files(
        files, line_blocks, "first_line_no bigint, bytes binary", isolate=False
    )
    text_blocks = blocks.select(
        "file_id", "first_line_no", col("bytes").cast("string").alias("text")
    )
    return explode_lines(
        text_blocks.repartition(num_partitions, "file_id", "first_line_no"), "file_id"
    )
