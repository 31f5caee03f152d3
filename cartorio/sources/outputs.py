"""List the Parquet files under an output root, using the ``stored_files`` schema."""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from cartorio.sources.files import map_files

_LAKE_PATH_PATTERN = r"/snapshot=([^/]+)/table=([^/]+)/(?:.*/)?([^/]+)$"


def list_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file with its month as ``workspace``, table as ``subfolder``, and last four bytes as ``tail``."""

    def read_tail(stream: BinaryIO) -> Iterator[tuple]:
        stream.seek(-4, io.SEEK_END)
        yield (stream.read(),)

    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True).filter(
        col("path").rlike(_LAKE_PATH_PATTERN)
    )
    workspace, subfolder, name = (
        regexp_extract("path", _LAKE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    listing = files.select(
        "path",
        workspace.alias("workspace"),
        lit("parquet").alias("area"),
        subfolder.alias("subfolder"),
        name.alias("name"),
        col("length").alias("size"),
    )
    return map_files(listing, read_tail, "tail binary").drop("error")
