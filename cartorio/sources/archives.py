"""Read ZIP archives into DataFrames of validation results, members and text lines."""

from __future__ import annotations

import codecs
from collections.abc import Callable
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, lit, substr, when
from pyspark.sql.types import StructType

from cartorio import storage
from cartorio.operators.joins import broadcast_if_small, union_all
from cartorio.sources import zip_members
from cartorio.sources.files import explode_lines, map_files
from cartorio.sources.tables import literal_table

_LISTING_SCHEMA = (
    "file_id bigint, folder string, name string, size bigint, mtime timestamp"
)
_STORED_SCHEMA = f"{_LISTING_SCHEMA}, {zip_members.SCAN_RECORD_SCHEMA}, entity string"
BLOCKS_SCHEMA = (
    f"{_LISTING_SCHEMA}, verdict string, line_count bigint, member_no int, separator string, first_line_no bigint, "
    "text string, entity string"
)

# Keep row groups small: readers buffer one at a time, and each row is a whole block of text.
_ROW_GROUP_BYTES = 2 * 1024 * 1024


def validate_archives(archives: DataFrame) -> DataFrame:
    """Add each archive's ``verdict`` and, for valid archives, ``members`` and ``extracted_bytes``."""
    return map_files(
        archives,
        zip_members.audit,
        "verdict string, members int, extracted_bytes bigint",
    )


def map_members(
    archives: DataFrame, check: Callable[[BinaryIO], tuple], schema: str
) -> DataFrame:
    """Return one row per member of each valid archive, with the result of ``check`` or a ``member_error``."""
    inspect_members = partial(
        zip_members.inspect, check=check, width=len(StructType.fromDDL(schema))
    )
    output_schema = f"member_no int, member string, size_bytes bigint, {schema}, member_error string"
    return map_files(archives, inspect_members, output_schema)


def extract(files: DataFrame, folder: str, are_archives: bool = True) -> DataFrame:
    """Extract dump archives or plain dump files into a table of text blocks in ``folder``, and return it.

    Archives are not splittable, so each is decompressed once by a single task that does no other work.
    The blocks are then rebalanced to distribute decoding, parsing and cleaning evenly across tasks.
    """
    scan_file = zip_members.archive_pieces if are_archives else zip_members.plain_pieces
    scan_records = map_files(
        files, scan_file, zip_members.SCAN_RECORD_SCHEMA, isolate=False
    )
    kind = when(col("data").isNull(), "summary").otherwise("block").alias("kind")
    scan_records = scan_records.select(*StructType.fromDDL(_STORED_SCHEMA).names, kind)
    writer = storage.overwrite_writer(
        scan_records.hint("rebalance", "file_id", "member_no", "first_line_no"), folder
    )
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).save(
        format="parquet", partitionBy=["kind", "entity"]
    )
    return read_blocks(files.sparkSession, folder)


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``extract`` output: one summary row per file (null ``member_no``) and the decoded blocks of valid files."""

    def read_partition(kind: str) -> DataFrame:
        if not storage.exists(spark, f"{folder}/kind={kind}"):
            return literal_table(spark, [], _STORED_SCHEMA)
        return spark.read.schema(_STORED_SCHEMA).parquet(f"{folder}/kind={kind}")

    summaries = read_partition("summary")
    data = col("data")
    encoding = col("encoding")
    members = broadcast_if_small(
        summaries.select("file_id", "member_no", "encoding", "separator")
    )
    blocks = (
        read_partition("block")
        .drop("encoding", "separator")
        .join(members, ["file_id", "member_no"])
    )
    has_bom = (encoding == "utf-8-sig") & (col("first_line_no") == 1)
    data_without_bom = when(
        has_bom, substr(data, lit(len(codecs.BOM_UTF8) + 1))
    ).otherwise(data)
    text = when(encoding == "latin1", decode(data, "ISO-8859-1")).otherwise(
        data_without_bom.cast("string")
    )
    file_summaries = summaries.filter(col("member_no").isNull()).drop("member_no")
    return union_all([file_summaries, blocks.withColumn("text", text)]).select(
        *StructType.fromDDL(BLOCKS_SCHEMA).names
    )


def blocks_to_lines(blocks: DataFrame) -> DataFrame:
    """Explode extracted blocks into non-empty lines, each with its archive, member and line number."""
    text_blocks = blocks.filter(col("member_no").isNotNull())
    return explode_lines(
        text_blocks, "file_id", "folder", "name", "entity", "member_no", "separator"
    )
