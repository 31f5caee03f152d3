"""Read extracted dump files from a folder. Spark splits them natively; Python only samples their first bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    call_function,
    col,
    count,
    is_valid_utf8,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from cartorio.functions.labels import first_matching_label
from cartorio.layouts import SEPARATORS
from cartorio.operators.joins import broadcast_if_small
from cartorio.sources.delimited import is_broken
from cartorio.sources.files import map_files
from cartorio.sources.landing import dump_file_entity
from cartorio.sources.zip_members import NOT_TEXT, SNIFFED_BYTES, looks_like_text
from cartorio.storage import Save

UTF8, LATIN1 = "UTF-8", "ISO-8859-1"

_EMPTY_LINES = ("", "\r", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\r")


def _file_path_col() -> Column:
    return col("_metadata.file_path").alias("file")


def classify_files(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """List each ``file`` under ``path`` with its skip ``reason``, which is null for text files of ``entity``."""
    name = substring_index("path", "/", -1).alias("name")
    files = spark.read.load(path, "binaryFile").select(_file_path_col(), "path", name)
    sniffed = map_files(
        files,
        lambda stream: [(looks_like_text(stream.read(SNIFFED_BYTES)),)],
        "is_text boolean",
    )
    skip_reasons = {
        "other_name": ~dump_file_entity().eqNullSafe(entity),
        NOT_TEXT: ~col("is_text"),
    }
    return sniffed.select("file", first_matching_label(skip_reasons).alias("reason"))


def _detect_dialects(lines: DataFrame) -> DataFrame:
    """Detect each file's ``encoding`` (UTF-8 only if every line is valid) and ``separator`` (from its first line)."""
    files = (
        lines.filter(~col("value").isin(*_EMPTY_LINES))
        .groupBy("file")
        .agg(
            bool_and(is_valid_utf8("value")).alias("is_utf8"),
            min_by("value", struct("split", "row")).alias("first_line"),
        )
    )
    unquoted = regexp_replace("first_line", r'"[^"]*+"?', "")
    separator = first_matching_label(
        {sep: unquoted.contains(sep) for sep in SEPARATORS}, SEPARATORS[0]
    )
    encoding = when(col("is_utf8"), UTF8).otherwise(LATIN1)
    return files.select(
        "file", encoding.alias("encoding"), separator.alias("separator")
    )


def read_dump_lines(
    spark: SparkSession,
    path: str,
    files: DataFrame,
    separator: str | None,
    encoding: str | None,
    save: Save,
) -> DataFrame:
    """Read all lines, including empty ones, of the listed ``files`` under ``path`` as input for ``delimited``.

    Partition folders such as ``snapshot=2025-01`` become columns. ``row`` increases within each ``split`` of a file.
    Unless both ``separator`` and ``encoding`` are given, detecting them takes an extra scan of the files.
    """
    position_cols = col("_metadata.file_block_start").alias(
        "split"
    ), monotonically_increasing_id().alias("row")
    lines = spark.read.text(path, lineSep="\n").select(
        "*", _file_path_col(), *position_cols
    )
    files = files.select("file")
    if not (separator and encoding):
        files = save(_detect_dialects(lines.join(broadcast_if_small(files), "file")))
    overrides = {
        name: lit(value)
        for name, value in (("separator", separator), ("encoding", encoding))
        if value
    }
    line = col("line")
    return (
        lines.join(broadcast_if_small(files), "file")
        .withColumns(overrides)
        .withColumn(
            "line",
            call_function("decode", col("value").cast("binary"), col("encoding")),
        )
        .withColumn(
            "line",
            when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line),
        )
        .drop("value", "encoding")
    )


def number_malformed_lines(lines: DataFrame, save: Save) -> DataFrame:
    """Return (snapshot, file, line_no, line) for malformed lines. Other lines are shuffled only as per-split counts."""
    split_key = ["snapshot", "file", "split"]
    is_malformed = (col("line") != "") & is_broken()
    malformed_cols = when(is_malformed, col("row")).alias("broken_row"), when(
        is_malformed, col("line")
    ).alias("line")
    line_counts = save(
        lines.groupBy(*split_key, *malformed_cols).agg(
            F.min("row").alias("first"), count("*").alias("lines")
        )
    )
    lines_before = F.sum(F.sum("lines")).over(
        Window.partitionBy("file").orderBy("split")
    ) - F.sum("lines")
    offsets = line_counts.groupBy(*split_key).agg(
        (lines_before + 1 - F.min("first")).alias("shift")
    )
    malformed_lines = line_counts.dropna(subset="broken_row").join(offsets, split_key)
    return malformed_lines.select(
        "snapshot", "file", (col("broken_row") + col("shift")).alias("line_no"), "line"
    )
