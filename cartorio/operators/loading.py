"""Parse extracted archives into cleaned records, malformed lines and a summary per archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, replace, when

from cartorio.operators.cleaning import clean
from cartorio.operators.ranking import add_running_totals
from cartorio.sources.archives import BLOCKS_SCHEMA, blocks_to_lines
from cartorio.sources.delimited import is_broken, lines_to_records
from cartorio.sources.landing import LISTING_COLUMNS
from cartorio.sources.tables import literal_table
from cartorio.sources.zip_members import SOUND

NO_RECORDS = "no_records"
LINEAGE_COLUMNS = ("file_id", "member_no", "line_no")

_LINES_PER_MONTH = 10**12


def parse_raw_records(blocks: DataFrame, entity: str) -> DataFrame:
    """Parse an entity's fields as strings, with ``LINEAGE_COLUMNS`` and the source folder as ``snapshot``."""
    lines = blocks_to_lines(blocks.filter(col("entity") == entity))
    return lines_to_records(
        lines, entity, *LINEAGE_COLUMNS, col("folder").alias("snapshot")
    )


def parse_cleaned_records(blocks: DataFrame, entity: str) -> DataFrame:
    """Cast and clean the output of ``parse_raw_records``."""
    return clean(parse_raw_records(blocks, entity), entity)


def compute_line_id_offsets(blocks: DataFrame) -> DataFrame:
    """Compute the ``offset`` from line numbers to load-ordered ids for each (file_id, member_no) in month folders.

    Ids are prefixed with the digits of their month, so reloading one month cannot collide with another.
    """
    members = blocks.filter(col("member_no").isNotNull()).groupBy(
        "folder", "file_id", "member_no"
    )
    line_counts = members.agg(
        F.max(col("first_line_no") + col("line_count")).alias("lines")
    )
    end_offsets = add_running_totals(
        line_counts, ["folder"], ["file_id", "member_no"], {"end": col("lines")}
    )
    month_offset = replace("folder", lit("-")).cast("bigint") * _LINES_PER_MONTH
    return end_offsets.select(
        "file_id",
        "member_no",
        (month_offset + col("end") - col("lines")).alias("offset"),
    )


def no_records(spark: SparkSession, entity: str) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``parse_cleaned_records``."""
    return parse_cleaned_records(literal_table(spark, [], BLOCKS_SCHEMA), entity)


def broken_lines(blocks: DataFrame) -> DataFrame:
    """Return malformed lines that cannot be split into fields, with their source file and line number."""
    return blocks_to_lines(blocks).filter(is_broken())


def summarize_archives(blocks: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return ``records`` and ``broken_lines`` counts per archive, with a ``failure`` reason if invalid or empty."""
    malformed_counts = quarantined.groupBy("file_id").agg(
        count("*").alias("broken_lines")
    )
    archives = (
        blocks.filter(col("member_no").isNull())
        .join(malformed_counts, "file_id", "left")
        .fillna({"broken_lines": 0})
    )
    archive_status = col("verdict")
    record_count = col("line_count") - col("broken_lines")
    failure = (
        when(archive_status != SOUND, archive_status)
        .when(record_count == 0, NO_RECORDS)
        .alias("failure")
    )
    return archives.select(
        *LISTING_COLUMNS,
        "entity",
        record_count.alias("records"),
        "broken_lines",
        failure,
    )
