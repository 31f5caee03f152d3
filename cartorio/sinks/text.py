"""Text exports for downstream systems. Each export returns a DataFrame read back from its output files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartorio.storage import overwrite_writer

# Quoted line breaks make CSV files unsplittable, so cap their size.
MAX_ROWS_PER_CSV_FILE = 500_000

# The reader maps unquoted empty fields to this sentinel and then to null, which distinguishes "" from null.
_NULL_SENTINEL = "\uffff<null>\uffff"

_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_csv(rows: DataFrame, folder: str, delimiter: str = ";") -> DataFrame:
    """Write UTF-8 CSV files with a header. Nulls are written as empty fields and empty strings as ``""``."""
    csv_options = {
        "sep": delimiter,
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    overwrite_writer(rows, folder).save(
        format="csv", maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE, **csv_options
    )
    reader = rows.sparkSession.read.schema(rows.schema)
    return reader.options(
        multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST", **csv_options
    ).csv(folder)


def export_json(rows: DataFrame, folder: str) -> DataFrame:
    """Write one JSON object per line, including null fields."""
    overwrite_writer(rows, folder).save(
        format="json", ignoreNullFields=False, timestampFormat=_JSON_TIMESTAMP_FORMAT
    )
    return rows.sparkSession.read.json(
        folder,
        schema=rows.schema,
        mode="FAILFAST",
        timestampFormat=_JSON_TIMESTAMP_FORMAT,
    )
