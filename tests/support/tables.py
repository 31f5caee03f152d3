"""Helpers for building small input tables and archives. All names, numbers and files in the tests are synthetic."""

import io
import os
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartorio.sources.tables import SCHEMAS

START = datetime(2025, 1, 10, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def arrow_schema(table: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    return pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def add_rows(data_dir, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new part file. Files get increasing mtimes so streams read them in write order."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_no:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)
    os.utime(path, (at(part_no).timestamp(),) * 2)


def add_registry_rows(
    data_dir, entity: str, rows: list[dict], snapshot: str = "2025-01"
) -> None:
    """Append rows to a registry table, continuing its ``line_id`` sequence."""
    first_line_id = len(read_rows(data_dir, entity)) + 1
    add_rows(
        data_dir,
        entity,
        [
            {"line_id": line_id, "snapshot": snapshot, **row}
            for line_id, row in enumerate(rows, first_line_id)
        ],
    )


def write_empty_tables(data_dir) -> str:
    for table in SCHEMAS:
        add_rows(data_dir, table, [])
    return str(data_dir)


def make_archive(*members: bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive, padded with a comment so that it passes the minimum size check."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.comment = b" " * 1024
        for member_no, member in enumerate(members, 1):
            archive.writestr(f"PART{member_no}.CSV", member)
    return buffer.getvalue()


def make_delivery(
    file_id: int, name: str, content: bytes, folder: str = "2025-01", minute: float = 0
) -> dict:
    return dict(
        file_id=file_id,
        folder=folder,
        name=name,
        size=len(content),
        mtime=at(minute),
        content=content,
    )


def get_file_mtimes(directory, pattern: str = "part-*") -> dict[str, float]:
    """Return the modification time of each matching file under ``directory``, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime
        for path in Path(directory).rglob(pattern)
    }
