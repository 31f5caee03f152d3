"""Naive in-memory reference implementation of delivery parsing, used to verify the Spark jobs."""

import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

import pyarrow as pa

from cartorio.layouts import LAYOUTS
from tests.support.tables import arrow_schema, read_rows


def split_line(line: str, separator: str) -> list[str] | None:
    """Parse a line into fields, one character at a time. Return None if the line is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == separator and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "bare"
    return None if state == "quoted" else fields


def normalize_fields(fields: list[str], entity: str) -> list[str | None]:
    num_columns = len(LAYOUTS[entity])
    return [
        None if field in ("", "NULL", "null", "00000000") else field
        for field in (fields + [""] * num_columns)[:num_columns]
    ]


def parse_cnpj_root(text: str | None) -> int | None:
    match = re.fullmatch("[+-]?[0-9]+", (text or "").strip('"').strip())
    return int(match[0]) if match and 1 <= int(match[0]) <= 99_999_999 else None


@dataclass
class Member:
    name: str
    data: bytes

    @property
    def is_text(self) -> bool:
        head = self.data[:4096]
        return b"\0" not in head and 10 * sum(byte > 127 for byte in head) <= 3 * len(
            head
        )

    @cached_property
    def encoding(self) -> str:
        if self.data.decode("utf-8", "ignore").encode() != self.data:
            return "latin1"
        return "utf-8-sig" if self.data.startswith(b"\xef\xbb\xbf") else "utf-8"

    @cached_property
    def lines(self) -> list[tuple[int, str]]:
        lines = re.split("\r?\n", self.data.decode(self.encoding))
        return [(line_no, line) for line_no, line in enumerate(lines, 1) if line]

    @cached_property
    def separator(self) -> str:
        unquoted_text = (
            re.sub('"[^"]*("|$)', "", self.lines[0][1]) if self.lines else ""
        )
        return next(
            (candidate for candidate in ";,|\t" if candidate in unquoted_text), ";"
        )


@dataclass
class Delivery:
    file_id: int
    folder: str
    name: str
    size: int
    mtime: datetime
    content: bytes

    @property
    def entity(self) -> str | None:
        prefixes = {
            "Empr": "empresa",
            "Estabele": "estabelecimento",
            "Simples": "simples",
            "Socio": "socio",
        }
        return next(
            (
                entity
                for prefix, entity in prefixes.items()
                if re.fullmatch(rf"{prefix}.*\.zip", self.name)
            ),
            None,
        )

    @property
    def in_month_folder(self) -> bool:
        return bool(re.fullmatch("[0-9]{4}-[0-9]{2}", self.folder))

    @cached_property
    def verdict(self) -> str:
        if len(self.content) < 1024:
            return "too_small"
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.content))
        except zipfile.BadZipFile:
            return "not_zip"
        return (
            "no_members"
            if not archive.namelist()
            else "damaged" if archive.testzip() else "ok"
        )

    @cached_property
    def members(self) -> list[Member]:
        if self.verdict != "ok":
            return []
        archive = zipfile.ZipFile(io.BytesIO(self.content))
        return [
            Member(info.filename, archive.read(info)) for info in archive.infolist()
        ]

    @cached_property
    def lines(self) -> list[tuple[int, int, str, list[str] | None]]:
        """Return (member number, line number, line, fields) for each non-empty line of the text members."""
        return [
            (member_no, line_no, line, split_line(line, member.separator))
            for member_no, member in enumerate(self.members, 1)
            if member.is_text
            for line_no, line in member.lines
        ]

    @cached_property
    def records(self) -> list[list[str | None]]:
        return [
            normalize_fields(fields, self.entity)
            for *_, fields in self.lines
            if fields is not None
        ]

    @property
    def roots(self) -> list[int | None]:
        return [parse_cnpj_root(record[0]) for record in self.records]


class ExtractedFile(Delivery):
    @property
    def entity(self) -> str | None:
        markers = {
            "EMPRESAS": "empresa",
            "ESTABELE": "estabelecimento",
            "SIMPLES": "simples",
            "SOCIOS": "socio",
        }
        return next(
            (
                markers[marker]
                for marker in markers
                if re.search(rf"{marker}.*\.(csv|CSV)$", self.name)
            ),
            None,
        )

    @cached_property
    def members(self) -> list[Member]:
        return [Member(self.name, self.content)]


def monthly_extracted_files(data_dir: str) -> list[Delivery]:
    files = latest_deliveries(
        [ExtractedFile(**row) for row in read_rows(data_dir, "extracted_files")]
    )
    return [file for file in files if file.in_month_folder]


def read_deliveries(data_dir: str) -> list[Delivery]:
    return [Delivery(**row) for row in read_rows(data_dir, "landing_files")]


def latest_deliveries(deliveries: list[Delivery]) -> list[Delivery]:
    oldest_first = sorted(deliveries, key=lambda file: (file.mtime, file.file_id))
    return list({(file.folder, file.name): file for file in oldest_first}.values())


def monthly_archives(data_dir: str) -> list[Delivery]:
    return [
        file
        for file in latest_deliveries(read_deliveries(data_dir))
        if file.entity and file.in_month_folder
    ]


def latest_month(data_dir: str) -> str | None:
    return max(
        (file.folder for file in read_deliveries(data_dir) if file.in_month_folder),
        default=None,
    )


def raw_tables(archives: list[Delivery]) -> dict[str, pa.Table]:
    """Convert the archive records to one Arrow table per entity, using the registry table schemas."""
    tables = {}
    for entity, fields in LAYOUTS.items():
        records = [
            (file.folder, record)
            for file in archives
            if file.entity == entity
            for record in file.records
        ]
        rows = [
            dict(zip(fields, record), line_id=line_id, snapshot=month)
            for line_id, (month, record) in enumerate(records)
        ]
        tables[entity] = pa.Table.from_pylist(rows, arrow_schema(entity))
    return tables
