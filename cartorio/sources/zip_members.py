"""Decompress ZIP members inside tasks, since Spark cannot do so natively.

Members are streamed in blocks of complete lines, so memory usage is independent of member size. Decoding
and splitting into lines and fields happen later, in the JVM, after the blocks have been repartitioned.
"""

from __future__ import annotations

import codecs
import io
import lzma
import struct
import sys
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator
from itertools import islice
from typing import BinaryIO, NamedTuple
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark import cloudpickle

from cartorio.layouts import SEPARATORS
from cartorio.sources.files import (
    BLOCK_BYTES,
    GuardedStream,
    StorageError,
    describe_error,
    line_blocks,
)

SOUND, NOT_TEXT = "ok", "not_text"
MIN_ARCHIVE_BYTES = 1024

# A member is treated as text unless its first bytes contain a NUL or too high a percentage of non-ASCII bytes.
SNIFFED_BYTES = 4096
MAX_HIGH_BYTES_PERCENT = 30

# Exceptions that corrupt data can raise, depending on the header or codec involved.
_FORMAT_ERRORS = (
    *(BadZipFile, zlib.error, lzma.LZMAError, struct.error),
    *(EOFError, OSError, RuntimeError, ValueError, OverflowError),
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TextProperties(NamedTuple):
    """Detected properties of a file. When ``is_text`` is false, the other fields are None."""

    is_text: bool
    encoding: str | None = None
    separator: str | None = None
    line_count: int | None = None


TEXT_PROPERTIES_SCHEMA = (
    "is_text boolean, encoding string, separator string, line_count bigint"
)


class ScanRecord(NamedTuple):
    """A block of undecoded ``data``, a member's ``encoding`` and ``separator``, or a file's status (``verdict``).

    ``line_count`` is an upper bound on the lines in a block, or the number of non-empty lines in a file.
    """

    verdict: str | None = None
    line_count: int | None = None
    member_no: int | None = None
    encoding: str | None = None
    separator: str | None = None
    first_line_no: int | None = None
    data: bytes | None = None


SCAN_RECORD_SCHEMA = (
    "verdict string, line_count bigint, member_no int, encoding string, separator string, first_line_no bigint, "
    "data binary"
)


def _is_utf8(block: bytes) -> bool:
    try:
        block.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _detect_separator(line: bytes) -> str:
    unquoted = b"".join(line.split(b'"')[::2])
    return next((sep for sep in SEPARATORS if sep.encode() in unquoted), SEPARATORS[0])


def _drain_generator[T](generator: Generator[object, None, T]) -> T:
    """Exhaust a generator and return its return value."""
    while True:
        try:
            next(generator)
        except StopIteration as stop:
            return stop.value


def _scan_text(
    stream: BinaryIO, member_no: int = 1
) -> Generator[ScanRecord, None, TextProperties]:
    """Yield a text file's blocks and return its properties, known only at EOF. Binary files yield nothing."""
    head = stream.read(SNIFFED_BYTES)
    if not looks_like_text(head):
        return TextProperties(is_text=False)

    is_utf8, line_count, first_lines = True, 0, []
    for line_no, block in line_blocks(stream, head):
        block = block.replace(b"\r\n", b"\n")
        is_utf8 = is_utf8 and _is_utf8(block)
        lines = block.split(b"\n")
        line_count += len(lines) - lines.count(b"")
        first_lines += islice(filter(None, lines), 2 - len(first_lines))
        yield ScanRecord(
            member_no=member_no,
            first_line_no=line_no,
            line_count=len(lines),
            data=block,
        )

    has_bom = is_utf8 and head.startswith(codecs.BOM_UTF8)
    if has_bom and first_lines[0] == codecs.BOM_UTF8:
        first_lines = first_lines[1:]
        line_count = line_count - 1
    encoding = "utf-8-sig" if has_bom else "utf-8" if is_utf8 else "latin1"
    return TextProperties(
        True,
        encoding,
        _detect_separator(first_lines[0] if first_lines else b""),
        line_count,
    )


def looks_like_text(head: bytes) -> bool:
    """Return whether a file appears to be text, based on its first ``SNIFFED_BYTES``."""
    non_ascii_count = len(head) - len(head.decode("ascii", "ignore"))
    return 0 not in head and 100 * non_ascii_count <= MAX_HIGH_BYTES_PERCENT * len(head)


def detect_text_properties(stream: BinaryIO) -> TextProperties:
    """Detect whether a file is text and, if so, scan it fully for its encoding, separator and non-empty line count."""
    return _drain_generator(_scan_text(stream))


def _scan_archive(
    stream: BinaryIO, scan_member: Callable[[BinaryIO, int], Iterable]
) -> Generator[ScanRecord, None, tuple[str, list]]:
    """Decompress each member once and yield the records that ``scan_member`` produces for it.

    Return the archive's validation status and, if it is valid, (member, ``scan_member`` return value) per member.
    """
    if stream.seek(0, io.SEEK_END) < MIN_ARCHIVE_BYTES:
        return "too_small", []
    status, members = "not_zip", []
    try:
        with ZipFile(GuardedStream(stream)) as archive:
            status = "damaged"
            for member_no, member in enumerate(archive.infolist(), 1):
                with archive.open(member) as member_stream:
                    members.append(
                        (member, (yield from scan_member(member_stream, member_no)))
                    )
                    # Read to EOF to trigger checksum verification.
                    while member_stream.read(BLOCK_BYTES):
                        pass
                    if member_stream.tell() != member.file_size:
                        return status, []
    except _FORMAT_ERRORS as error:
        if isinstance(error, StorageError):
            raise
        return status, []
    return SOUND if members else "no_members", members


def verify_archive(stream: BinaryIO) -> tuple[str, list[ZipInfo]]:
    """Return an archive's validation status and, if it is valid, its members."""
    status, members = _drain_generator(_scan_archive(stream, lambda *_: ()))
    return status, [member for member, _ in members]


def audit(stream: BinaryIO) -> Iterator[tuple]:
    """Yield (validation status, member count, uncompressed bytes) for an archive."""
    status, members = verify_archive(stream)
    yield (
        (status, len(members), sum(member.file_size for member in members))
        if members
        else (status, None, None)
    )


def inspect(
    stream: BinaryIO, check: Callable[[BinaryIO], tuple], width: int
) -> Iterator[tuple]:
    """Yield (number, name, size, the ``width`` values from ``check``, error) for each member of a valid archive."""
    results = []

    def run_check(member_stream: BinaryIO, _member_no: int) -> tuple:
        try:
            results.append((*check(member_stream), None))
        except StorageError:
            raise
        except Exception as error:
            results.append((*[None] * width, describe_error(error)))
        return ()

    _, members = _drain_generator(_scan_archive(stream, run_check))
    # Re-verify if a check failed: the caught error may have been a checksum mismatch, which is raised only once.
    if not any(result[-1] for result in results) or verify_archive(stream)[0] == SOUND:
        for member_no, ((member, _), result) in enumerate(zip(members, results), 1):
            yield member_no, member.filename, member.file_size, *result


def _summary_records(
    status: str, members: list[TextProperties]
) -> Iterator[ScanRecord]:
    yield ScanRecord(
        verdict=status,
        line_count=sum(properties.line_count or 0 for properties in members),
    )
    for member_no, properties in enumerate(members, 1):
        yield ScanRecord(
            member_no=member_no,
            encoding=properties.encoding,
            separator=properties.separator,
        )


def archive_pieces(stream: BinaryIO) -> Iterator[ScanRecord]:
    """Yield the blocks of an archive's text members, then its status, then member metadata only if it is valid."""
    status, members = yield from _scan_archive(stream, _scan_text)
    yield from _summary_records(status, [properties for _, properties in members])


def plain_pieces(stream: BinaryIO) -> Iterator[ScanRecord]:
    """Yield the same records as ``archive_pieces`` for an extracted file, treating it as a single member."""
    properties = yield from _scan_text(stream)
    yield from _summary_records(SOUND if properties.is_text else NOT_TEXT, [properties])
