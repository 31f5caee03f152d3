"""Tests comparing archive, line, field and JSON record parsing with an in-memory reference reader."""

import io
import json
import random
import zipfile

import pytest
from cartorio.sources import zip_members
from cartorio.sources.files import StorageError, map_files
from cartorio.sources.tables import literal_table
from tests.support.plain_files import latest_deliveries, read_deliveries
from tests.support.tables import make_archive


def _read_archives(data_dir):
    return [file for file in read_deliveries(data_dir) if file.name.endswith(".zip")]


def _latest_entity_deliveries(data_dir):
    return [
        file for file in latest_deliveries(read_deliveries(data_dir)) if file.entity
    ]


def test_edge_case_dataset_covers_every_archive_status(hostile_dir):
    assert {file.verdict for file in _read_archives(hostile_dir)} == {
        "ok",
        "too_small",
        "not_zip",
        "no_members",
        "damaged",
    }


def _expected_text_properties(member):
    return (
        (True, member.encoding, member.separator, len(member.lines))
        if member.is_text
        else (False, None, None, None)
    )


class _FlakyStream(io.BytesIO):
    """A stream that counts bytes read and can raise a connection error after a given number of reads."""

    def __init__(self, content: bytes, reads_before_failure: int = -1) -> None:
        super().__init__(content)
        self.reads_left = reads_before_failure
        self.delivered = 0

    def read(self, size=-1):
        if self.reads_left == 0:
            raise ConnectionResetError("made-up network failure")
        data = super().read(size)
        self.reads_left, self.delivered = self.reads_left - 1, self.delivered + len(
            data
        )
        return data


@pytest.mark.parametrize("reads", range(7))
def test_storage_error_is_not_treated_as_archive_corruption(reads):
    with pytest.raises(StorageError):
        list(zip_members.archive_pieces(_FlakyStream(make_archive(b"1;a\n"), reads)))


def test_storage_error_fails_task_despite_error_isolation(spark, tmp_path):
    missing_files_df = literal_table(
        spark, [(f"{tmp_path.as_uri()}/gone.zip",)], "path string"
    )
    with pytest.raises(Exception, match="StorageError"):
        map_files(
            missing_files_df,
            zip_members.audit,
            "verdict string, members int, bytes bigint",
        ).collect()


def test_archive_is_read_in_single_pass():
    content = make_archive(random.Random(4).randbytes(500_000).hex("\n", 40).encode())
    stream = _FlakyStream(content)
    assert (
        sum(len(chunk.data or b"") for chunk in zip_members.archive_pieces(stream))
        > 1_000_000
    )
    assert stream.delivered < 1.2 * len(content)


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_verify_archive_returns_status_for_any_corrupted_byte(method):
    content = make_archive(b"1;a\n" * 9, method=method)
    for offset in range(len(content) - 1024):
        for byte in (b"\0", b"\x01", b"\xff"):
            status, _ = zip_members.verify_archive(
                io.BytesIO(content[:offset] + byte + content[offset + 1 :])
            )
            assert status in ("ok", "not_zip", "damaged", "no_members")
