"""Build a fuzzed copy of the tables with edge-case values. All data is synthetic and deliberately corrupted."""

import codecs
import random
import zipfile
from datetime import timedelta

import pyarrow as pa

from cartorio.layouts import LAYOUTS
from cartorio.sources.tables import SCHEMAS
from tests.support.tables import (
    add_rows,
    make_archive,
    arrow_schema,
    at,
    make_delivery,
    read_rows,
)

CELL_MUTATION_RATE = 0.04

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "\t\xa0",
    "NULL",
    " null",
    "Null",
    "00000000",
    " 00000000",
    "0",
    "-0",
    "1",
    "+2",
    "-3",
    "08",
    "99",
    '"2"',
    '""8',
    '" 1 "',
    ' "1"',
    '"',
    "2.0",
    "1e1",
    "1_0",
    "0x1",
    "2\n",
    "\x012",
    "2\x1f",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775808",
    "0" * 30 + "2062",
    "99999999",
    "100000000",
    "12.345.678",
    "11111111111",
    "11144477735",
    "111.444.777-35",
    "11222333000181",
    "1" * 25,
    "A 123456789012 B",
    "***123456**",
    "5,",
    ",5",
    ".",
    "1.234,56",
    "1,2,3",
    "-0,00",
    " -2000000,5",
    "R$ 3000000",
    "20240229",
    "20230229",
    "18991231",
    "99991231",
    " 20200131\N{IDEOGRAPHIC SPACE}",
    "2020-01-31",
    "s",
    " não ",
    "Sim",
    "sp",
    "EX",
    "rjx",
    "ab",
    "1 2 3",
    'a;"b"\\',
    "line\nbreak",
    "carriage\r\nreturn",
    "lone\rreturn",
    "#x",
    "1,,x, 2 ,3000000000",
    "Sócio-gerente da  pessoa física",
    "baixa PÓS-ACORDO 2a",
    "\N{ZERO WIDTH SPACE}",
    "\x85x\x85",
    "\N{ARABIC-INDIC DIGIT TWO}",
    "\N{CACTUS}山",
    "\N{HALFWIDTH KATAKANA LETTER A}",
)
EDGE_CASE_VALUES_BY_TYPE = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.int32(): (None, 0, -1, 1, 34, 35, 2**31 - 1),
    pa.int64(): (None, 0, -1, 1023, 1024, 2**40),
    pa.float64(): (None, 0.0, float("nan"), float("inf"), float("-inf")),
    pa.binary(): (None, b"", b"PAR1", b"par1"),
}

# Non-nullable and key columns are excluded from mutation.
PROTECTED_COLUMNS = {
    **dict.fromkeys(LAYOUTS, ("line_id", "snapshot")),
    "municipio": ("codigo",),
    "cnae": ("id_subclasse",),
    "dominio": ("tabela", "codigo"),
    **{
        table: arrow_schema(table).names
        for table in ("landing_files", "mirror_files", "extracted_files")
    },
    "stored_files": ("path", "workspace", "area", "name", "size"),
    "file_status": ("event_id", "folder", "name", "size", "mtime", "status", "ts"),
    "run_log": ("entry_id", "run_id", "stage", "start_time", "success"),
    "failure_events": (
        "event_id",
        "run_id",
        "ts",
        "received_at",
        "failure_type",
        "criticality",
    ),
}

JSON_LINES = (
    '{"cnpj_basico": 1, "razao_social": "", "capital_social": 5, "porte_empresa": -0}',
    '{"cnpj_basico": "1", "razao_social": 7, "natureza_juridica": 2.0, "porte_empresa": 1e0, "capital_social": "5"}',
    '{"cnpj_basico": 9223372036854775808, "natureza_juridica": 2147483648, "capital_social": 1.5e3}',
    '{"capital_social": '
    + "123456789" * 5
    + ', "razao_social": {"a": 1, "a": 2}, "porte_empresa": 1}',
    '{"razao_social": ["x"], "porte_empresa": true, "capital_social": 0.1, "Natureza_Juridica": 3}',
    '{"other": {"cnpj_basico": 5}, "porte_empresa": 1, "porte_empresa": 2, "_seal": 1}',
    ' {"razao_social": "\\u00e7\\n\\"\\\\"} \r',
    "{}",
    "",
    " ",
    "\r",
    "null",
    "5",
    '"text"',
    "[]",
    "[{}]",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    '{},{"_seal": 0}]',
    "{'cnpj_basico': 1}",
    '{"cnpj_basico": 01}',
    '{"capital_social": NaN}',
    '{"cnpj_basico": 1,}',
    '{"x": tru}',
    '{"cnpj_basico": 1',
    '{"razao_social": "tab\there"}',
    '{"other": "bad \\x escape"}',
)


def _mutate_row(table: str, row: dict) -> dict:
    # Seed from the row contents so that duplicate rows stay identical after mutation.
    rng = random.Random(repr(row))
    mutable_fields = [
        field
        for field in arrow_schema(table)
        if field.name not in PROTECTED_COLUMNS[table]
    ]
    return row | {
        field.name: rng.choice(EDGE_CASE_VALUES_BY_TYPE[field.type])
        for field in mutable_fields
        if rng.random() < CELL_MUTATION_RATE
    }


def _random_lines(rng: random.Random, separator: str, count: int) -> str:
    fragments = [
        '"',
        '""',
        separator,
        separator,
        f'"{separator}"',
        "12345678",
        "ç",
        " ",
        "\\",
        "\r",
        "NULL",
        "$1",
        ";",
    ]
    lines = ("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(count))
    terminated_lines = (
        rng.choice(['"{}"', "{}"]).format(line) + rng.choice(["\n", "\r\n"])
        for line in lines
    )
    return f"1{separator}2\n" + "".join(terminated_lines)


def _edge_case_files() -> list[tuple[str, bytes]]:
    rng = random.Random(1)
    uncompressed_zip = make_archive(b"12345678;CHECKSUM\n", method=zipfile.ZIP_STORED)
    return [
        *(
            (
                f"Simples-{ord(separator)}.zip",
                make_archive(_random_lines(rng, separator, 400).encode()),
            )
            for separator in ";,|\t"
        ),
        (
            "Empresas-late-latin.zip",
            make_archive(
                "1;é\n".encode() + b"2;plain filler text\r\n" * 9000 + b"3;\xe9\r"
            ),
        ),
        (
            "Empresas-marks.zip",
            make_archive(
                codecs.BOM_UTF8 + b"\n\n7|a;b,c|d\n",
                codecs.BOM_UTF8 + b"8,some text \xe9",
            ),
        ),
        (
            "Empresas-long-line.zip",
            make_archive(
                b'9;"' + b'x""' * 50_000 + b'";2062', b"", b"\0binary", b"\xff" * 9
            ),
        ),
        ("Socios-quoted-separator.zip", make_archive(b'"1;2"|"3,4"|x\n"5"|"6"\n')),
        ("Socios-only-broken.zip", make_archive(b'"unclosed\na"b\n')),
        ("Socios-bad-checksum.zip", uncompressed_zip.replace(b"CHECKSUM", b"CHECKSUN")),
        ("Socios-cut.zip", uncompressed_zip[:70] + b"x" * 2000),
        ("Socios-no-members.zip", make_archive()),
        ("Socios-empty.zip", b""),
        ("awkward.jsonl", "\n".join(JSON_LINES).encode()),
    ]


def _boundary_failure_events() -> list[dict]:
    """Generate failure events exactly on, and one microsecond off, window boundaries and lateness thresholds."""
    rng = random.Random(2)
    events = []
    for event_id in range(900):
        event_time = at(rng.randrange(24) * 2.5) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )
        delay = timedelta(
            minutes=rng.choice([-60, 0, 0, 0, 5, 10]),
            microseconds=rng.choice([0, 0, 1]),
        )
        event = {
            "event_id": event_id,
            "run_id": rng.randrange(36),
            "ts": event_time,
            "received_at": event_time + delay,
            "failure_type": rng.choice(
                ["download_failure", "download_failure", "connectivity", "Connectivity"]
            ),
            "criticality": "warning",
            "component": rng.choice([None, None, "a", "a", "b"]),
        }
        events += [event] * rng.choice([1, 1, 2])
    return events


def write_fuzzed_tables(source_dir: str, target_dir) -> str:
    extra_rows = {
        "landing_files": [
            make_delivery(file_id, *file)
            for file_id, file in enumerate(_edge_case_files())
        ],
        "failure_events": _boundary_failure_events(),
    }
    for table in SCHEMAS:
        rows = [
            _mutate_row(table, row) for row in read_rows(source_dir, table)
        ] + extra_rows.get(table, [])
        random.Random(3).shuffle(rows)
        add_rows(target_dir, table, rows[::2])
        add_rows(target_dir, table, rows[1::2])
    return str(target_dir)
