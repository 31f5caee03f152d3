"""Tests for running jobs on raw file directories instead of tables, and for the CLI."""

import codecs
import os
from pathlib import Path

import pytest

from cartorio import cli
from cartorio.plans import ingest, loading, panel, recovery
from cartorio.sinks.archive_tables import ArchiveTables
from cartorio.sinks.lake import Lake
from cartorio.streaming import deliveries
from tests.support.compare import assert_rows
from tests.support.tables import add_registry_rows, make_archive
from tests.test_scaling import settings


def _write_files(directory, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        Path(directory, name).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, name).write_bytes(content)
    return str(directory)


@pytest.fixture
def downloads(tmp_path):
    """Create a data directory containing only a landing directory of synthetic files."""
    files = {
        "landing/2024-12/Empresas0.zip": make_archive(b"9;older\n"),
        "landing/2025-01/Empresas 100%.zip": make_archive(b"1;a\n2;b\n"),
        "landing/2025-01/Estabelecimentos0.zip": make_archive(b"1;0001;36\n"),
        "landing/2025-01/Simples.zip": b"cut off",
        "landing/2025-01/records.jsonl": b'{"cnpj_basico": 3}\n',
    }
    return _write_files(tmp_path / "downloads", files)


def test_loads_and_audits_month_from_landing_directory(spark, downloads, output):
    summary_df = loading.monthly_load(spark, downloads, output).select(
        "entity", "failed_archives", "loaded_rows"
    )
    assert_rows(
        summary_df,
        [
            ("empresa", 0, 2),
            ("estabelecimento", 0, 1),
            ("simples", 1, 0),
            ("socio", 0, 0),
        ],
    )

    loading.monthly_load(
        spark,
        downloads,
        output,
        month="2024-12",
        entities=["empresa"],
        database="december",
    )
    december_audit_df = recovery.audit_lake(spark, output).filter(
        "workspace = '2024-12' AND NOT is_missing"
    )
    assert_rows(december_audit_df.select("entity", "is_complete"), [("empresa", False)])


def test_tables_published_from_relative_path_are_readable(spark, downloads, output):
    loading.monthly_load(
        spark,
        downloads,
        os.path.relpath(output),
        entities=["empresa"],
        database="relative",
    )
    assert spark.table("relative.empresa").count() == 2


def test_builds_panel_from_consolidated_archive_loads(
    spark, downloads, tmp_path, output
):
    _write_files(downloads, {"landing/2025-01/Simples.zip": make_archive(b"1;sim\n")})
    recovery.resume_load(spark, downloads, str(tmp_path / "loads"))
    counts_df = recovery.consolidate_loads(spark, str(tmp_path / "loads"), output)
    assert_rows(
        counts_df,
        [("empresa", 3), ("estabelecimento", 1), ("simples", 1), ("socio", 0)],
    )
    assert_rows(
        panel.panel_from_lake(spark, downloads, output).select(
            "cnpj_basico", "opcao_simples"
        ),
        [(1, "Sim")],
    )


def test_resume_load_detects_archive_overwritten_in_place(spark, downloads, output):
    recovery.resume_load(spark, downloads, output)
    _write_files(
        downloads, {"landing/2024-12/Empresas0.zip": make_archive(b"8;revised\n")}
    )
    recovery.resume_load(spark, downloads, output)
    assert_rows(
        ArchiveTables(spark, output).read("empresa").select("cnpj_basico"),
        [(1,), (2,), (8,)],
    )


def test_streams_archives_from_landing_directory(spark, downloads, output):
    assert deliveries.stream_load_archives(spark, downloads, output).count() == 3
    _write_files(downloads, {"landing/2025-01/Socios0.zip": make_archive(b"1\n1\n")})
    counts_df = (
        deliveries.stream_load_archives(spark, downloads, output)
        .groupBy("entity")
        .sum("loaded_rows")
    )
    assert_rows(counts_df, [("empresa", 3), ("estabelecimento", 1), ("socio", 2)])


def test_detects_encoding_and_separator_per_extracted_file(spark, tmp_path, output):
    files = {
        "EMPRESAS latin.csv": '"1";"joão; filho"\r\n\r\n"2\r\n'.encode("latin1"),
        "EMPRESAS-bars.CSV": codecs.BOM_UTF8
        + '\n3|"山;x"|2062|1|2|3|4|surplus\n4'.encode(),
        "EMPRESAS-late-latin.csv": "5,é,2062\n".encode() + b"6,\xe9\n",
        "EMPRESAS-binary.csv": b"7;\0\n",
        "SOCIOS.csv": b"8;2;someone\n",
    }
    ingested_df = ingest.ingest_dump_files(
        spark, _write_files(tmp_path / "dumps", files), "empresa", output, "2025-01"
    )
    expected = [(1, "JOÃO; FILHO"), (3, "山;X"), (4, None), (5, "Ã©"), (6, "É")]
    assert_rows(ingested_df.select("cnpj_basico", "razao_social"), expected)
    assert_rows(
        Lake(spark, output).read("empresa_broken_lines").select("line_no", "line"),
        [(3, '"2')],
    )
    skipped = {
        Path(row.file).name: row.reason
        for row in spark.read.json(f"{output}/reports/skipped_files").collect()
    }
    assert skipped == {"EMPRESAS-binary.csv": "not_text", "SOCIOS.csv": "other_name"}


def test_malformed_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, output
):
    lines = [
        b'"%d' % line_no if line_no % 700 == 0 else b"1;a" * (line_no % 2)
        for line_no in range(1, 3000)
    ]
    dump_dir = _write_files(tmp_path / "dumps", {"EMPRESAS.csv": b"\n".join(lines)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ingest.ingest_dump_files(spark, dump_dir, "empresa", output, "2025-01")
    malformed_df = (
        Lake(spark, output).read("empresa_broken_lines").select("line_no", "line")
    )
    assert_rows(
        malformed_df, [(line_no, f'"{line_no}') for line_no in range(700, 3000, 700)]
    )


def test_explicit_dialect_overrides_detection(spark, tmp_path):
    dump_dir = _write_files(
        tmp_path / "dumps", {"snapshot=2025-01/EMPRESAS.csv": "1|é;x\n".encode()}
    )
    ingested_df = ingest.ingest_dump_files(
        spark, dump_dir, "empresa", separator="|", encoding="ISO-8859-1"
    )
    assert_rows(
        ingested_df.select("snapshot", "cnpj_basico", "razao_social"),
        [("2025-01", 1, "Ã©;X")],
    )


def test_panel_error_names_missing_input(spark, downloads):
    with pytest.raises(FileNotFoundError, match="estabelecimento is absent"):
        panel.build_panel(spark, downloads)


def test_panel_warns_for_each_missing_code_table(spark, data_dir, caplog):
    panel.panel_without_code_tables(spark, data_dir)
    assert [record.args for record in caplog.records] == [
        ("motivo",),
        ("natureza_juridica",),
        ("municipio",),
    ]


def test_cli_passes_options_to_job(spark, data_dir, output, capsys):
    add_registry_rows(data_dir, "empresa", [{"cnpj_basico": "1"}])
    active_row = {"cnpj_basico": "1", "codigo_situacao": "2"}
    add_registry_rows(
        data_dir,
        "estabelecimento",
        [active_row | {"uf": "SP"}, active_row | {"uf": "RJ"}],
    )
    cli.main(
        [
            "build_panel",
            data_dir,
            f"output={output}",
            'keep={"state": "rj", "include_inactive": false}',
        ]
    )
    assert Lake(spark, output).read("painel").count() == 1
    assert "Ativa" in capsys.readouterr().out


def test_cli_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["monthly_load", "anywhere", "moth=2025-01"])
    assert "moth" in capsys.readouterr().err


def test_cli_saves_full_report(spark, small_dir, output):
    cli.main(["failure_summary", small_dir, "--save", output, "--rows", "1"])
    assert spark.read.parquet(output).count() > 1
