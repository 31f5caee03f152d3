"""Tests for loading monthly snapshots from archives."""

from pathlib import Path

import pytest

from cartorio.layouts import ENTITIES
from cartorio.operators.panel import PanelFilter
from cartorio.plans import (
    ingest,
    ingest_sql,
    loading,
    panel_sql,
    repair_sql,
    runs,
    validation,
    validation_sql,
)
from cartorio.sinks import catalog
from cartorio.sinks.lake import Lake
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    to_sorted_tuples,
)
from tests.support.plain_files import (
    monthly_archives,
    monthly_extracted_files,
    latest_month,
    raw_tables,
)
from tests.support.tables import (
    add_registry_rows,
    add_rows,
    make_archive,
    make_delivery,
    get_file_mtimes,
)

CLEANED_SQL = {
    "empresa": ingest_sql.CLEANED_COMPANIES,
    "estabelecimento": ingest_sql.CLEANED_ESTABLISHMENTS,
    "simples": ingest_sql.CLEANED_TAX_REGIMES,
    "socio": ingest_sql.CLEANED_PARTNERS,
}


def add_complete_month(data_dir, month="2025-01", first_id=1, name=b"first"):
    contents = {
        "Empresas0.zip": b"12345678;" + name + b';2062\n"broken\n',
        "Estabelecimentos0.zip": b"12345678;0001;95;1\n12345678;0002;76;2\n",
        "Simples.zip": b"12345678;S\n",
        "Socios0.zip": b"12345678;2;someone\n",
    }
    files = [
        make_delivery(file_id, file, make_archive(contents[file]), month)
        for file_id, file in enumerate(contents, first_id)
    ]
    add_rows(data_dir, "landing_files", files)


def test_loads_and_summarizes_latest_month(spark, any_data_dir, output):
    month = latest_month(any_data_dir)
    archives = [file for file in monthly_archives(any_data_dir) if file.folder == month]
    is_complete = all(file.records for file in archives) and {
        file.entity for file in archives
    } == set(ENTITIES)

    def build_expected_summary(entity):
        entity_files = [file for file in archives if file.entity == entity]
        cnpj_roots = [root for file in entity_files for root in file.roots]
        failed_count = sum(not file.records for file in entity_files)
        malformed_count = sum(
            len(file.lines) - len(file.records) for file in entity_files if file.records
        )
        return (
            entity,
            month,
            len(entity_files),
            failed_count,
            malformed_count,
            len(cnpj_roots),
            len(set(cnpj_roots) - {None}),
            is_complete,
        )

    entities = ENTITIES if month else ()
    assert_rows(
        loading.monthly_load(spark, any_data_dir, output),
        map(build_expected_summary, entities),
    )
    for entity in entities:
        stored_df = (
            Lake(spark, output).read(entity).drop("file_id", "member_no", "line_no")
        )
        sql = f"SELECT {', '.join(stored_df.columns)} FROM ({CLEANED_SQL[entity]})"
        assert_matches_sql(stored_df, sql, any_data_dir, **raw_tables(archives))


def test_only_complete_months_are_published_to_catalog(spark, data_dir, output):
    def run_load():
        summary_df = loading.monthly_load(spark, data_dir, output, database="monthly")
        return {row.published for row in summary_df.collect()}, spark.table(
            "monthly.empresa"
        ).first().razao_social

    add_complete_month(data_dir)
    assert run_load() == ({True}, "FIRST")
    assert (
        len(
            [
                table
                for table in spark.catalog.listTables("monthly")
                if not table.isTemporary
            ]
        )
        == 9
    )

    add_complete_month(data_dir, "2025-02", 10, b"second")
    add_rows(
        data_dir,
        "landing_files",
        [make_delivery(20, "Socios1.zip", b"cut off", "2025-02")],
    )
    assert run_load() == ({False}, "FIRST")

    add_rows(
        data_dir,
        "landing_files",
        [
            make_delivery(
                21, "Socios1.zip", make_archive(b"12345678\n"), "2025-02", minute=1
            )
        ],
    )
    assert run_load() == ({True}, "SECOND")

    add_rows(
        data_dir,
        "landing_files",
        [make_delivery(22, "Empresas0.zip", b"cut off", "2025-02", minute=1)],
    )
    assert run_load() == ({False}, "SECOND")

    add_rows(
        data_dir,
        "landing_files",
        [
            make_delivery(
                23, "Empresas0.zip", make_archive(b"1;third\n"), "2025-02", minute=2
            )
        ],
    )
    assert run_load() == ({True}, "THIRD")


def test_load_writes_logs_readable_by_reports(spark, data_dir, output):
    add_complete_month(data_dir)
    add_complete_month(data_dir, "2025-02", 10)
    loading.monthly_load(
        spark,
        data_dir,
        output,
        month="2025-01",
        entities=["empresa", "simples"],
        database="partial",
    )

    assert sorted(path.name for path in Path(output).glob("snapshot=*/table=*")) == [
        "table=empresa",
        "table=simples",
    ]
    malformed_df = spark.read.parquet(f"{output}/logs/broken_lines.parquet")
    assert_rows(
        malformed_df.select("name", "line_no", "line"),
        [("Empresas0.zip", 2, '"broken')],
    )
    summary_df = runs.run_summary(spark, f"{output}/logs")
    metrics_df = summary_df.select(
        "successful_processing", "published", "tables_created", "published_records"
    )
    assert_rows(metrics_df, [(2, True, 7, 2)])


def test_backfill_loads_all_months_from_start_month(spark, any_data_dir):
    archives = [
        file for file in monthly_archives(any_data_dir) if file.folder >= "2024-11"
    ]

    def build_expected_summary(month, entity):
        partition_files = [
            file for file in archives if (file.folder, file.entity) == (month, entity)
        ]
        cnpj_roots = [root for file in partition_files for root in file.roots]
        non_null_roots = set(cnpj_roots) - {None}
        counts = (
            len(partition_files),
            sum(not file.records for file in partition_files),
            len(cnpj_roots),
            cnpj_roots.count(None),
        )
        return (
            month,
            entity,
            *counts,
            min(non_null_roots, default=None),
            max(non_null_roots, default=None),
        )

    expected = [
        build_expected_summary(*partition)
        for partition in {(file.folder, file.entity) for file in archives}
    ]
    assert_rows(loading.backfill_snapshots(spark, any_data_dir), expected)


def test_backfill_continues_after_failed_month_and_reload_preserves_other_months(
    spark, data_dir, output, monkeypatch
):
    add_complete_month(data_dir, "2025-01")
    add_complete_month(data_dir, "2025-02", 10)
    write_month = Lake.write_month

    def fail_in_january(lake, table, month, *args, **kwargs):
        if month == "2025-01":
            raise OSError("made-up disk failure")
        return write_month(lake, table, month, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "write_month", fail_in_january)
        loading.backfill_snapshots(spark, data_dir, output)
    february_mtimes = get_file_mtimes(f"{output}/snapshot=2025-02")
    assert Lake(spark, output).read("estabelecimento").count() == 2

    for _ in range(2):
        loading.monthly_load(
            spark, data_dir, output, month="2025-01", database="reloaded"
        )
    assert get_file_mtimes(f"{output}/snapshot=2025-02") == february_mtimes
    assert Lake(spark, output).read("estabelecimento").count() == 4


def test_panel_from_archives_matches_reference_sql(spark, any_data_dir):
    month = latest_month(any_data_dir)
    tables = raw_tables(
        [file for file in monthly_archives(any_data_dir) if file.folder == month]
    )
    assert_matches_sql(
        loading.panel_from_archives(spark, any_data_dir),
        panel_sql.PANEL,
        any_data_dir,
        **tables,
    )


def test_panel_job_reuses_completed_stages_unless_forced(spark, data_dir, output):
    add_complete_month(data_dir)
    snapshot_dir = Path(output, "snapshot=2025-01")
    panel_rows = to_sorted_tuples(loading.panel_from_archives(spark, data_dir, output))
    assert len(panel_rows) == 2

    def invalidate_and_rerun(*tables, force=False):
        mtimes_before = get_file_mtimes(snapshot_dir)
        for table in tables:
            (snapshot_dir / f"table={table}" / "_SUCCESS").unlink()
        assert (
            to_sorted_tuples(
                loading.panel_from_archives(spark, data_dir, output, force=force)
            )
            == panel_rows
        )
        return {
            path.split("/")[0].removeprefix("table=")
            for path in get_file_mtimes(snapshot_dir).keys() - mtimes_before.keys()
        }

    assert invalidate_and_rerun() == set()
    assert invalidate_and_rerun("painel") == {"painel"}
    assert invalidate_and_rerun("painel", "simples") == {"painel", "simples"}
    assert invalidate_and_rerun(force=True) == {
        "painel",
        "simples",
        "empresa",
        "estabelecimento",
        "extracted",
    }


def test_failed_reload_leaves_catalog_unchanged(spark, data_dir, output, monkeypatch):
    add_complete_month(data_dir)
    loading.monthly_load(spark, data_dir, output, database="failing")
    add_complete_month(data_dir, first_id=10, name=b"second")
    store_table = catalog.store_table

    def fail_for_partners(df, table_dir):
        failing_df = df.filter("raise_error('made-up failure')::boolean")
        return store_table(failing_df if "/socio/" in table_dir else df, table_dir)

    monkeypatch.setattr(catalog, "store_table", fail_for_partners)
    with pytest.raises(Exception, match="made-up failure"):
        loading.monthly_load(spark, data_dir, output, database="failing")
    assert_rows(spark.table("failing.empresa").select("razao_social"), [("FIRST",)])
    assert spark.table("failing.socio").count() == 1


def test_completed_tables_are_preserved_and_used_for_panel_when_archives_are_missing(
    spark, data_dir, output
):
    for entity in ("empresa", "estabelecimento", "simples"):
        add_registry_rows(data_dir, entity, [{"cnpj_basico": "1"}])
        ingest.ingest(spark, data_dir, entity, output)
    mtimes_before = get_file_mtimes(output)
    assert (
        not loading.monthly_load(spark, data_dir, output, month="2025-01")
        .first()
        .published
    )
    assert_matches_sql(
        loading.panel_from_archives(spark, data_dir, output, force=True),
        panel_sql.PANEL,
        data_dir,
    )
    assert get_file_mtimes(output).items() >= mtimes_before.items()


def test_redelivered_archive_updates_panel(spark, data_dir, output):
    valid_archive = make_archive(b"12345678;0003;57;2\n")
    add_complete_month(data_dir)
    for file_id, content, expected_count in (
        (10, bytes(len(valid_archive)), 2),
        (11, valid_archive, 3),
    ):
        add_rows(
            data_dir,
            "landing_files",
            [make_delivery(file_id, "Estabelecimentos1.zip", content)],
        )
        assert (
            loading.panel_from_archives(spark, data_dir, output).count()
            == expected_count
        )


def test_loads_extracted_files_and_reuses_tables_for_panel(spark, any_data_dir, output):
    files = monthly_extracted_files(any_data_dir)
    partition_keys = {(file.folder, file.entity) for file in files if file.entity}
    counts = [
        (
            *key,
            sum(
                len(file.records) for file in files if (file.folder, file.entity) == key
            ),
        )
        for key in partition_keys
    ]
    summary_df = loading.ingest_extracted_files(spark, any_data_dir, output)
    assert_rows(summary_df.select("snapshot", "entity", "loaded_rows"), counts)

    mtimes_before = get_file_mtimes(output)
    month = max((file.folder for file in files), default=None)
    tables = raw_tables([file for file in files if file.folder == month])
    for output_dir in (output, None):
        panel_df = loading.panel_from_extracted_files(spark, any_data_dir, output_dir)
        assert_matches_sql(panel_df, panel_sql.PANEL, any_data_dir, **tables)
    assert get_file_mtimes(output).items() >= mtimes_before.items()


def test_panel_from_extracted_files_is_empty_when_entity_is_missing(
    spark, data_dir, output
):
    names = ("EMPRESAS.csv", "ESTABELE.csv", "SIMPLES.csv.tmp")
    add_rows(
        data_dir,
        "extracted_files",
        [make_delivery(file_id, name, b"1\n") for file_id, name in enumerate(names)],
    )
    assert loading.panel_from_extracted_files(spark, data_dir, output).count() == 0
    assert_rows(spark.read.json(f"{output}/reports/absent_entities"), [("simples",)])
    assert_rows(
        spark.read.json(f"{output}/reports/skipped_files").select("name"), [names[2:]]
    )
    add_rows(
        data_dir, "extracted_files", [make_delivery(9, "SIMPLES.csv", b"\0binary")]
    )
    assert loading.panel_from_extracted_files(spark, data_dir, output).count() == 1


def test_load_with_subsets_and_panel_reports_counts_for_all_tables(spark, medium_dir):
    month = latest_month(medium_dir)
    tables = raw_tables(
        [file for file in monthly_archives(medium_dir) if file.folder == month]
    )
    success_rates = run_sql(
        f"FROM ({validation_sql.SUCCESS_RATES}) WHERE snapshot = '{month}'",
        medium_dir,
        **tables,
    )
    invalid_counts = {
        row["entity"]: row["invalid_rows"] for row in success_rates.to_pylist()
    }
    companies, establishments, regimes, _ = (f"({sql})" for sql in CLEANED_SQL.values())
    sources = {
        **{entity: f"({sql})" for entity, sql in CLEANED_SQL.items()},
        "empresa_privada": f"{companies} WHERE natureza_juridica BETWEEN 2000 AND 2999",
        "uf_sp": f"{establishments} WHERE uf = 'SP'",
        "painel": f"""{establishments} e JOIN {companies} USING (cnpj_basico) LEFT JOIN {regimes} USING (cnpj_basico)
            LEFT JOIN municipio ON cod_mn_dados_abertos = codigo_municipio
            WHERE codigo_situacao = 2 AND coalesce(sigla_uf, e.uf) = 'SP' AND e.uf IS DISTINCT FROM 'EX'""",
    }
    query_prefix = (
        "SELECT count(*), count(DISTINCT cnpj_basico), sum(cnpj_basico)::BIGINT FROM "
    )
    expected = [
        (
            name,
            month,
            *to_sorted_tuples(run_sql(query_prefix + source, medium_dir, **tables))[0],
            invalid_counts.get(name),
            True,
        )
        for name, source in sources.items()
    ]
    assert_rows(
        loading.load_with_subsets_and_panel(spark, medium_dir, database="everyday"),
        expected,
    )


def test_reports_panel_failure_and_skips_panel_for_incomplete_month(
    spark, data_dir, output, monkeypatch
):
    def run_load():
        summary_df = loading.load_with_subsets_and_panel(
            spark, data_dir, output, keep=PanelFilter(), database="reported"
        )
        return [
            (row.table_name, row.row_count, row.published)
            for row in summary_df.collect()
        ][4:]

    def raise_disk_error(*_):
        raise OSError("made-up disk failure")

    add_complete_month(data_dir)
    with monkeypatch.context() as patch:
        patch.setattr(loading, "assemble_panel", raise_disk_error)
        assert run_load() == [
            ("empresa_privada", 1, True),
            ("uf_sp", 0, True),
            ("painel", 0, True),
        ]
    assert_rows(spark.read.json(f"{output}/reports/failed_outputs"), [("painel",)])
    add_rows(
        data_dir,
        "landing_files",
        [make_delivery(9, "Socios1.zip", make_archive(b'"only broken\n'))],
    )
    assert run_load() == [
        ("empresa_privada", 1, False),
        ("uf_sp", 0, False),
        ("painel", 0, False),
    ]
    assert (
        spark.read.parquet(f"{output}/logs/broken_lines.parquet")
        .filter("file_id = 9")
        .isEmpty()
    )


def test_loaded_records_use_registry_validation_and_repair_rules(
    spark, hostile_dir, output
):
    archives = monthly_archives(hostile_dir)
    tables, expected = raw_tables(archives), []
    reference_queries = {
        "empresa": (validation_sql.COMPANY_ERRORS, repair_sql.REPAIRED_COMPANIES),
        "estabelecimento": (
            validation_sql.ESTABLISHMENT_ERRORS,
            repair_sql.REPAIRED_ESTABLISHMENTS,
        ),
        "simples": (validation_sql.TAX_REGIME_ERRORS, repair_sql.REPAIRED_TAX_REGIMES),
        "socio": (validation_sql.PARTNER_ERRORS, repair_sql.REPAIRED_PARTNERS),
    }
    for entity, queries in reference_queries.items():
        errors, repaired = (
            run_sql(sql, hostile_dir, **tables).to_pylist() for sql in queries
        )
        repair_results = {
            row["line_id"]: (row["row_status"], row["cnpj_basico"]) for row in repaired
        }
        records = [
            (file, line)
            for file in archives
            if file.entity == entity
            for line in file.lines
            if line[3]
        ]
        for line_id, (file, line) in enumerate(records):
            line_errors = sorted(
                f"{row['field']}:{row['error_type']}"
                for row in errors
                if row["line_id"] == line_id
            )
            repair_result = repair_results.get(line_id, ("removed", None))
            expected.append(
                (
                    file.file_id,
                    *line[:2],
                    file.folder,
                    entity,
                    line_errors,
                    *repair_result,
                )
            )
    assert_rows(loading.repair_loaded_records(spark, hostile_dir, output), expected)
    summary_df = validation.validation_summary(spark, f"{output}/raw")
    assert_matches_sql(summary_df, validation_sql.SUCCESS_RATES, hostile_dir, **tables)
    raw_df = spark.read.parquet(f"{output}/raw/empresa.parquet").orderBy(
        "snapshot", "file_id", "member_no", "line_no"
    )
    line_ids = [row.line_id for row in raw_df.select("line_id").collect()]
    assert line_ids == sorted(set(line_ids))


def test_repair_loaded_records_rerun_does_not_duplicate_rows(spark, data_dir, output):
    assert loading.repair_loaded_records(spark, data_dir, output).count() == 0
    for first_id in (1, 10):
        add_complete_month(data_dir, first_id=first_id)
        assert loading.repair_loaded_records(spark, data_dir, output).count() == 5
