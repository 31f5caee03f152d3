"""Tests for persisted job outputs and rerun behavior."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartorio.plans import audits, history, history_sql, ingest, panel, panel_sql
from cartorio.sinks import lake as lake_module
from cartorio.sinks.catalog import StoredTable, publish, store_table
from cartorio.sinks.incremental import VersionedTable
from cartorio.sinks.lake import Lake
from cartorio.sinks.text import export_csv, export_json
from cartorio.sources.tables import literal_table
from tests.support.compare import assert_matches_sql, assert_rows, to_sorted_tuples
from tests.support.hostile import EDGE_CASE_STRINGS
from tests.support.tables import (
    add_registry_rows,
    get_file_mtimes,
    read_rows,
    write_empty_tables,
)


def _folders(output):
    return {str(Path(path).parent) for path in get_file_mtimes(output, "*.parquet")}


def _codecs(output):
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in Path(output).rglob("*.parquet")
    }


def test_ingest_writes_monthly_snappy_partitions_with_max_rows_per_file(
    spark, small_dir, output, monkeypatch
):
    monkeypatch.setattr(lake_module, "MAX_ROWS_PER_FILE", 100)
    ingest.ingest_empresa(spark, small_dir, output)
    assert _folders(output) == {
        f"snapshot={month}/table=empresa" for month in ("2024-11", "2024-12", "2025-01")
    }
    assert _codecs(output) == {"SNAPPY"}
    assert (
        max(pq.read_metadata(path).num_rows for path in Path(output).rglob("*.parquet"))
        == 100
    )


def test_rerun_overwrites_only_partitions_present_in_input(
    spark, data_dir, tmp_path, output
):
    add_registry_rows(
        data_dir,
        "empresa",
        [{"cnpj_basico": "1", "natureza_juridica": "2062"}],
        "2025-01",
    )
    add_registry_rows(
        data_dir,
        "empresa",
        [{"cnpj_basico": "2", "natureza_juridica": "2062"}],
        "2025-02",
    )
    revised_dir = write_empty_tables(tmp_path / "revised")
    add_registry_rows(
        revised_dir,
        "empresa",
        [{"cnpj_basico": "3", "natureza_juridica": "1244"}],
        "2025-02",
    )
    for input_dir in (data_dir, revised_dir):
        companies_df = ingest.ingest_empresa(spark, input_dir, output)
        private_df = ingest.export_private_companies(spark, input_dir, output)
    assert_rows(
        companies_df.select("snapshot", "cnpj_basico"), [("2025-01", 1), ("2025-02", 3)]
    )
    assert_rows(private_df.select("snapshot", "cnpj_basico"), [("2025-01", 1)])


def test_arbitrary_snapshot_partition_values_round_trip(spark, data_dir):
    snapshots = ["", "007", "a/b=c", "50% [x]*", "2025-01-01"]
    for snapshot in snapshots:
        for entity in ("empresa", "estabelecimento"):
            add_registry_rows(data_dir, entity, [{"cnpj_basico": "1"}], snapshot)
    for job in (ingest.ingest_empresa, panel.append_panel_history):
        assert_rows(job(spark, data_dir).select("snapshot"), zip(snapshots))


def test_state_export_can_be_limited_to_one_state(spark, data_dir, output):
    add_registry_rows(
        data_dir, "estabelecimento", [{"uf": "sp "}, {"uf": "RJ"}, {"uf": "??"}]
    )
    assert_rows(
        ingest.export_state_subsets(spark, data_dir, output, " Sp"),
        [("2025-01", "SP", "uf_sp", 1, 0, 0)],
    )
    assert _folders(output) == {"snapshot=2025-01/table=uf_sp"}
    with pytest.raises(ValueError, match="Unknown state"):
        ingest.export_state_subsets(spark, data_dir, output, "XX")


@pytest.mark.parametrize("rule, root", [("range", 1), ("list", 2), ("person", 3)])
def test_private_company_export_filters_by_rule(spark, data_dir, rule, root):
    companies = [
        {"cnpj_basico": "1", "natureza_juridica": "2062"},
        {"cnpj_basico": "2", "natureza_juridica": "206"},
        {"cnpj_basico": "3", "razao_social": "MADE UP 12345678901"},
    ]
    add_registry_rows(data_dir, "empresa", companies)
    assert_rows(
        ingest.export_private_companies(spark, data_dir, rule=rule).select(
            "cnpj_basico"
        ),
        [(root,)],
    )


def test_panel_writes_zstd_files_and_row_count_report(spark, small_dir, output):
    row_count = panel.build_panel(spark, small_dir, output).count()
    assert _codecs(output) == {"ZSTD"}
    counts = dict(
        spark.read.json(f"{output}/reports/panel_row_counts")
        .select("table_name", "row_count")
        .collect()
    )
    input_tables = ("estabelecimento", "empresa", "simples")
    assert counts == {
        "painel": row_count,
        **{name: len(read_rows(small_dir, name)) for name in input_tables},
    }


def test_builds_panel_from_ingested_tables(spark, small_dir, output):
    for job in (
        ingest.ingest_empresa,
        ingest.ingest_estabelecimento,
        ingest.ingest_simples,
    ):
        job(spark, small_dir, output)
    assert_matches_sql(
        panel.panel_from_lake(spark, small_dir, output), panel_sql.PANEL, small_dir
    )


def test_rerun_clears_stale_subsets(spark, tmp_path, output):
    for state, expected_count in (("RJ", 1), ("BA", 0)):
        input_dir = write_empty_tables(tmp_path / state)
        add_registry_rows(input_dir, "empresa", [{"cnpj_basico": "1"}])
        add_registry_rows(
            input_dir, "estabelecimento", [{"cnpj_basico": "1", "uf": state}]
        )
        assert_rows(
            ingest.export_state_subsets(spark, input_dir, output).select("uf"),
            [(state,)],
        )
        assert panel.panel_extracts(spark, input_dir, output).count() == expected_count


def test_unrelated_files_are_never_overwritten(spark, small_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for write in (export_csv, export_json, store_table):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path))
    ingest.ingest_simples(spark, small_dir, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_history_append_is_idempotent_on_rerun_and_after_interruption(
    spark, small_dir, output
):
    first_run_rows = to_sorted_tuples(
        panel.append_panel_history(spark, small_dir, output)
    )
    mtimes_before = get_file_mtimes(output)
    assert (
        to_sorted_tuples(panel.append_panel_history(spark, small_dir, output))
        == first_run_rows
    )
    assert get_file_mtimes(output) == mtimes_before

    Path(output, "painel_historico/snapshot=2025-01/_SUCCESS").unlink()
    assert (
        to_sorted_tuples(panel.append_panel_history(spark, small_dir, output))
        == first_run_rows
    )
    assert {
        path.split("/")[1]
        for path in mtimes_before.keys() - get_file_mtimes(output).keys()
    } == {"snapshot=2025-01"}


def test_upsert_establishments_is_idempotent(spark, hostile_dir, output):
    history.upsert_establishments(spark, hostile_dir, output)
    rerun_df = history.upsert_establishments(spark, hostile_dir, output)
    assert_matches_sql(rerun_df, history_sql.CURRENT_ESTABLISHMENTS, hostile_dir)
    null_cnpj_df = ingest.ingest_estabelecimento(spark, hostile_dir).filter(
        "cnpj_completo IS NULL"
    )
    quarantine_df = Lake(spark, output).read("estabelecimento_without_number")
    assert to_sorted_tuples(quarantine_df.select("line_id")) == to_sorted_tuples(
        null_cnpj_df.select("line_id")
    )


def test_failed_commit_leaves_previous_version_readable(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    table.commit(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.commit(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('made-up failure')) AS id"
            )
        )
    assert_rows(table.read(), [(0,), (1,)])
    table.commit(table.read().union(spark.range(2, 3)))
    assert (table.version(), table.read().count()) == (2, 3)


@pytest.mark.parametrize("delimiter", [";", ",", "\t"])
def test_csv_export_round_trips_edge_case_strings(spark, output, delimiter):
    rows = [(text, index, text) for index, text in enumerate(EDGE_CASE_STRINGS)] + [
        (None, None, None)
    ]
    df = literal_table(
        spark, rows, "first string, number int, last string"
    ).repartition(2)
    assert_rows(export_csv(df, output, delimiter), rows)
    for path in Path(output).glob("*.csv"):
        assert path.read_text(encoding="utf-8").startswith(
            delimiter.join(df.columns) + "\n"
        )


def test_json_export_writes_nulls_and_numbers(spark, output):
    export_json(
        literal_table(
            spark, [(7, "007", None)], "code int, text string, absent string"
        ).coalesce(1),
        output,
    )
    (path,) = Path(output).glob("*.json")
    assert json.loads(path.read_text()) == {"code": 7, "text": "007", "absent": None}


def test_column_compaction_applies_inferred_schema(spark, data_dir, output):
    rows = [
        {"cnpj_basico": "007", "opcao_mei": "1"},
        {"cnpj_basico": "NULL", "opcao_mei": " 1"},
    ]
    add_registry_rows(data_dir, "simples", rows)
    audits.compact_columns(spark, data_dir, output)
    stored_df = Lake(spark, output).read("simples_compact").drop("snapshot")
    assert stored_df.dtypes == [
        ("line_id", "bigint"),
        ("cnpj_basico", "bigint"),
        ("opcao_mei", "string"),
    ]
    assert_rows(stored_df, [(1, 7, "1"), (2, None, " 1")])


def test_publish_skips_corrupt_files_and_continues_after_table_failures(
    spark, output, caplog
):
    numbers_table = store_table(spark.range(3), f"{output}/numbers")
    Path(numbers_table.folder, "cut.parquet").write_bytes(b"PAR1 made-up junk")
    spark.sql("CREATE DATABASE IF NOT EXISTS publishing")
    spark.range(5).write.saveAsTable("publishing.managed")
    tables = {
        "absent": StoredTable(f"{output}/nowhere", numbers_table.schema),
        "managed": numbers_table,
        "numbers": numbers_table,
        "nothing": store_table(spark.range(0), f"{output}/nothing"),
    }
    for _ in range(2):
        published = publish(Lake(spark, output), tables, "publishing")
        assert {name: df.count() for name, df in published.items()} == {
            "numbers": 3,
            "nothing": 0,
        }
    assert spark.table("publishing.managed").count() == 5
    skipped_files = spark.read.json(f"{output}/reports/unreadable_files").collect()
    assert [Path(row.path).name for row in skipped_files] == ["cut.parquet"]
    assert "Could not publish the table absent" in caplog.text


@pytest.mark.parametrize("junk_bytes", [1_000, 70_000])
def test_corrupt_files_of_any_size_are_ignored_only_in_affected_table(
    spark, output, junk_bytes
):
    tables = {
        name: store_table(spark.range(3), f"{output}/{name}")
        for name in ("damaged", "healthy")
    }
    Path(output, "damaged/junk.parquet").write_bytes(
        b"PAR1" + b"x" * junk_bytes + b"PAR1"
    )
    published = publish(Lake(spark, output), tables, "junk")
    assert published["damaged"].count() == 3
    assert spark.read.json(f"{output}/reports/unreadable_files").count() == 1
    Path(output, "healthy/later.parquet").write_bytes(b"made-up junk")
    spark.catalog.refreshTable("junk.healthy")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.table("junk.healthy").collect()


def test_republish_skips_bad_input_without_data_loss(
    spark, data_dir, output, monkeypatch
):
    def run_publish():
        counts_df = ingest.publish_catalog(spark, data_dir, output, database="again")
        return counts_df.count(), spark.table("again.socio").count()

    def fail_for_partners(df, entity):
        return (
            df.selectExpr("raise_error('made-up failure')::int AS x")
            if entity == "socio"
            else df
        )

    add_registry_rows(data_dir, "socio", [{"cnpj_basico": "1"}, {"cnpj_basico": "2"}])
    assert run_publish() == (9, 2)
    Path(data_dir, "socio.parquet", "cut 100%.parquet").write_bytes(b"made-up junk")
    assert run_publish() == (9, 2)
    assert "cut" in spark.read.json(f"{output}/reports/unreadable_files").first().path
    monkeypatch.setattr(ingest, "clean", fail_for_partners)
    assert run_publish() == (8, 2)


def test_failed_write_leaves_partition_unchanged(spark, output):
    lake = Lake(spark, output)
    df = spark.range(9).selectExpr("id", "'2025-01' AS snapshot")
    lake.write("numbers", df)
    with pytest.raises(Exception, match="made-up failure"):
        lake.write_month(
            "numbers",
            "2025-01",
            df.selectExpr("if(id < 8, id, raise_error('made-up failure')) AS id"),
        )
    assert lake.has("numbers", "2025-01") and lake.read("numbers").count() == 9


def test_upserts_only_new_and_revised_months(spark, data_dir, tmp_path, output):
    def run_upsert(input_dir):
        states = [
            row.uf
            for row in history.upsert_establishments(spark, input_dir, output).collect()
        ]
        return states, sorted(
            path.name for path in Path(output).glob("estabelecimento_atual/version=*")
        )

    cnpj_fields = {"cnpj_basico": "1", "cnpj_ordem": "1", "cnpj_dv": "1"}
    for month in ("2025-01", "2025-02", "2025-03"):
        add_registry_rows(
            data_dir, "estabelecimento", [cnpj_fields | {"uf": "RJ"}], month
        )
    assert (
        run_upsert(data_dir)
        == run_upsert(data_dir)
        == (["RJ"], ["version=2", "version=3"])
    )
    add_registry_rows(
        data_dir, "estabelecimento", [cnpj_fields | {"uf": "SP"}], "2025-04"
    )
    assert run_upsert(data_dir) == (["SP"], ["version=2", "version=3", "version=4"])
    revised_dir = write_empty_tables(tmp_path / "revised")
    add_registry_rows(
        revised_dir, "estabelecimento", [cnpj_fields | {"uf": "BA"}], "2025-04"
    )
    assert run_upsert(revised_dir)[0] == ["BA"]
