"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import timedelta
from pathlib import Path

import pytest

from cartorio.sinks.archive_tables import ArchiveTables
from cartorio.streaming import (
    alerts,
    alerts_sql,
    deliveries,
    deliveries_sql,
    fan_out,
    fan_out_sql,
)
from tests.support.compare import assert_matches_sql, assert_rows, to_sorted_tuples
from tests.support.plain_files import latest_deliveries, read_deliveries
from tests.support.tables import (
    add_registry_rows,
    add_rows,
    make_archive,
    at,
    make_delivery,
    read_rows,
)


def _split_into_thirds(rows):
    chunk_size = -(-len(rows) // 3)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _delete_last_commit(output):
    """Delete each query's last checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def _run_in_stages(job, spark, source_dir, data_dir, output, sort_keys):
    """Run the job on a third of the rows, simulate a crash, then restart with the rest in two more micro-batches."""
    batches_by_table = {
        table: _split_into_thirds(sorted(read_rows(source_dir, table), key=key))
        for table, key in sort_keys.items()
    }
    for table, (first_batch, *_) in batches_by_table.items():
        add_rows(data_dir, table, first_batch)
    job(spark, data_dir, output)
    _delete_last_commit(output)
    for table, (_, *remaining_batches) in batches_by_table.items():
        for batch in remaining_batches:
            add_rows(data_dir, table, batch)
    return job(spark, data_dir, output, files_per_batch=1)


def _as_stored(_row):
    return 0


BY_ARRIVAL = {"failure_events": lambda row: row["received_at"]}
STAGED_RUNS = {
    alerts.stream_threshold_alerts: (alerts_sql.THRESHOLD_ALERTS, BY_ARRIVAL),
    alerts.stream_cascade_alerts: (alerts_sql.CASCADE_ALERTS, BY_ARRIVAL),
    alerts.stream_immediate_alerts: (
        alerts_sql.IMMEDIATE_ALERTS,
        {"failure_events": _as_stored},
    ),
    deliveries.stream_file_status: (
        deliveries_sql.FILE_STATUSES,
        {"file_status": _as_stored},
    ),
    fan_out.stream_fan_out: (
        fan_out_sql.SINK_COUNTS,
        {"empresa": _as_stored, "estabelecimento": _as_stored},
    ),
}


@pytest.mark.parametrize("job", STAGED_RUNS, ids=lambda job: job.__name__)
def test_batching_and_restarts_do_not_change_results(
    spark, hostile_dir, data_dir, output, job
):
    sql, sort_keys = STAGED_RUNS[job]
    assert_matches_sql(
        _run_in_stages(job, spark, hostile_dir, data_dir, output, sort_keys),
        sql,
        hostile_dir,
    )


def test_each_file_version_is_emitted_exactly_once(
    spark, hostile_dir, data_dir, output
):
    job = deliveries.stream_dedupe_deliveries
    emitted_versions = to_sorted_tuples(
        _run_in_stages(
            job, spark, hostile_dir, data_dir, output, {"landing_files": _as_stored}
        )
    )
    delivered_versions = {
        (file.folder, file.name, file.size, file.mtime, file.file_id)
        for file in read_deliveries(hostile_dir)
    }
    assert set(emitted_versions) <= delivered_versions
    assert [version[:4] for version in emitted_versions] == sorted(
        {version[:4] for version in delivered_versions}
    )


def _loaded_archives(data_dir):
    valid_files = [
        file
        for file in read_deliveries(data_dir)
        if file.entity and file.in_month_folder and file.records
    ]
    return [
        (
            file.folder,
            file.name,
            file.entity,
            file.mtime,
            len(file.roots),
            len(set(file.roots) - {None}),
        )
        for file in latest_deliveries(valid_files)
    ]


def test_loads_latest_valid_version_of_each_archive(spark, any_data_dir):
    assert_rows(
        deliveries.stream_load_archives(spark, any_data_dir),
        _loaded_archives(any_data_dir),
    )


def test_archive_load_is_independent_of_arrival_order_and_restarts(
    spark, hostile_dir, data_dir, output
):
    job = deliveries.stream_load_archives
    loaded_df = _run_in_stages(
        job, spark, hostile_dir, data_dir, output, {"landing_files": _as_stored}
    )
    assert_rows(loaded_df, _loaded_archives(hostile_dir))


def test_only_newer_valid_version_replaces_archive(spark, data_dir, output):
    def load_and_get_cnpj_roots(*versions):
        files = [
            make_delivery(file_id, "Empresas0.zip", content, minute=minute)
            for file_id, content, minute in versions
        ]
        add_rows(data_dir, "landing_files", files)
        deliveries.stream_load_archives(spark, data_dir, output)
        return sorted(
            row.cnpj_basico
            for row in ArchiveTables(spark, output).read("empresa").collect()
        )

    second_archive = make_archive(b"3\n")
    assert load_and_get_cnpj_roots((1, make_archive(b"1\n2\n"), 10)) == [1, 2]
    assert load_and_get_cnpj_roots((2, second_archive, 20)) == [3]
    assert load_and_get_cnpj_roots(
        (3, make_archive(b"4\n"), 15),
        (4, bytes(len(second_archive)), 20),
        (5, b"junk", 30),
    ) == [3]
    assert load_and_get_cnpj_roots((6, second_archive, 20)) == [3]


def test_allowed_lateness_is_configurable(spark, data_dir):
    event = {
        "event_id": 1,
        "run_id": 1,
        "ts": at(0),
        "received_at": at(30),
        "failure_type": "disk_space",
    }
    add_rows(data_dir, "failure_events", [event | {"criticality": "warning"}])
    assert alerts.stream_threshold_alerts(spark, data_dir).count() == 0
    assert (
        alerts.stream_threshold_alerts(
            spark, data_dir, lateness=timedelta(minutes=30)
        ).count()
        == 10
    )


def test_quarantine_preserves_raw_fields(spark, data_dir, output):
    add_registry_rows(
        data_dir,
        "empresa",
        [{"cnpj_basico": "n/a", "razao_social": " as typed "}, {"cnpj_basico": "1"}],
    )
    fan_out.stream_fan_out(spark, data_dir, output)
    quarantine_df = spark.read.parquet(f"{output}/empresa_quarantine")
    assert_rows(
        quarantine_df.select("cnpj_basico", "razao_social"), [("n/a", " as typed ")]
    )


@pytest.mark.parametrize(
    "job", [alerts.stream_threshold_alerts, alerts.stream_cascade_alerts]
)
def test_out_of_order_files_do_not_drop_alerts(spark, hostile_dir, job):
    assert_matches_sql(
        job(spark, hostile_dir, files_per_batch=1), STAGED_RUNS[job][0], hostile_dir
    )


def test_duplicate_event_does_not_emit_duplicate_alerts(spark, data_dir, output):
    event = {
        "event_id": 1,
        "run_id": 1,
        "ts": at(0),
        "received_at": at(0),
        "failure_type": "disk_space",
    }
    for _ in range(2):
        add_rows(data_dir, "failure_events", [event])
    alerts.stream_threshold_alerts(spark, data_dir, output, files_per_batch=1)
    assert spark.read.parquet(f"{output}/threshold_alerts").count() == 10


def test_status_update_rewrites_only_one_manifest_bucket(spark, data_dir, output):
    error_fields = {"folder": "2025-01", "status": "error", "ts": at(0)}
    entries = [
        error_fields | {"event_id": event_id, "name": f"{event_id}.zip"}
        for event_id in range(99)
    ]
    add_rows(data_dir, "file_status", entries)
    add_rows(
        data_dir, "file_status", [entries[0] | {"status": "completed", "ts": at(1)}]
    )
    manifest_df = deliveries.stream_file_status(
        spark, data_dir, output, files_per_batch=1, buckets=4, retained=1
    )
    assert_rows(
        manifest_df.groupBy("status").count(), [("error", 98), ("completed", 1)]
    )
    assert [
        len(list(Path(output).glob(f"file_status/*/version={version}/bucket=*")))
        for version in (1, 2)
    ] == [4, 1]
