"""Tests for interrupted loads and recovery on restart."""

from collections import Counter

import pytest
from pyspark import SparkContext

from cartorio.layouts import ENTITIES
from cartorio.plans import recovery, recovery_sql
from cartorio.sinks import archive_tables
from cartorio.sinks.archive_tables import ArchiveTables
from cartorio.sinks.incremental import VersionedTable
from cartorio.sources import landing
from tests.support.compare import assert_rows, run_sql
from tests.support.plain_files import monthly_archives, latest_month
from tests.support.tables import add_rows, make_archive, make_delivery
from tests.test_loading import add_complete_month


def test_resume_loads_pending_files_then_retries_only_failures(
    spark, any_data_dir, output
):
    archives = monthly_archives(any_data_dir)
    pending_ids = set(
        run_sql(recovery_sql.PENDING_FILES, any_data_dir)["file_id"].to_pylist()
    )

    def expected_rows(is_first_run):
        for file in archives:
            if file.file_id in pending_ids and not file.records:
                outcome = "failed", None
            else:
                outcome = (
                    ("loaded", len(file.records))
                    if file.file_id in pending_ids and is_first_run
                    else ("skipped", None)
                )
            yield file.folder, file.name, file.file_id, file.entity, *outcome

    assert_rows(
        recovery.resume_load(spark, any_data_dir, output),
        expected_rows(is_first_run=True),
    )
    assert_rows(
        recovery.resume_load(spark, any_data_dir, output),
        expected_rows(is_first_run=False),
    )
    for entity in ENTITIES:
        loaded_files = [
            file
            for file in archives
            if file.file_id in pending_ids and file.entity == entity
        ]
        stored_df = (
            ArchiveTables(spark, output)
            .read(entity)
            .select("file_id", "snapshot", "cnpj_basico")
        )
        assert_rows(
            stored_df,
            [
                (file.file_id, file.folder, root)
                for file in loaded_files
                for root in file.roots
            ],
        )


def test_interruption_before_manifest_commit_causes_no_data_loss_or_duplicates(
    spark, data_dir, output, monkeypatch
):
    add_rows(
        data_dir,
        "landing_files",
        [make_delivery(1, "Empresas0.zip", make_archive(b"1;a\n2;b\n"))],
    )
    original_commit = VersionedTable.commit

    def fail_after_initial_commit(table, df):
        if table.version() > 0:
            raise InterruptedError
        original_commit(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", fail_after_initial_commit)
        recovery.resume_load(spark, data_dir, output)
    assert ArchiveTables(spark, output).read("empresa").count() == 0

    assert recovery.resume_load(spark, data_dir, output).first().action == "loaded"
    assert ArchiveTables(spark, output).read("empresa").count() == 2
    assert spark.read.parquet(f"{output}/empresa").count() == 2


def _valid_delivery(file_id, minute):
    return make_delivery(
        file_id,
        f"Empresas{file_id}.zip",
        make_archive(b"%d;name\n" % file_id),
        minute=minute,
    )


def _corrupt_delivery(file_id, minute):
    return make_delivery(
        file_id, f"Empresas{file_id}.zip", b"made-up junk", minute=minute
    )


def _empty_delivery(file_id, minute):
    return make_delivery(
        file_id, f"Socios{file_id}.zip", make_archive(b""), minute=minute
    )


@pytest.mark.parametrize(
    "failures, reason",
    [
        ([_corrupt_delivery(10 + i, 10 + 2 * i) for i in range(5)], "threshold"),
        (
            [
                *(_corrupt_delivery(10 + i, 10) for i in range(3)),
                _empty_delivery(20, 11),
                _empty_delivery(21, 12),
            ],
            "cascade",
        ),
    ],
    ids=["threshold", "cascade"],
)
def test_failure_monitor_stops_load_and_restart_completes_it(
    spark, data_dir, output, failures, reason
):
    add_rows(
        data_dir,
        "landing_files",
        [
            _valid_delivery(1, 0),
            _valid_delivery(2, 10.5),
            _valid_delivery(3, 30),
            *failures,
        ],
    )

    def run_load():
        rows = recovery.load_with_failure_stop(spark, data_dir, output).collect()
        cnpj_roots = sorted(
            row.cnpj_basico
            for row in ArchiveTables(spark, output).read("empresa").collect()
        )
        return (
            Counter(row.action for row in rows),
            {row.stop_reason for row in rows},
            cnpj_roots,
        )

    assert run_load() == ({"loaded": 2, "failed": 5, "deferred": 1}, {reason}, [1, 2])
    assert run_load() == ({"skipped": 2, "failed": 5, "loaded": 1}, {None}, [1, 2, 3])


def test_intermittent_failures_do_not_stop_load(spark, data_dir):
    add_rows(
        data_dir,
        "landing_files",
        [*(_corrupt_delivery(10 + i, 3 * i) for i in range(8)), _valid_delivery(1, 60)],
    )
    rows = recovery.load_with_failure_stop(spark, data_dir).collect()
    assert Counter((row.action, row.stop_reason) for row in rows) == {
        ("failed", None): 8,
        ("loaded", None): 1,
    }


def test_monitored_load_reports_every_archive_in_latest_month(spark, any_data_dir):
    month = latest_month(any_data_dir)
    archives_by_id = {
        file.file_id: file
        for file in monthly_archives(any_data_dir)
        if file.folder == month
    }
    rows = recovery.load_with_failure_stop(spark, any_data_dir).collect()
    assert sorted(row.file_id for row in rows) == sorted(archives_by_id)
    for row in rows:
        record_count = len(archives_by_id[row.file_id].records)
        assert row.action in ("loaded" if record_count else "failed", "deferred")
        assert row.loaded_rows == (record_count if row.action == "loaded" else None)
        assert row.action != "deferred" or row.stop_reason


def test_no_batch_starts_after_stop_and_second_failure_burst_stops_restart(
    spark, data_dir, output
):
    failure_bursts = [
        *(_corrupt_delivery(10 + i, 10) for i in range(5)),
        *(_corrupt_delivery(20 + i, 60) for i in range(8)),
    ]
    add_rows(
        data_dir,
        "mirror_files",
        [
            _valid_delivery(1, 0),
            _valid_delivery(2, 30),
            _valid_delivery(3, 90),
            *failure_bursts,
        ],
    )

    def run_load(**options):
        rows = recovery.load_mirror_with_failure_stop(
            spark, data_dir, output=output, **options
        ).collect()
        return Counter(row.action for row in rows), {
            (row.stop_reason, row.published) for row in rows
        }

    assert run_load(archives_per_wave=4) == (
        {"loaded": 1, "failed": 5, "deferred": 10},
        {("threshold", False)},
    )
    assert spark.read.parquet(f"{output}/outcomes").count() == 8
    assert run_load() == (
        {"skipped": 1, "loaded": 1, "failed": 10, "deferred": 4},
        {("threshold", False)},
    )


def test_write_error_stops_load_and_successful_restart_publishes(
    spark, data_dir, output, monkeypatch
):
    add_complete_month(data_dir)
    original_write = archive_tables.write_parquet

    def fail_partner_writes(df, path, *args):
        if "/socio/" in path:
            raise OSError("made-up: No space left on device")
        original_write(df, path, *args)

    def run_load():
        actions_df = recovery.load_with_failure_stop(
            spark, data_dir, output, database="monitored"
        )
        return tuple(
            actions_df.filter("entity = 'socio'")
            .select("action", "stop_reason", "published")
            .first()
        )

    with monkeypatch.context() as patch:
        patch.setattr(archive_tables, "write_parquet", fail_partner_writes)
        assert run_load() == ("failed", "threshold", False)
    assert run_load() == ("loaded", None, True)
    assert [spark.table(f"monitored.{entity}").count() for entity in ENTITIES] == [
        1,
        2,
        1,
        1,
    ]


@pytest.fixture
def one_core(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)


def _wave_sizes(spark, output):
    wave_counts_df = spark.read.parquet(f"{output}/outcomes").groupBy("load").count()
    return [count for _, count in sorted(wave_counts_df.collect())]


def test_batch_size_grows_for_small_archives_and_stop_point_is_exact(
    spark, data_dir, output, one_core
):
    files = [
        (_corrupt_delivery if 30 <= file_id < 35 else _valid_delivery)(
            file_id, file_id // 3
        )
        for file_id in range(60)
    ]
    add_rows(data_dir, "landing_files", files)
    actions_df = recovery.load_with_failure_stop(spark, data_dir, output)
    assert_rows(
        actions_df.select("file_id", "action"),
        enumerate(["loaded"] * 30 + ["failed"] * 5 + ["deferred"] * 25),
    )
    assert_rows(
        ArchiveTables(spark, output).read("empresa").select("file_id"),
        [(file_id,) for file_id in range(30)],
    )
    assert _wave_sizes(spark, output) == [8, 32]


def test_batch_growth_is_capped_by_byte_limit(
    spark, data_dir, output, one_core, monkeypatch
):
    file_sizes = [8000] * 8 + [2000] * 14
    add_rows(
        data_dir,
        "landing_files",
        [_valid_delivery(i, i) | {"size": size} for i, size in enumerate(file_sizes)],
    )
    monkeypatch.setattr(landing, "PACKED_BYTES_PER_TASK", 3000)
    actions_df = recovery.load_with_failure_stop(spark, data_dir, output)
    assert_rows(actions_df.select("file_id", "action"), enumerate(["loaded"] * 22))
    assert _wave_sizes(spark, output) == [8, 12, 2]


def test_stop_check_runs_only_on_new_failures_and_includes_those_still_in_window(
    spark, data_dir, monkeypatch
):
    waves = [
        [_corrupt_delivery(1, 0), _corrupt_delivery(2, 20), _corrupt_delivery(3, 30)],
        [_valid_delivery(4, 30), _valid_delivery(5, 30), _valid_delivery(6, 30)],
        [_corrupt_delivery(7, 30), _corrupt_delivery(8, 30), _corrupt_delivery(9, 30)],
        [_valid_delivery(10, 31)],
    ]
    add_rows(data_dir, "mirror_files", [file for wave in waves for file in wave])
    evaluated_event_ids = []
    original_first_stops = recovery.first_stops

    def spy_first_stops(events_df):
        evaluated_event_ids.append(sorted(row.event_id for row in events_df.collect()))
        return original_first_stops(events_df)

    monkeypatch.setattr(recovery, "first_stops", spy_first_stops)
    rows = recovery.load_mirror_with_failure_stop(
        spark, data_dir, archives_per_wave=3
    ).collect()
    assert Counter(row.action for row in rows) == {
        "loaded": 3,
        "failed": 6,
        "deferred": 1,
    }
    assert {row.stop_reason for row in rows} == {"threshold"}
    assert evaluated_event_ids == [[1, 2, 3], [2, 3, 7, 8, 9]]
