"""Test the query plans and partition balance that keep jobs fast on large and skewed tables."""

import io
import re
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from cartorio import storage
from cartorio.layouts import COMPANY_KEY, ENTITIES
from cartorio.operators import failures, joins
from cartorio.operators.joins import JoinSide
from cartorio.operators.ranking import add_running_totals
from cartorio.plans import (
    code_profiles,
    directories,
    directories_sql,
    economy,
    economy_sql,
    panel,
    panel_sql,
    runs,
    runs_sql,
    validation,
)
from cartorio.quality.repair import repair
from cartorio.sources import landing
from cartorio.sources.registry import read_cleaned, read_raw
from cartorio.sources.tables import literal_table
from tests.support.compare import assert_matches_sql, to_sorted_tuples
from tests.support.tables import add_registry_rows


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large tables: disable automatic broadcast joins and partition coalescing, and enable salting."""
    monkeypatch.setattr(joins, "SALTING_FLOOR_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {**large_table_conf, "spark.sql.shuffle.partitions": "24"}):
        yield


@pytest.mark.parametrize("entity", ENTITIES)
def test_cleaning_and_repair_use_only_one_scan_and_projections(
    spark, small_dir, entity
):
    for df in (
        read_cleaned(spark, small_dir, entity),
        repair(read_raw(spark, small_dir, entity), entity),
    ):
        assert [
            name
            for name in get_plan_operators(df)
            if name not in ("Project", "ColumnarToRow")
        ] == ["Scan"]


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_query_plan(code_profiles.municipality_profile(spark, small_dir))
    assert (
        "ReadSchema: struct<snapshot:string,codigo_situacao:string,codigo_municipio:string>"
        in plan
    )


def test_panel_shuffles_each_table_once(spark, small_dir, as_if_large):
    assert get_plan_operators(panel.read_panel(spark, small_dir)).count("Exchange") == 3


def test_snapshot_filter_is_pushed_down_to_all_three_scans(
    spark, small_dir, as_if_large
):
    plan = get_query_plan(
        panel.read_panel(spark, small_dir).filter("snapshot = '2025-01'")
    )
    for entity in ("estabelecimento", "empresa", "simples"):
        assert re.search(
            rf"{entity}\.parquet\]\nPushedFilters: .*EqualTo\(snapshot,2025-01\)", plan
        )


def test_sample_limit_is_applied_before_shuffle(spark, small_dir):
    operators = get_plan_operators(validation.validation_samples(spark, small_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_only_small_tables_are_broadcast(spark, as_if_large):
    df = spark.range(10)
    assert "BroadcastExchange" in get_plan_operators(
        df.join(joins.broadcast_if_small(spark.range(100)), "id")
    )
    assert "BroadcastExchange" not in get_plan_operators(
        df.join(joins.broadcast_if_small(spark.range(10**9)), "id")
    )


@pytest.mark.parametrize(
    "hot_side, joined_rows", [(0, 90_000), (1, 90_000), (2, 119_999)]
)
def test_salted_join_spreads_hot_key_across_partitions(
    spark, as_if_large, hot_side, joined_rows
):
    def make_join_side(index, how):
        ids_df = spark.range(90_000)
        join_key = (
            when(col("id") < 30_000, 0).otherwise(col("id"))
            if index == hot_side
            else col("id")
        )
        return JoinSide(
            ids_df.select(join_key.alias("key"), col("id").alias(f"id{index}")),
            how,
            [f"id{index}"],
        )

    joined_df = joins.salted_join(
        [
            make_join_side(0, "inner"),
            make_join_side(1, "inner"),
            make_join_side(2, "left"),
        ],
        ["key"],
    )
    rows_per_partition = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == joined_rows
    assert max(rows_per_partition) < 2 * joined_rows / 24


def test_salted_join_matches_unsalted_join_with_hot_keys_on_multiple_sides(
    spark, as_if_large
):
    keys_per_side = [
        [1] * 6 + [2] * 5 + [3, 4, None],
        [1] * 4 + [2, 3, 3, 3, None],
        [1] * 3 + [3] * 5 + [4, None],
    ]
    first_df, second_df, third_df = (
        literal_table(spark, enumerate(values), f"id{index} int, key int")
        for index, values in enumerate(keys_per_side)
    )
    sides = [
        JoinSide(first_df, "inner", ["id0"]),
        JoinSide(second_df, "inner", ["id1"]),
        JoinSide(third_df, "left", ["id2"]),
    ]
    assert to_sorted_tuples(joins.salted_join(sides, ["key"])) == to_sorted_tuples(
        first_df.join(second_df, "key").join(third_df, "key", "left")
    )


SALTED_JOBS = {
    panel.build_panel: panel_sql.PANEL,
    panel.panel_extracts: panel_sql.PANEL_EXTRACTS,
    directories.establishment_directory: directories_sql.ESTABLISHMENT_DIRECTORY,
    economy.cohort_survival: economy_sql.COHORT_SURVIVAL,
}


@pytest.mark.parametrize("job", SALTED_JOBS, ids=lambda job: job.__name__)
def test_salting_does_not_change_results(spark, hostile_dir, as_if_large, job):
    establishments = JoinSide(
        read_cleaned(spark, hostile_dir, "estabelecimento"), row_id=["line_id"]
    )
    assert not joins.plan_salt_splits([establishments], COMPANY_KEY).isEmpty()
    assert_matches_sql(job(spark, hostile_dir), SALTED_JOBS[job], hostile_dir)


def test_panel_report_counts_duplicate_keys_without_join_explosion(spark, data_dir):
    num_copies = 10_000
    for entity in ("estabelecimento", "empresa", "simples"):
        add_registry_rows(data_dir, entity, [{"cnpj_basico": "1"}] * num_copies)
    assert (
        to_sorted_tuples(panel.panel_report(spark, data_dir).select("row_count"))
        == [(num_copies**3,)] * 5
    )


def test_running_totals_are_continuous_across_range_partitions(spark, as_if_large):
    df = spark.range(6000).select((col("id") < 5000).alias("group"), "id")
    expected_position = when(col("group"), col("id") + 1).otherwise(col("id") - 4999)
    numbered_df = add_running_totals(df, ["group"], ["id"], {"position": lit(1)})
    assert numbered_df.filter(col("position") == expected_position).count() == 6000


def test_trailing_counts_handle_failure_burst_without_pairwise_comparison(spark):
    events_df = spark.range(200_000).selectExpr(
        "id AS event_id",
        "1 AS run_id",
        "timestamp_millis(id) AS ts",
        "'memory' AS failure_type",
        "string(id) AS component",
    )
    has_expected_counts = (
        "same_type_10m = event_id + 1 AND components_5m = event_id + 1 AND types_5m = 1"
    )
    assert (
        failures.with_trailing_counts(events_df).filter(has_expected_counts).count()
        == 200_000
    )


def test_oversized_time_slice_uses_fallback_with_same_counts(
    spark, hostile_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(failures, "MAX_EVENTS_PER_SLICE", 5)
    counts_df = runs.trailing_failure_counts(spark, hostile_dir)
    assert "slice" not in get_query_plan(counts_df)
    assert_matches_sql(counts_df, runs_sql.TRAILING_COUNTS, hostile_dir)


def test_run_stops_at_correct_event_when_timestamps_are_tied(spark):
    events_df = spark.range(100_000).selectExpr(
        "id AS event_id",
        "1 AS run_id",
        "timestamp_seconds(if(id < 10, 0, 3600)) AS ts",
        "'download_failure' AS failure_type",
        "'warning' AS criticality",
        "'one' AS component",
    )
    assert to_sorted_tuples(failures.first_stops(events_df).drop("ts")) == [
        (1, 24, "threshold", 24)
    ]


def test_union_all_widens_types_and_fills_missing_columns(spark):
    union_df = joins.union_all(
        [spark.sql("SELECT 1 AS a"), spark.sql("SELECT 'x' AS b, 2L AS a")]
    )
    assert union_df.dtypes == [("a", "bigint"), ("b", "string")]
    assert to_sorted_tuples(union_df) == [(1, None), (2, "x")]


def test_staging_folder_is_under_checkpoint_root_and_cleaned_up(spark):
    with storage.staging_folder(spark) as staging_dir:
        assert staging_dir.startswith(
            storage.get_checkpoint_root(spark).rstrip("/") + "/"
        )
        assert storage.materialize(spark.range(3), f"{staging_dir}/step").count() == 3
    assert not storage.exists(spark, staging_dir)
    assert storage.exists(spark, storage.get_checkpoint_root(spark))


def test_archives_are_filtered_before_content_is_shuffled(spark, medium_dir):
    files_df = landing.fetch_latest_files(landing.read_deliveries(spark, medium_dir))
    assert (
        len(re.findall(r"\) Exchange\nInput .*content#", get_query_plan(files_df))) == 1
    )
    assert get_plan_operators(files_df)[-3:] == [
        "Exchange",
        "Project",
        "AdaptiveSparkPlan",
    ]
    num_tasks = spark.sparkContext.defaultParallelism
    largest_files = (
        files_df.select("size", "file_id", spark_partition_id())
        .orderBy(desc("size"), "file_id")
        .take(num_tasks)
    )
    assert len({row[2] for row in largest_files}) == len(largest_files)


def test_validate_first_rows_pushes_line_id_bound_down_to_scans(spark, small_dir):
    pushed_filters = re.findall(
        "PushedFilters: .*",
        get_query_plan(validation.validate_first_rows(spark, small_dir, 10)),
    )
    assert ["LessThanOrEqual(line_id" in filters for filters in pushed_filters] == [
        True
    ] * 4
