"""Tests for the options and side outputs of validation, repair and configured transformations."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cartorio.layouts import ENTITIES
from cartorio.operators.transforms import (
    NAMED_TRANSFORMS,
    apply_transforms,
    make_pandas_transform,
)
from cartorio.plans import ingest, repair, validation, validation_sql
from cartorio.quality.rules import Rule, parsed_col
from cartorio.sinks.lake import Lake
from cartorio.sources.tables import literal_table
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import add_registry_rows


@pytest.fixture
def companies(data_dir):
    """Return a data directory with three synthetic companies: one valid, one repairable and one unrepairable."""
    rows = [
        {"cnpj_basico": "12345678", "razao_social": "valid", "capital_social": "10,5"},
        {"cnpj_basico": "22.345.678", "razao_social": "FIXABLE", "porte_empresa": " "},
        {"cnpj_basico": "32.345.678", "razao_social": "x"},
    ]
    add_registry_rows(data_dir, "empresa", rows)
    return data_dir


def test_validation_splits_input_into_valid_and_quarantined_rows(
    spark, companies, output
):
    validation.validate_empresa(spark, companies, output)
    lake = Lake(spark, output)
    assert_rows(
        lake.read("empresa_valid").select("line_id", "razao_social"), [(1, "valid")]
    )
    assert_rows(
        lake.read("empresa_quarantine").select(
            "line_id", "errors.field", "errors.error_type"
        ),
        [
            (2, ["cnpj_basico", "porte_empresa"], ["type", "type"]),
            (3, ["cnpj_basico", "razao_social"], ["type", "length"]),
        ],
    )


def test_extra_rules_do_not_modify_built_in_rules(spark, companies):
    min_capital_rule = Rule(
        "capital_social", "too_poor", parsed_col("capital_social") < 100
    )
    errors_df = validation.validate(
        spark, companies, "empresa", extra_rules=[min_capital_rule]
    )
    assert_rows(
        errors_df.where("line_id = 1"),
        [(1, "capital_social", "2025-01", "too_poor", "10,5")],
    )
    assert validation.validate_empresa(spark, companies).where("line_id = 1").isEmpty()


def test_accepts_custom_establishment_checks(spark, data_dir):
    add_registry_rows(
        data_dir, "estabelecimento", [{"uf": "EX"}, {"uf": "EX", "pais": "249"}]
    )
    checks = {"abroad_without_country": (col("uf") == "EX") & col("pais").isNull()}
    violations_df = validation.validate_date_rules(spark, data_dir, checks)
    assert_rows(violations_df, [(1, "abroad_without_country", "2025-01", None)])


def test_validation_summary_skips_unreadable_table(spark, companies, caplog):
    Path(companies, "socio.parquet", "cut.parquet").write_bytes(b"made-up junk")
    summary_df = validation.validation_summary(spark, companies).select(
        "entity", "snapshot", "valid_rows", "warning"
    )
    rollup_levels = [("empresa", "2025-01"), ("empresa", "all"), ("all", "all")]
    assert_rows(summary_df, [(*level, 1, "very_low") for level in rollup_levels])
    assert "Could not validate the table socio" in caplog.text


@pytest.mark.parametrize("sample_size", [3, 1500])
def test_validation_sample_size_is_configurable(spark, hostile_dir, sample_size):
    sql = validation_sql.HEAD_SUCCESS_RATES.replace(
        "place <= 1000", f"place <= {sample_size}"
    )
    assert_matches_sql(
        validation.validate_first_rows(spark, hostile_dir, sample_size),
        sql,
        hostile_dir,
    )


def test_repair_records_corrections_and_quarantines_removed_rows(
    spark, companies, output
):
    repair.repair_empresa(spark, companies, output)
    lake = Lake(spark, output)
    assert_rows(
        lake.read("empresa_repaired").select(
            "cnpj_basico", "row_status", "corrections"
        ),
        [
            (12345678, "valid", []),
            (22345678, "corrected", ["cnpj_basico", "porte_empresa"]),
        ],
    )
    (removed_row,) = lake.read("empresa_removed").collect()
    assert [tuple(error) for error in removed_row.errors] == [
        ("razao_social", "length", "X")
    ]
    assert json.loads(removed_row.original) == {
        "cnpj_basico": "32.345.678",
        "razao_social": "x",
    }


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"correct": False}, [(1, 12345678, "valid")]),
        (
            {"keep_invalid": True},
            [(1, 12345678, "valid"), (2, 22345678, "corrected"), (3, None, "invalid")],
        ),
        (
            {"correct": False, "keep_invalid": True},
            [(1, 12345678, "valid"), (2, None, "invalid"), (3, None, "invalid")],
        ),
    ],
)
def test_repair_options(spark, companies, options, expected):
    repaired_df = repair.repair_empresa(spark, companies, **options)
    assert_rows(repaired_df.select("line_id", "cnpj_basico", "row_status"), expected)


def test_correction_counts_match_repaired_tables(spark, any_data_dir, output):
    counts = Counter()
    for entity in ENTITIES:
        if not repair.run_table_repair(spark, any_data_dir, entity, output).isEmpty():
            rows = (
                Lake(spark, output)
                .read(f"{entity}_repaired")
                .select("snapshot", "corrections")
                .collect()
            )
            counts.update(
                (entity, row.snapshot, field)
                for row in rows
                for field in row.corrections
            )
    assert_rows(
        repair.correction_counts(spark, any_data_dir),
        [(*key, count) for key, count in counts.items()],
    )


def test_named_transforms_produce_expected_values(spark):
    cases_by_column = {
        "cnpj_basico": ("12.345.678", 12345678),
        "razao_social": (" ana 12345678901", "ANA"),
        "porte_empresa": ("7", None),
        "capital_social": ("1,5", 1.5),
        "nome_socio": ("123", None),
        "opcao_mei": ("sim", "S"),
        "data_opcao_mei": ("2020-01-31", "20200131"),
        "representante_legal": ("1-2", "00000000012"),
        "cep": ("1234567890", "12345678"),
        "bairro": (" ", None),
    }
    input_row, expected_row = zip(*cases_by_column.values())
    df = literal_table(
        spark, [input_row], ", ".join(f"{name} string" for name in cases_by_column)
    )
    assert_rows(
        apply_transforms(df, NAMED_TRANSFORMS), [(*expected_row, "12345678901")]
    )


def test_unknown_transform_raises_value_error(spark, companies):
    with pytest.raises(ValueError, match="Unknown transformation 'normalise_root'"):
        ingest.apply_named_transforms(spark, companies, ["normalise_root"])


def test_pandas_transform_runs_after_standard_cleaning(spark, companies):
    lowercase_names = make_pandas_transform(
        lambda batch: batch.assign(razao_social=batch.razao_social.str.lower())
    )
    stored_df = ingest.ingest(spark, companies, "empresa", then=lowercase_names)
    assert_rows(stored_df.select("razao_social"), [("valid",), ("fixable",), ("x",)])
