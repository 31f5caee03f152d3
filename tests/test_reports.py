"""Test reports on small synthetic datasets against manually calculated results."""

from cartorio.plans import economy, history, ownership, panel, runs
from tests.support.compare import assert_rows
from tests.support.tables import add_registry_rows, add_rows


def _company(root, **fields):
    return {
        "cnpj_basico": str(root),
        **{name: str(value) for name, value in fields.items()},
    }


def _establishment(root, branch=1, **fields):
    return _company(root, cnpj_ordem=branch, cnpj_dv=99, **fields)


def test_snapshot_changes(spark, data_dir):
    before = [
        _establishment(1, uf="SP"),
        _establishment(2, uf="SP", codigo_situacao=2),
        _establishment(3),
    ]
    after = [
        _establishment(1, uf="RJ"),
        _establishment(1, uf=" sp"),
        _establishment(2, codigo_situacao=8),
    ]
    add_registry_rows(data_dir, "estabelecimento", before, "2025-01")
    add_registry_rows(
        data_dir,
        "estabelecimento",
        [*after, _establishment(4, codigo_situacao=2)],
        "2025-02",
    )
    expected = [
        (
            "2025-02",
            "00000002000199",
            "2025-01",
            "changed",
            ["codigo_situacao", "uf"],
            2,
            8,
        ),
        ("2025-02", "00000003000199", "2025-01", "removed", [], None, None),
        ("2025-02", "00000004000199", "2025-01", "added", [], None, 2),
    ]
    assert_rows(history.snapshot_changes(spark, data_dir), expected)


def test_company_history(spark, data_dir):
    add_registry_rows(
        data_dir,
        "empresa",
        [_company(1, razao_social="a"), _company(2, razao_social="b")],
        "2025-01",
    )
    add_registry_rows(data_dir, "empresa", [_company(1, razao_social=" A ")], "2025-02")
    add_registry_rows(
        data_dir,
        "empresa",
        [_company(1, razao_social="c"), _company(2, razao_social="b")],
        "2025-03",
    )
    expected = [
        (1, 1, "2025-01", "2025-03", "A"),
        (1, 2, "2025-03", None, "C"),
        (2, 1, "2025-01", "2025-02", "B"),
        (2, 2, "2025-03", None, "B"),
    ]
    assert_rows(
        history.company_history(spark, data_dir),
        [(*version, None, None, None) for version in expected],
    )


def test_regime_transitions(spark, data_dir):
    snapshots = [
        ("2025-01", (1, 2), "opcao_mei", "SP"),
        ("2025-02", (1, 3), "opcao_simples", "RJ"),
    ]
    for month, cnpj_roots, regime_column, state in snapshots:
        add_registry_rows(data_dir, "empresa", list(map(_company, cnpj_roots)), month)
        add_registry_rows(
            data_dir, "simples", [_company(1, **{regime_column: "sim"})], month
        )
        add_registry_rows(
            data_dir,
            "estabelecimento",
            [_establishment(n, matriz_filial=1, uf=state) for n in (1, 2)],
            month,
        )
    expected = [
        ("RJ", "mei", "simples", 1),
        ("SP", "none", "absent", 1),
        ("unknown", "absent", "none", 1),
    ]
    assert_rows(
        history.regime_transitions(spark, data_dir),
        [("2025-02", "2025-01", *transition) for transition in expected],
    )


def test_cohort_survival(spark, data_dir):
    statuses = [
        (1, 2, "20210101"),
        (2, 8, "20210111"),
        (3, 8, "20220102"),
        (4, 8, "20201231"),
    ]
    start_date_field = {"data_inicio_atividades": "20210101"}
    rows = [
        _establishment(1, branch, codigo_situacao=status, data_situacao_cadastral=date)
        for branch, status, date in statuses
    ]
    add_registry_rows(
        data_dir,
        "estabelecimento",
        [row | start_date_field for row in (*rows, _establishment(2))],
    )
    add_registry_rows(data_dir, "empresa", [_company(1, porte_empresa=3)])
    expected = [
        ("2025-01", 2021, 3, 4, 25.0, 2, 1, (10 + 366) / 2),
        ("2025-01", 2021, 0, 1, 0.0, 0, 0, None),
    ]
    assert_rows(economy.cohort_survival(spark, data_dir), expected)


def test_sector_rollup(spark, data_dir):
    add_rows(
        data_dir,
        "cnae",
        [
            {"id_subclasse": code, "id_secao": "a", "id_divisao": code}
            for code in (1, 2)
        ],
    )
    activities = [(1, 1), (1, 2), (2, 7)]
    active_rows = [
        _establishment(root, code, codigo_situacao=2, codigo_cnae=code)
        for root, code in activities
    ]
    add_registry_rows(
        data_dir,
        "estabelecimento",
        [*active_rows, _establishment(3, codigo_situacao=8, codigo_cnae=1)],
    )
    add_registry_rows(
        data_dir,
        "simples",
        [_company(1, opcao_simples="S"), _company(2, opcao_mei="S")],
    )
    expected = [
        ("divisao", "A", 1, 1, 1, 1, 0),
        ("divisao", "A", 2, 1, 1, 1, 0),
        ("divisao", "?", -1, 1, 1, 0, 1),
        ("secao", "A", 0, 2, 1, 1, 0),
        ("secao", "?", 0, 1, 1, 0, 1),
        ("total", "*", 0, 3, 2, 1, 1),
    ]
    assert_rows(economy.sector_rollup(spark, data_dir).drop("snapshot"), expected)


def test_download_summary(spark, data_dir):
    def make_log_entry(entry_id, success, megabytes, seconds, skip_reason=None):
        base_fields = {
            "run_id": 1,
            "stage": "download",
            "start_time": 0.0,
            "end_time": seconds,
            "skip_reason": skip_reason,
        }
        return base_fields | {
            "entry_id": entry_id,
            "success": success,
            "size_bytes": megabytes << 20,
        }

    downloaded = make_log_entry(1, True, 8, 2.0)
    cached = make_log_entry(2, True, 1, 0.0, "cached")
    failed = make_log_entry(3, False, 9, 9.0)
    add_rows(data_dir, "run_log", [downloaded, downloaded, cached, failed])
    counts = (3, 2, 1, 1)
    sizes = (9.0, 8.0, 1.0)
    durations = (2.0, 1.0, 2.0, 0.0)
    speeds = (2.0, 4.0, 0.0)
    assert_rows(
        runs.download_summary(spark, data_dir),
        [(1, *counts, *sizes, *durations, *speeds)],
    )


def test_panel_extracts(spark, data_dir):
    state_status_pairs = [("SP", 2), ("SP", 2), ("RJ", 8), ("MG", 2), ("EX", 8)]
    rows = [
        _establishment(root, uf=state, codigo_situacao=status)
        for root, (state, status) in enumerate(state_status_pairs, 1)
    ]
    add_registry_rows(data_dir, "estabelecimento", rows)
    add_registry_rows(data_dir, "empresa", list(map(_company, range(1, 6))))
    excluded_from_simples = _company(
        2, opcao_simples="S", data_exclusao_simples="20200101"
    )
    add_registry_rows(
        data_dir, "simples", [_company(1, opcao_simples="S"), excluded_from_simples]
    )
    expected = [
        ("sp_simples_ativo", 1),
        ("rj_todos", 3),
        ("baixadas", 3),
        ("mg_nao_optantes", 4),
    ]
    assert_rows(
        panel.panel_extracts(spark, data_dir).select("extract_name", "cnpj_basico"),
        expected,
    )


def test_first_error_panel_accepts_any_status_type(spark, data_dir):
    companies = [
        _company(1, natureza_juridica=0),
        _company(10_000_000, natureza_juridica=0),
        _company(20_000_000),
    ]
    add_registry_rows(data_dir, "empresa", companies)
    add_registry_rows(
        data_dir,
        "estabelecimento",
        [_establishment(row["cnpj_basico"], codigo_situacao=9) for row in companies],
    )
    expected = [
        ("2025-01", error, 1) for error in ("cnpj_basico", "natureza_juridica", None)
    ]
    assert_rows(panel.first_error_panel(spark, data_dir), expected)


def test_related_companies(spark, data_dir):
    partners = [
        (1, "ana"),
        (1, " Ana"),
        (1, "bia"),
        (2, "ANA"),
        (2, "bia"),
        (2, "leo"),
        (3, "leo"),
        (4, "dora"),
        (5, " "),
    ]
    add_registry_rows(
        data_dir,
        "socio",
        [
            _company(root, nome_socio=name, cnpj_cpf_socio="***1**")
            for root, name in partners
        ],
    )
    expected = [(1, 2, 2, 1), (2, 3, 3, 2), (3, 1, 1, 1), (4, 1, 0, 0)]
    assert_rows(ownership.related_companies(spark, data_dir).drop("snapshot"), expected)
