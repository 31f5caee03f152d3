"""DuckDB SQL equivalents of the queries in ``validation``."""

from cartorio.plans.terms_sql import (
    FULL_CNPJ,
    parse_amount,
    parse_date,
    extract_digits,
    parse_integer,
    is_all_digits,
    raw,
    normalize_text,
    trim_whitespace,
)


def _numeric_checks_sql(
    field: str, sql_type: str = "INTEGER", bounds: str | None = None
) -> str:
    missing_error = "'missing'" if field == "cnpj_basico" else "NULL"
    range_check = (
        f"WHEN {parse_integer(field, sql_type)} NOT BETWEEN {bounds} THEN 'range'"
        if bounds
        else ""
    )
    return f"WHEN {field} IS NULL THEN {missing_error} WHEN {parse_integer(field, sql_type)} IS NULL THEN 'type' {range_check}"


def _name_checks_sql(field: str) -> str:
    return f"WHEN {is_all_digits(normalize_text(field))} THEN 'value' WHEN length({normalize_text(field)}) < 3 THEN 'length'"


_REPRESENTATIVE = extract_digits("representante_legal")

# CASE branches that determine the error type, keyed by table and field.
_ERROR_TYPES = {
    "empresa": {
        "cnpj_basico": _numeric_checks_sql(
            "cnpj_basico", "BIGINT", "10000000 AND 99999999"
        ),
        "razao_social": f"""WHEN razao_social IS NULL THEN 'missing'
            WHEN length(razao_social) > 500 OR length({trim_whitespace("razao_social")}) < 3 THEN 'length'""",
        "natureza_juridica": _numeric_checks_sql(
            "natureza_juridica", bounds="1 AND 9999"
        ),
        "qualificacao_responsavel": _numeric_checks_sql(
            "qualificacao_responsavel", bounds="1 AND 99"
        ),
        "capital_social": f"""WHEN capital_social IS NOT NULL AND {parse_amount("capital_social")} IS NULL THEN 'type'
            WHEN {trim_whitespace("capital_social")} LIKE '-%' THEN 'range'""",
        "porte_empresa": _numeric_checks_sql("porte_empresa", bounds="1 AND 5"),
        "ente_federativo_responsavel": "WHEN length(ente_federativo_responsavel) > 100 THEN 'length'",
    },
    "estabelecimento": {
        "cnpj_basico": _numeric_checks_sql("cnpj_basico", "BIGINT"),
        **{
            field: _numeric_checks_sql(field)
            for field in (
                "matriz_filial",
                "codigo_situacao",
                "codigo_motivo",
                "codigo_cnae",
                "codigo_municipio",
            )
        },
    },
    "simples": {
        "cnpj_basico": _numeric_checks_sql("cnpj_basico", "BIGINT"),
        "opcao_simples": "WHEN opcao_simples NOT IN ('S', 'N') THEN 'value'",
        "opcao_mei": "WHEN opcao_mei NOT IN ('S', 'N') THEN 'value'",
    },
    "socio": {
        **{
            field: _numeric_checks_sql(field, "BIGINT")
            for field in ("cnpj_basico", "identificador_socio", "qualificacao_socio")
        },
        "qualificacao_representante_legal": _numeric_checks_sql(
            "qualificacao_representante_legal", "BIGINT"
        ),
        "cnpj_cpf_socio": "WHEN length(cnpj_cpf_socio) NOT IN (11, 14) THEN 'length'",
        "nome_socio": _name_checks_sql("nome_socio"),
        "nome_representante": _name_checks_sql("nome_representante"),
        "representante_legal": f"""WHEN length({_REPRESENTATIVE}) <> 11 THEN 'length'
            WHEN {_REPRESENTATIVE} = repeat(left({_REPRESENTATIVE}, 1), 11) THEN 'value'""",
    },
}


def with_errors_sql(entity: str, table: str) -> str:
    """Return a subquery that adds an ``errors`` list to ``table``, which must have the fields of ``entity``."""
    error_structs = ", ".join(
        f"{{'field': '{field}', 'error_type': CASE {branches} END, 'value': {field}}}"
        for field, branches in _ERROR_TYPES[entity].items()
    )
    subquery = f"(SELECT *, [e FOR e IN [{error_structs}] IF e.error_type IS NOT NULL] AS errors FROM {table})"
    if entity != "empresa":
        return subquery
    return f"""(SELECT * REPLACE (
        CASE WHEN len(errors) = 0 AND {parse_integer("porte_empresa")} = 1 AND {parse_amount("capital_social")} > 1000000
            THEN [{{'field': 'capital_social', 'error_type': 'consistency', 'value': capital_social}}]
            ELSE errors END AS errors) FROM {subquery})"""


def _select_errors_sql(entity: str) -> str:
    return f"""SELECT line_id, e.field AS field, snapshot, e.error_type AS error_type, e.value AS value
        FROM (SELECT line_id, snapshot, unnest(errors) AS e FROM {with_errors_sql(entity, raw(entity))})"""


COMPANY_ERRORS = _select_errors_sql("empresa")
ESTABLISHMENT_ERRORS = _select_errors_sql("estabelecimento")
TAX_REGIME_ERRORS = _select_errors_sql("simples")
PARTNER_ERRORS = _select_errors_sql("socio")

_ALL_ROWS = " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, line_id, snapshot, cnpj_basico, errors FROM {with_errors_sql(entity, raw(entity))}"
    for entity in _ERROR_TYPES
)

SUCCESS_RATES = f"""
WITH counts AS (
    SELECT entity, snapshot, count(*) AS total_rows, count(*) FILTER (len(errors) = 0) AS valid_rows,
        coalesce(sum(len(errors)), 0)::BIGINT AS error_count,
        coalesce(sum(len([e FOR e IN errors IF e.error_type = 'value'])), 0) AS value_errors,
        coalesce(sum(len([e FOR e IN errors IF e.error_type = 'type'])), 0) AS type_errors
    FROM ({_ALL_ROWS}) GROUP BY ROLLUP (entity, snapshot))
SELECT coalesce(entity, 'all') AS entity, coalesce(snapshot, 'all') AS snapshot, total_rows, valid_rows,
    total_rows - valid_rows AS invalid_rows, error_count,
    CASE WHEN total_rows > 0 THEN 100e0 * valid_rows / total_rows ELSE 0 END AS success_rate,
    CASE WHEN success_rate < 50 THEN 'very_low' WHEN success_rate < 80 THEN 'moderate' ELSE 'none' END AS warning,
    value_errors > 10 AS many_value_errors, type_errors > 10 AS many_type_errors
FROM counts
"""

TOP_ERRORS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, entity, field, error_type))::INTEGER AS position,
    entity, field, error_type, count(*) AS error_count, 100e0 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT entity, unnest(errors, recursive := true) FROM ({_ALL_ROWS}))
GROUP BY entity, field, error_type QUALIFY position <= 10
"""

SAMPLE_ROWS = f"""
SELECT entity, line_id, snapshot, len(r.errors) = 0 AS is_valid,
    (row_number() OVER (PARTITION BY entity, snapshot, is_valid ORDER BY line_id))::INTEGER AS position,
    cnpj_basico, list_sort([e.field || ':' || e.error_type FOR e IN r.errors]) AS errors
FROM ({_ALL_ROWS}) r QUALIFY position <= 5
"""

HEAD_SUCCESS_RATES = f"""
SELECT entity, snapshot, count(*) AS total_rows, count(*) FILTER (place <= 1000) AS validated_rows,
    count(*) FILTER (place <= 1000 AND len(errors) = 0) AS valid_rows,
    100e0 * valid_rows / validated_rows AS success_rate
FROM (SELECT *, row_number() OVER (PARTITION BY entity, snapshot ORDER BY line_id) AS place FROM ({_ALL_ROWS}))
GROUP BY entity, snapshot
"""

DATE_RULE_VIOLATIONS = f"""
WITH dated AS (
    SELECT *, {parse_date("data_inicio_atividades")} AS opening, {parse_date("data_situacao_cadastral")} AS status
    FROM {raw("estabelecimento")})
SELECT * FROM (
    SELECT line_id,
        unnest([
            CASE WHEN data_inicio_atividades IS NOT NULL AND opening IS NULL THEN 'opening_not_a_date' END,
            CASE WHEN data_situacao_cadastral IS NOT NULL AND status IS NULL THEN 'status_not_a_date' END,
            CASE WHEN status < opening THEN 'status_before_opening' END,
            CASE WHEN strftime(opening, '%Y-%m') > snapshot THEN 'opening_after_snapshot' END]) AS rule,
        snapshot, {FULL_CNPJ} AS cnpj_completo
    FROM dated)
WHERE rule IS NOT NULL
"""
