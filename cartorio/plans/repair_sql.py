"""DuckDB SQL equivalents of the ``repair`` queries."""

from cartorio.layouts import LAYOUTS
from cartorio.plans.terms_sql import (
    parse_amount,
    extract_digits,
    document,
    fixed_width_digits,
    parse_integer,
    option,
    raw,
    normalize_text,
    trim_whitespace,
)
from cartorio.plans.validation_sql import with_errors_sql

_STRICT_ROOT = f"CASE WHEN {fixed_width_digits('cnpj_basico', 8)} >= '10000000' THEN {fixed_width_digits('cnpj_basico', 8)} END AS cnpj_basico"


def _kept(entity: str, corrections: str) -> str:
    """Build a subquery for rows that are already valid or pass after correction, with fields still as strings."""
    blanks_to_null = ", ".join(
        f"CASE WHEN {trim_whitespace(field)} <> '' THEN {field} END AS {field}"
        for field in LAYOUTS[entity]
    )
    return f"""(
        WITH judged AS {with_errors_sql(entity, raw(entity))},
        corrected AS (
            SELECT line_id, snapshot, {blanks_to_null}
            FROM (SELECT * REPLACE ({corrections}) FROM judged WHERE len(errors) > 0))
        SELECT * EXCLUDE (errors), 'valid' AS row_status FROM judged WHERE len(errors) = 0
        UNION ALL SELECT * EXCLUDE (errors), 'corrected' FROM {with_errors_sql(entity, "corrected")} WHERE len(errors) = 0)"""


def _cast_integers_sql(*fields: str, sql_type: str = "INTEGER") -> str:
    return ", ".join(f"{parse_integer(field, sql_type)} AS {field}" for field in fields)


_TYPED_ROOT = _cast_integers_sql("cnpj_basico", sql_type="BIGINT")
_NORMALIZED_NAMES = f"{normalize_text('nome_socio')} AS nome_socio, {normalize_text('nome_representante')} AS nome_representante"

_COMPANY_CORRECTIONS = f"""{fixed_width_digits("cnpj_basico", 8)} AS cnpj_basico, {normalize_text("razao_social")} AS razao_social,
    CASE WHEN {parse_amount("capital_social")} IS NOT NULL THEN replace(capital_social, '-', '') END AS capital_social"""

REPAIRED_COMPANIES = f"""
SELECT * REPLACE ({_TYPED_ROOT}, {_cast_integers_sql("natureza_juridica", "qualificacao_responsavel", "porte_empresa")},
    {normalize_text("razao_social")} AS razao_social, {parse_amount("capital_social")} AS capital_social)
FROM {_kept("empresa", _COMPANY_CORRECTIONS)}
"""

_ESTABLISHMENT_CORRECTIONS = f"""{_STRICT_ROOT}, {fixed_width_digits("cnpj_ordem", 4)} AS cnpj_ordem,
    {fixed_width_digits("cnpj_dv", 2)} AS cnpj_dv, {fixed_width_digits("cep", 8)} AS cep, left({normalize_text("uf")}, 2) AS uf,
    {normalize_text("nome_fantasia")} AS nome_fantasia"""

REPAIRED_ESTABLISHMENTS = f"""
SELECT line_id, snapshot, {_TYPED_ROOT}, cnpj_ordem, cnpj_dv, {_cast_integers_sql("matriz_filial")}, nome_fantasia,
    {_cast_integers_sql("codigo_situacao", "codigo_motivo", "codigo_cnae")}, uf, {_cast_integers_sql("codigo_municipio")}, cep, row_status
FROM {_kept("estabelecimento", _ESTABLISHMENT_CORRECTIONS)}
"""

_TAX_REGIME_CORRECTIONS = f"""{_STRICT_ROOT}, {option("opcao_simples")} AS opcao_simples,
    {option("opcao_mei")} AS opcao_mei"""

REPAIRED_TAX_REGIMES = (
    f"SELECT * REPLACE ({_TYPED_ROOT}) FROM {_kept('simples', _TAX_REGIME_CORRECTIONS)}"
)

_PARTNER_CORRECTIONS = f"""{_STRICT_ROOT}, {fixed_width_digits("representante_legal", 11)} AS representante_legal,
    {document("cnpj_cpf_socio")} AS cnpj_cpf_socio, {_NORMALIZED_NAMES}"""

REPAIRED_PARTNERS = f"""
SELECT * REPLACE ({_TYPED_ROOT}, {_NORMALIZED_NAMES}, {extract_digits("representante_legal")} AS representante_legal,
    {_cast_integers_sql("identificador_socio", "qualificacao_socio", "qualificacao_representante_legal", sql_type="BIGINT")})
FROM {_kept("socio", _PARTNER_CORRECTIONS)}
"""

_REPAIRED_BY_ENTITY = {
    "empresa": REPAIRED_COMPANIES,
    "estabelecimento": REPAIRED_ESTABLISHMENTS,
    "simples": REPAIRED_TAX_REGIMES,
    "socio": REPAIRED_PARTNERS,
}

REPAIR_COUNTS = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, t.snapshot, count(*) AS original_rows, count(row_status) AS cleaned_rows,
        count(*) FILTER (row_status = 'corrected') AS corrected_rows, original_rows - cleaned_rows AS removed_rows,
        100e0 * corrected_rows / original_rows AS correction_rate, 100e0 * cleaned_rows / original_rows AS success_rate
    FROM {entity} t LEFT JOIN ({repaired_sql}) USING (line_id) GROUP BY t.snapshot"""
    for entity, repaired_sql in _REPAIRED_BY_ENTITY.items()
)
