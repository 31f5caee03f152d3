"""DuckDB SQL equivalents of the ``record_checks`` queries."""

from cartorio.plans.terms_sql import (
    ESTABLISHMENTS,
    FULL_CNPJ,
    CNPJ_ROOT,
    STATE_NUMBERS,
    STATES,
    parse_amount,
    extract_digits,
    holds,
    parse_integer,
    is_all_digits,
    raw,
    trim_whitespace,
)

_PARSED_ROOT = parse_integer("cnpj_basico", "BIGINT")


def _check_digit_matches_sql(column: str, num_digits: int, cycle_length: int) -> str:
    """Build a modulo-11 check. Weights increase from 2, right to left, and reset every ``cycle_length`` digits."""
    terms = (
        f"try_cast({column}[{num_digits - i}] AS INTEGER) * {2 + i % cycle_length}"
        for i in range(num_digits)
    )
    remainder = f"({' + '.join(terms)}) % 11"
    return f"(try_cast({column}[{num_digits + 1}] AS INTEGER) = if({remainder} < 2, 0, 11 - {remainder}))"


def _is_valid_document_sql(column: str, length: int) -> str:
    cycle_length = 8 if length == 14 else length
    return f"""(regexp_full_match({column}, '[0-9]{{{length}}}') AND {column} <> repeat({column}[1], {length})
        AND {_check_digit_matches_sql(column, length - 2, cycle_length)} AND {_check_digit_matches_sql(column, length - 1, cycle_length)})"""


def _failed_rules_sql(rules: dict[str, str]) -> str:
    """Build an expression that emits one ``rule`` row per false or null condition."""
    cases = ", ".join(
        f"CASE WHEN NOT {holds(condition)} THEN '{rule}' END"
        for rule, condition in rules.items()
    )
    return f"unnest([r FOR r IN [{cases}] IF r IS NOT NULL]) AS rule"


_ROOT_ERRORS = f"""WHEN coalesce({_PARSED_ROOT}, 0) = 0 THEN 'root_missing'
    WHEN {_PARSED_ROOT} NOT BETWEEN 10000000 AND 99999999 THEN 'root_range'"""

FIRST_COMPANY_ERRORS = f"""
SELECT 'empresa' AS entity, line_id, snapshot,
    CASE {_ROOT_ERRORS}
        WHEN coalesce({trim_whitespace("razao_social")}, '') = '' THEN 'name_missing'
        WHEN {is_all_digits(trim_whitespace("razao_social"))} THEN 'name_numeric'
        WHEN {trim_whitespace("capital_social")} LIKE '-%' AND {parse_amount("capital_social")} > 0 THEN 'capital_negative'
        WHEN {parse_integer("porte_empresa")} NOT BETWEEN 1 AND 5 THEN 'size_range' END AS error
FROM {raw("empresa")}
UNION ALL
SELECT 'simples', line_id, snapshot,
    CASE {_ROOT_ERRORS}
        WHEN opcao_simples NOT IN ('S', 'N') THEN 'opcao_simples' WHEN opcao_mei NOT IN ('S', 'N') THEN 'opcao_mei' END
FROM {raw("simples")}
"""

FIRST_ESTABLISHMENT_ERRORS = f"""
SELECT line_id, snapshot, cnpj_completo,
    CASE WHEN {CNPJ_ROOT} IS NULL THEN 'root'
        WHEN length(cnpj_completo) <> 14 THEN 'number_length'
        WHEN cnpj_completo = repeat(cnpj_completo[1], 14) THEN 'number_repeated'
        WHEN NOT {_check_digit_matches_sql("cnpj_completo", 12, 8)} THEN 'first_check_digit'
        WHEN NOT {_check_digit_matches_sql("cnpj_completo", 13, 8)} THEN 'second_check_digit'
        WHEN uf NOT IN ({STATES}, 'EX') THEN 'uf'
        WHEN NOT regexp_full_match(cep, '[0-9]{{8}}') THEN 'cep'
        WHEN {parse_integer("matriz_filial")} NOT IN (1, 2) THEN 'matriz_filial' END AS error
FROM (SELECT *, {FULL_CNPJ} AS cnpj_completo FROM {raw("estabelecimento")})
"""

FIRST_PARTNER_ERRORS = f"""
SELECT line_id, snapshot,
    CASE WHEN coalesce({_PARSED_ROOT}, 0) NOT BETWEEN 10000000 AND 99999999 THEN 'root'
        WHEN NOT ({_is_valid_document_sql("cnpj_cpf_socio", 11)} OR {_is_valid_document_sql("cnpj_cpf_socio", 14)}) THEN 'document'
        WHEN NOT {_is_valid_document_sql("representante_legal", 11)} THEN 'representative'
        WHEN {parse_integer("identificador_socio", "BIGINT")} NOT BETWEEN 1 AND 9 THEN 'identificador'
        WHEN {is_all_digits(trim_whitespace("nome_socio"))} OR {is_all_digits(trim_whitespace("nome_representante"))} THEN 'name'
    END AS error
FROM {raw("socio")}
"""

PARTNER_DOCUMENTS = f"""
SELECT *, {_is_valid_document_sql("document", 11)} OR {_is_valid_document_sql("document", 14)} AS is_valid
FROM (
    SELECT line_id, snapshot,
        CASE WHEN cnpj_cpf_socio IS NULL THEN 'missing' WHEN contains(cnpj_cpf_socio, '*') THEN 'masked'
            WHEN length({extract_digits("cnpj_cpf_socio")}) = 11 THEN 'person'
            WHEN length({extract_digits("cnpj_cpf_socio")}) = 14 THEN 'company' ELSE 'other' END AS kind,
        CASE WHEN kind IN ('person', 'company') THEN {extract_digits("cnpj_cpf_socio")} END AS document
    FROM {raw("socio")})
"""

_MUNICIPALITY_RULES = {
    "code": "codigo BETWEEN 1000000 AND 9999999",
    "name": f"length({trim_whitespace('nome')}) >= 2",
    "state_number": "letters IS NOT NULL",
    "state_letters": f"sigla_uf IN ({STATES})",
    "state_mismatch": "letters IS NULL OR letters = sigla_uf",
}

MUNICIPALITY_VIOLATIONS = f"""
SELECT codigo, rule, count(line_id) AS affected_rows
FROM (
    SELECT codigo, cod_mn_dados_abertos, {_failed_rules_sql(_MUNICIPALITY_RULES)}
    FROM municipio LEFT JOIN {STATE_NUMBERS} ON state_number = uf)
LEFT JOIN {ESTABLISHMENTS} ON codigo_municipio = cod_mn_dados_abertos
GROUP BY codigo, rule
"""

_HAS_MISSING_ID = "id_divisao IS NULL OR id_grupo IS NULL OR id_classe IS NULL"
_ACTIVITY_RULES = {
    "secao": "regexp_full_match(upper(id_secao), '[A-U]')",
    "divisao": "id_divisao BETWEEN 1 AND 99",
    "grupo": "id_grupo BETWEEN 10 AND 999",
    "classe": "id_classe BETWEEN 1000 AND 9999",
    "subclasse": "id_subclasse BETWEEN 100000 AND 9999999",
    "descricao": " AND ".join(
        f"length({trim_whitespace('desc_' + level)}) >= 3"
        for level in ("secao", "divisao", "grupo", "classe", "subclasse")
    ),
    "classe_prefix": f"{_HAS_MISSING_ID} OR starts_with(id_classe::TEXT, id_grupo::TEXT)",
    "subclasse_prefix": f"{_HAS_MISSING_ID} OR starts_with(id_subclasse::TEXT, id_classe::TEXT)",
}
_LIST_RULES = {
    "codigo": """codigo BETWEEN 0
        AND CASE tabela WHEN 'natureza_juridica' THEN 9999 WHEN 'qualificacao_socio' THEN 99 ELSE codigo END""",
    "descricao": f"""length({trim_whitespace("descricao")})
        >= CASE WHEN tabela = 'motivo' THEN 3 WHEN codigo = 0 THEN 0 ELSE 1 END""",
}

CODE_TABLE_VIOLATIONS = f"""
SELECT 'cnae' AS table_name, id_subclasse AS code, {_failed_rules_sql(_ACTIVITY_RULES)} FROM cnae
UNION ALL
SELECT tabela, codigo, {_failed_rules_sql(_LIST_RULES)}
FROM dominio WHERE tabela IN ('motivo', 'natureza_juridica', 'qualificacao_socio')
"""
