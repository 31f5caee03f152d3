"""Shared DuckDB SQL fragments for the registry: field parsers and cleaned tables.

These deliberately share only the layouts with the Spark code, so they can serve as an independent test oracle.
"""

from cartorio.layouts import LAYOUTS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

STATE_NUMBERS = """(VALUES
    (11, 'RO'), (12, 'AC'), (13, 'AM'), (14, 'RR'), (15, 'PA'), (16, 'AP'), (17, 'TO'), (21, 'MA'), (22, 'PI'),
    (23, 'CE'), (24, 'RN'), (25, 'PB'), (26, 'PE'), (27, 'AL'), (28, 'SE'), (29, 'BA'), (31, 'MG'), (32, 'ES'),
    (33, 'RJ'), (35, 'SP'), (41, 'PR'), (42, 'SC'), (43, 'RS'), (50, 'MS'), (51, 'MT'), (52, 'GO'), (53, 'DF')
) states(state_number, letters)"""
STATES = """
    'RO', 'AC', 'AM', 'RR', 'PA', 'AP', 'TO', 'MA', 'PI', 'CE', 'RN', 'PB', 'PE', 'AL', 'SE', 'BA', 'MG', 'ES', 'RJ',
    'SP', 'PR', 'SC', 'RS', 'MS', 'MT', 'GO', 'DF'"""


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    return f"upper({trim_whitespace(expr)})"


def extract_digits(expr: str) -> str:
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def is_all_digits(expr: str) -> str:
    return f"regexp_full_match({expr}, '[0-9]+')"


def zero_pad(expr: str, width: int) -> str:
    return f"(repeat('0', {width} - length({expr})) || {expr})"


def fixed_width_digits(expr: str, width: int) -> str:
    return f"left({zero_pad(extract_digits(expr), width)}, {width})"


def parse_integer(expr: str, sql_type: str = "INTEGER") -> str:
    trimmed = trim_whitespace(f"""trim({expr}, '"')""")
    return f"try_cast(regexp_extract({trimmed}, '^[+-]?[0-9]+$') AS {sql_type})"


def null_outside_range(expr: str, low: int, high: int) -> str:
    return f"CASE WHEN {expr} BETWEEN {low} AND {high} THEN {expr} END"


def parse_amount(expr: str) -> str:
    cleaned = f"regexp_replace(regexp_replace({expr}, '[^0-9.,]', '', 'g'), ',', '.')"
    return f"CASE WHEN regexp_full_match({cleaned}, '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN {cleaned}::DOUBLE END"


def option(expr: str) -> str:
    return f"""CASE WHEN {normalize_text(expr)} IN ('S', 'SIM', 'YES', '1', 'TRUE', 'VERDADEIRO') THEN 'S'
        WHEN {normalize_text(expr)} IN ('N', 'NAO', 'NÃO', 'NO', '0', 'FALSE', 'FALSO') THEN 'N' END"""


def parse_date(expr: str) -> str:
    trimmed = trim_whitespace(expr)
    return f"""CASE WHEN regexp_full_match({trimmed}, '[0-9]{{8}}') AND {trimmed} >= '1900'
        THEN try_strptime({trimmed}, '%Y%m%d')::DATE END"""


def document(expr: str) -> str:
    return f"CASE WHEN length({extract_digits(expr)}) <= 11 THEN {fixed_width_digits(expr, 11)} ELSE {fixed_width_digits(expr, 14)} END"


def holds(condition: str) -> str:
    return f"coalesce({condition}, false)"


def raw(entity: str) -> str:
    """Return a subquery for a registry table with missing-value placeholders converted to null."""
    fields = ", ".join(
        f"CASE WHEN t.{field} NOT IN ('', 'NULL', 'null', '00000000') THEN t.{field} END AS {field}"
        for field in LAYOUTS[entity]
    )
    return f"(SELECT line_id, snapshot, {fields} FROM {entity} t)"


def latest_per_key(table: str, key: str = "cnpj_basico") -> str:
    return f"""(SELECT * FROM {table} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY snapshot, {key} ORDER BY line_id DESC) = 1)"""


def _clean_name_sql(field: str) -> str:
    return f"CASE WHEN NOT {is_all_digits(normalize_text(field))} THEN {normalize_text(field)} END AS {field}"


def _clean_role_sql(field: str) -> str:
    return f"nullif(nullif({parse_integer(field, 'BIGINT')}, 0), 99) AS {field}"


CNPJ_ROOT = null_outside_range(parse_integer("cnpj_basico", "BIGINT"), 1, 99999999)
FULL_CNPJ = f"lpad(({CNPJ_ROOT})::TEXT, 8, '0') || {zero_pad(extract_digits('cnpj_ordem'), 4)} || {zero_pad(extract_digits('cnpj_dv'), 2)}"

COMPANIES = f"""(
    SELECT line_id, snapshot, {CNPJ_ROOT} AS cnpj_basico,
        {normalize_text("regexp_replace(r.razao_social, '[0-9]{11}', '', 'g')")} AS razao_social,
        {parse_integer("natureza_juridica")} AS natureza_juridica,
        {parse_integer("qualificacao_responsavel")} AS qualificacao_responsavel,
        {parse_amount("capital_social")} AS capital_social,
        {null_outside_range(parse_integer("porte_empresa"), 1, 5)} AS porte_empresa,
        {normalize_text("ente_federativo_responsavel")} AS ente_federativo_responsavel,
        nullif(person, repeat(person[1], 11)) AS cpf_extraido
    FROM (SELECT *, regexp_extract(razao_social, '[0-9]{{11}}') AS person FROM {raw("empresa")}) r)"""

ESTABLISHMENTS = f"""(
    SELECT *, CASE WHEN codigo_situacao = 2 AND codigo_motivo = 0 THEN 1
        WHEN codigo_situacao = 8 AND codigo_motivo = 1 THEN 2
        WHEN codigo_situacao = 8 AND codigo_motivo IS NOT NULL THEN 3 ELSE 0 END AS tipo_situacao_cadastral
    FROM (
        SELECT line_id, snapshot, {CNPJ_ROOT} AS cnpj_basico,
            {null_outside_range(parse_integer("matriz_filial"), 1, 2)} AS matriz_filial,
            CASE WHEN length({normalize_text("nome_fantasia")}) >= 3 AND NOT regexp_full_match(nome_fantasia, '([0-9]|{WHITESPACE_PATTERN})*')
                THEN {normalize_text("nome_fantasia")} END AS nome_fantasia,
            {null_outside_range(parse_integer("codigo_situacao"), 1, 99)} AS codigo_situacao,
            data_situacao_cadastral,
            {parse_integer("codigo_motivo")} AS codigo_motivo,
            {normalize_text("nome_cidade_exterior")} AS nome_cidade_exterior,
            data_inicio_atividades,
            {parse_integer("codigo_cnae")} AS codigo_cnae,
            cnae_secundaria,
            CASE WHEN {normalize_text("uf")} IN ({STATES}, 'EX') THEN {normalize_text("uf")} END AS uf,
            {parse_integer("codigo_municipio")} AS codigo_municipio,
            nullif(nullif({zero_pad(extract_digits("cep"), 8)}, '00000000'), '99999999') AS cep,
            {FULL_CNPJ} AS cnpj_completo
        FROM {raw("estabelecimento")}))"""

TAX_REGIMES = f"""(
    SELECT * REPLACE ({CNPJ_ROOT} AS cnpj_basico, {option("opcao_simples")} AS opcao_simples,
        {option("opcao_mei")} AS opcao_mei)
    FROM {raw("simples")})"""

PARTNERS = f"""(
    SELECT * REPLACE ({CNPJ_ROOT} AS cnpj_basico,
        {parse_integer("identificador_socio", "BIGINT")} AS identificador_socio,
        {_clean_name_sql("nome_socio")}, {_clean_name_sql("nome_representante")}, {_clean_name_sql("pais")},
        {_clean_role_sql("qualificacao_socio")}, {_clean_role_sql("qualificacao_representante_legal")},
        {document("cnpj_cpf_socio")} AS cnpj_cpf_socio,
        CASE WHEN length({extract_digits("representante_legal")}) = 11
            THEN nullif({extract_digits("representante_legal")}, '00000000000') END AS representante_legal)
    FROM {raw("socio")})"""

DEDUPLICATED_ESTABLISHMENTS = latest_per_key(ESTABLISHMENTS, "cnpj_completo")

CURRENT_FILES = """(
    SELECT file_id, folder, name, size, mtime,
        regexp_full_match(folder, '[0-9]{4}-[0-9]{2}') AS in_month_folder,
        CASE WHEN name LIKE 'Empr%.zip' THEN 'empresa' WHEN name LIKE 'Estabele%.zip' THEN 'estabelecimento'
            WHEN name LIKE 'Simples%.zip' THEN 'simples' WHEN name LIKE 'Socio%.zip' THEN 'socio' END AS entity
    FROM landing_files
    QUALIFY row_number() OVER (PARTITION BY folder, name ORDER BY mtime DESC, file_id DESC) = 1)"""

FAILURES = """(
    SELECT DISTINCT *,
        CASE WHEN failure_type IN ('disk_space', 'permissions') THEN 1
            WHEN failure_type IN ('memory', 'system_resource') THEN 2
            WHEN failure_type = 'processing_failure' THEN 3
            WHEN failure_type = 'download_failure' THEN 15 ELSE 5 END AS threshold
    FROM failure_events)"""
