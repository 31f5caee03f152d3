"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from cartorio.plans.terms_sql import (
    COMPANIES,
    ESTABLISHMENTS,
    PARTNERS,
    TAX_REGIMES,
    parse_date,
    extract_digits,
    parse_integer,
    zero_pad,
    raw,
    normalize_text,
    null_outside_range,
)

CLEANED_COMPANIES = f"SELECT * FROM {COMPANIES}"
CLEANED_ESTABLISHMENTS = f"SELECT * FROM {ESTABLISHMENTS}"
CLEANED_TAX_REGIMES = f"SELECT * FROM {TAX_REGIMES}"
CLEANED_PARTNERS = f"SELECT * FROM {PARTNERS}"

PRIVATE_COMPANIES = (
    f"SELECT * FROM {COMPANIES} WHERE natureza_juridica BETWEEN 2000 AND 2999"
)

STATE_SUBSET_COUNTS = f"""
SELECT snapshot, uf, 'uf_' || lower(uf) AS subfolder, count(*) AS row_count,
    count(DISTINCT cnpj_completo) AS establishments, count(*) FILTER (codigo_situacao = 2) AS active_rows
FROM {ESTABLISHMENTS} WHERE uf IS NOT NULL GROUP BY snapshot, uf
"""

CATALOG_COUNTS = f"""
SELECT 'empresa' AS table_name, count(*) AS row_count, count(DISTINCT cnpj_basico) AS distinct_keys FROM {COMPANIES}
UNION ALL SELECT 'estabelecimento', count(*), count(DISTINCT cnpj_basico) FROM {ESTABLISHMENTS}
UNION ALL SELECT 'simples', count(*), count(DISTINCT cnpj_basico) FROM {TAX_REGIMES}
UNION ALL SELECT 'socio', count(*), count(DISTINCT cnpj_basico) FROM {PARTNERS}
UNION ALL SELECT 'municipio', count(*), count(DISTINCT codigo) FROM municipio
UNION ALL SELECT 'cnae', count(*), count(DISTINCT id_subclasse) FROM cnae
UNION ALL SELECT tabela, count(codigo), count(DISTINCT codigo)
    FROM (VALUES ('motivo'), ('natureza_juridica'), ('qualificacao_socio')) lists(tabela)
    LEFT JOIN dominio USING (tabela) GROUP BY tabela
"""

TRANSFORMED_COMPANIES = f"""
SELECT line_id, snapshot,
    {null_outside_range(f"try_cast({extract_digits('cnpj_basico')} AS BIGINT)", 10000000, 99999999)} AS cnpj_basico,
    nullif({normalize_text("razao_social")}, '') AS razao_social,
    {null_outside_range(parse_integer("natureza_juridica"), 1, 9999)} AS natureza_juridica,
    {null_outside_range(parse_integer("porte_empresa"), 1, 5)} AS porte_empresa,
    nullif({normalize_text("ente_federativo_responsavel")}, '') AS ente_federativo_responsavel
FROM {raw("empresa")}
"""

NORMALIZED_DATES = f"""
SELECT *, {parse_date("data_inicio_atividades")} AS opened_on, {parse_date("data_situacao_cadastral")} AS status_on
FROM (
    SELECT line_id, snapshot,
        nullif({zero_pad(extract_digits("data_inicio_atividades"), 8)}, '00000000') AS data_inicio_atividades,
        nullif({zero_pad(extract_digits("data_situacao_cadastral"), 8)}, '00000000') AS data_situacao_cadastral
    FROM {raw("estabelecimento")})
"""
