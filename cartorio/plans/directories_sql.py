"""DuckDB SQL equivalents of the ``directories`` plans."""

from cartorio.plans.terms_sql import (
    COMPANIES,
    ESTABLISHMENTS,
    PARTNERS,
    CNPJ_ROOT,
    DEDUPLICATED_ESTABLISHMENTS,
    TAX_REGIMES,
    parse_date,
    holds,
    parse_integer,
    raw,
    latest_per_key,
    normalize_text,
    trim_whitespace,
)


def _regime_columns_sql(regime: str) -> str:
    return f"""
    CASE opcao_{regime} WHEN 'S' THEN 1 WHEN 'N' THEN 0 END AS optante_{regime},
    CASE opcao_{regime} WHEN 'S' THEN 'ATIVO' WHEN 'N' THEN 'INATIVO' ELSE 'INDEFINIDO' END AS status_{regime},
    status_{regime} = 'ATIVO' AND data_opcao_{regime} IS NOT NULL AND data_exclusao_{regime} IS NULL AS ativo_{regime},
    CASE WHEN status_{regime} <> 'ATIVO' THEN 'Não optante' WHEN ativo_{regime} THEN 'Ativo'
        WHEN data_exclusao_{regime} IS NOT NULL THEN 'Excluído'
        ELSE 'Optante (sem data de opção)' END AS situacao_{regime}"""


def _format_document_sql(document: str) -> str:
    formatted_cnpj = rf"regexp_replace({document}, '^(\d\d)(\d{{3}})(\d{{3}})(\d{{4}})(\d\d)$', '\1.\2.\3/\4-\5')"
    return rf"coalesce(regexp_replace({formatted_cnpj}, '^(\d{{3}})(\d{{3}})(\d{{3}})(\d\d)$', '\1.\2.\3-\4'), '')"


TAX_REGIME_STATUSES = f"""
SELECT line_id, snapshot, cnpj_basico, {_regime_columns_sql("simples")}, {_regime_columns_sql("mei")} FROM {TAX_REGIMES}
"""

ESTABLISHMENT_DIRECTORY = f"""
SELECT snapshot, cnpj_completo, {_format_document_sql("cnpj_completo")} AS numero_formatado, razao_social, nome_fantasia,
    CASE WHEN length(cep) = 8 THEN cep[1:5] || '-' || cep[6:8] ELSE '' END AS cep_formatado,
    {holds("matriz_filial = 1")} AS is_matriz, {holds("matriz_filial = 2")} AS is_filial,
    {holds("codigo_situacao = 2")} AS is_ativo
FROM {DEDUPLICATED_ESTABLISHMENTS} LEFT JOIN {latest_per_key(COMPANIES)} USING (snapshot, cnpj_basico)
"""

PARTNER_DIRECTORY = f"""
SELECT line_id, snapshot, cnpj_basico, nome_socio, {_format_document_sql("cnpj_cpf_socio")} AS documento_formatado,
    {_format_document_sql("representante_legal")} AS representante_formatado,
    {holds("identificador_socio IN (1, 2)")} AS is_pessoa_fisica,
    {holds("identificador_socio = 3")} AS is_pessoa_juridica,
    {holds("representante_legal <> '' AND nome_representante <> ''")} AS has_representante,
    coalesce(descricao, 'Não informado') AS descricao_qualificacao
FROM {PARTNERS} LEFT JOIN dominio ON tabela = 'qualificacao_socio' AND codigo = qualificacao_socio
"""

SECONDARY_ACTIVITIES = f"""
WITH items AS (
    SELECT line_id, snapshot, cnpj_completo, codigo_cnae AS main, unnest(string_split(cnae_secundaria, ',')) AS item,
        generate_subscripts(string_split(cnae_secundaria, ','), 1)::INTEGER AS position
    FROM {ESTABLISHMENTS})
SELECT line_id, position, snapshot, cnpj_completo, codigo_cnae, {holds("codigo_cnae = main")} AS is_main,
    id_secao, desc_subclasse
FROM (SELECT *, {parse_integer("item")} AS codigo_cnae FROM items) LEFT JOIN cnae ON id_subclasse = codigo_cnae
WHERE codigo_cnae IS NOT NULL
"""

COMPANY_OVERVIEW = f"""
WITH sites AS (
    SELECT snapshot, cnpj_basico, count(*) AS total, count(*) FILTER (codigo_situacao = 2) AS active,
        count(DISTINCT uf) AS state_count, min({parse_date("data_inicio_atividades")}) AS first_opened,
        min(cnpj_completo) FILTER (matriz_filial = 1) AS head_office
    FROM {DEDUPLICATED_ESTABLISHMENTS} GROUP BY snapshot, cnpj_basico),
people AS (
    SELECT snapshot, {CNPJ_ROOT} AS cnpj_basico,
        count(DISTINCT [{normalize_text("nome_socio")}, {trim_whitespace("cnpj_cpf_socio")}]) AS partner_count
    FROM {raw("socio")} GROUP BY 1, 2)
SELECT snapshot, cnpj_basico, razao_social, coalesce(total, 0) AS establishments,
    coalesce(active, 0) AS active_establishments, coalesce(state_count, 0) AS states, first_opened, head_office,
    coalesce(partner_count, 0) AS partners, opcao_simples
FROM {latest_per_key(COMPANIES)}
LEFT JOIN sites USING (snapshot, cnpj_basico)
LEFT JOIN people USING (snapshot, cnpj_basico)
LEFT JOIN {latest_per_key(TAX_REGIMES)} USING (snapshot, cnpj_basico)
"""
