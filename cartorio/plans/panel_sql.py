"""DuckDB SQL equivalents of the ``panel`` queries."""

from cartorio.plans.code_profiles_sql import ACTIVITY_CATEGORY
from cartorio.plans.terms_sql import (
    COMPANIES,
    ESTABLISHMENTS,
    STATES,
    TAX_REGIMES,
    holds,
)


def _option_label_sql(field: str) -> str:
    return f"""CASE WHEN s.line_id IS NULL THEN NULL WHEN s.{field} = 'S' THEN 'Sim' WHEN s.{field} = 'N' THEN 'Não'
        ELSE 'Não informado' END AS {field}"""


def _regime_status_sql(regime: str) -> str:
    return f"""CASE WHEN opcao_{regime} IS DISTINCT FROM 'S' THEN 'Não optante'
        WHEN data_exclusao_{regime} IS NULL THEN 'Ativo' ELSE 'Excluído' END AS situacao_{regime}"""


_JOINED = f"""{ESTABLISHMENTS} e
    JOIN {COMPANIES} c USING (snapshot, cnpj_basico)
    LEFT JOIN {TAX_REGIMES} s USING (snapshot, cnpj_basico)"""

_PANEL_WITHOUT_LOCATION = f"""(
    SELECT snapshot, cnpj_basico, matriz_filial,
        CASE matriz_filial WHEN 1 THEN 'Matriz' WHEN 2 THEN 'Filial' ELSE 'Não informado' END
            AS descricao_matriz_filial,
        codigo_situacao,
        CASE codigo_situacao WHEN 1 THEN 'Nula' WHEN 2 THEN 'Ativa' WHEN 3 THEN 'Suspensa' WHEN 4 THEN 'Inapta'
            WHEN 8 THEN 'Baixada' ELSE 'Não informado' END AS descricao_situacao,
        tipo_situacao_cadastral,
        CASE tipo_situacao_cadastral WHEN 1 THEN 'Ativa' WHEN 2 THEN 'Baixa Voluntária' WHEN 3 THEN 'Outras Baixas'
            ELSE 'Outras Situações' END AS descricao_tipo_situacao,
        codigo_motivo, coalesce(reason.descricao, 'Não informado') AS descricao_motivo,
        data_situacao_cadastral, data_inicio_atividades, codigo_cnae,
        natureza_juridica, coalesce(form.descricao, 'Não informado') AS descricao_natureza_juridica,
        porte_empresa,
        coalesce(['Micro', 'Pequena', 'Média', 'Grande', 'Demais'][porte_empresa], 'Não informado') AS descricao_porte,
        {_option_label_sql("opcao_simples")}, data_opcao_simples, data_exclusao_simples,
        {_option_label_sql("opcao_mei")}, data_opcao_mei, data_exclusao_mei,
        codigo_municipio, e.uf AS own_state
    FROM {_JOINED}
    LEFT JOIN dominio reason ON reason.tabela = 'motivo' AND reason.codigo = codigo_motivo
    LEFT JOIN dominio form ON form.tabela = 'natureza_juridica' AND form.codigo = natureza_juridica)"""

_PANEL_WITH_LOCATION = f"""(
    SELECT p.* EXCLUDE (codigo_municipio), m.codigo AS codigo_ibge, m.nome AS nome_municipio, m.uf, m.sigla_uf
    FROM {_PANEL_WITHOUT_LOCATION} p LEFT JOIN municipio m ON m.cod_mn_dados_abertos = p.codigo_municipio)"""

PANEL = f"SELECT * EXCLUDE (own_state) FROM {_PANEL_WITH_LOCATION}"

PANEL_WITH_BUILT_IN_LABELS = f"""
SELECT * EXCLUDE (own_state, codigo_municipio) REPLACE (
    CASE codigo_motivo WHEN 1 THEN 'Extinção por Encerramento' WHEN 2 THEN 'Incorporação' WHEN 3 THEN 'Fusão'
        WHEN 4 THEN 'Cisão' WHEN 5 THEN 'Encerramento de Falência' WHEN 6 THEN 'Encerramento de Liquidação'
        WHEN 7 THEN 'Cancelamento de Baixa' ELSE 'Não informado' END AS descricao_motivo,
    CASE natureza_juridica WHEN 1 THEN 'Administração Pública' WHEN 2 THEN 'Entidade Empresarial'
        WHEN 3 THEN 'Entidade sem Fins Lucrativos' WHEN 4 THEN 'Pessoa Física'
        WHEN 5 THEN 'Organização Internacional' ELSE 'Não informado' END AS descricao_natureza_juridica)
FROM {_PANEL_WITHOUT_LOCATION}
"""

PANEL_EXTRACTS = f"""
WITH domestic AS (
    SELECT * EXCLUDE (own_state), coalesce(sigla_uf, own_state) AS place
    FROM {_PANEL_WITH_LOCATION} WHERE own_state IS DISTINCT FROM 'EX')
SELECT * EXCLUDE (place) FROM (
    SELECT 'sp_simples_ativo' AS extract_name, * FROM domestic
    WHERE place = 'SP' AND codigo_situacao = 2 AND opcao_simples = 'Sim' AND data_exclusao_simples IS NULL
    UNION ALL SELECT 'rj_todos', * FROM domestic WHERE place = 'RJ'
    UNION ALL SELECT 'mg_nao_optantes', * FROM domestic
    WHERE place = 'MG' AND codigo_situacao = 2 AND opcao_simples IS DISTINCT FROM 'Sim'
    UNION ALL SELECT 'baixadas', * FROM domestic WHERE codigo_situacao = 8)
"""

PANEL_GROWTH = f"""
SELECT snapshot, count(*) AS panel_rows, count(DISTINCT cnpj_basico) AS companies,
    count(*) FILTER (codigo_situacao = 2) AS active_rows,
    (sum(count(*)) OVER (ORDER BY snapshot))::BIGINT AS table_rows
FROM ({PANEL}) GROUP BY snapshot
"""

PANEL_DISTRIBUTION = f"""
SELECT snapshot, dimension, coalesce(value, 'Não informado') AS label, count(*) AS row_count,
    100e0 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot, dimension) AS pct,
    (row_number() OVER (PARTITION BY snapshot, dimension ORDER BY count(*) DESC, label))::INTEGER AS position
FROM (
    SELECT snapshot,
        unnest(['opcao_simples', 'opcao_mei', 'descricao_matriz_filial', 'descricao_situacao', 'descricao_porte'])
            AS dimension,
        unnest([opcao_simples, opcao_mei, descricao_matriz_filial, descricao_situacao, descricao_porte]) AS value
    FROM ({PANEL}))
GROUP BY snapshot, dimension, label
"""

TOP_STATES = f"""
SELECT snapshot, (row_number() OVER (PARTITION BY snapshot ORDER BY row_count DESC, sigla_uf))::INTEGER AS position,
    sigla_uf, row_count, pct
FROM (
    SELECT snapshot, sigla_uf, count(*) AS row_count,
        100e0 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot) AS pct
    FROM ({PANEL}) GROUP BY snapshot, sigla_uf)
WHERE sigla_uf IS NOT NULL QUALIFY position <= 10
"""

STATUS_SUMMARY = f"""
SELECT e.line_id, snapshot, cnpj_basico,
    CASE matriz_filial WHEN 1 THEN 'Matriz' WHEN 2 THEN 'Filial' ELSE 'Indefinido' END AS tipo_estabelecimento,
    {holds("codigo_situacao = 2")} AS estabelecimento_ativo, {_regime_status_sql("simples")}, {_regime_status_sql("mei")},
    natureza_juridica, porte_empresa,
    {holds("porte_empresa = 1")} AS is_microempresa, {holds("porte_empresa = 2")} AS is_pequena_empresa
FROM {_JOINED}
"""

PANEL_VIOLATIONS = f"""
SELECT snapshot, field, count(*) AS checked_rows, count(*) FILTER (NOT passes) AS violations
FROM (
    SELECT snapshot,
        unnest(['cnpj_basico', 'codigo_situacao', 'tipo_situacao_cadastral', 'natureza_juridica', 'sigla_uf']) AS field,
        unnest([cnpj_basico BETWEEN 10000000 AND 99999999, codigo_situacao BETWEEN 1 AND 8,
            tipo_situacao_cadastral BETWEEN 1 AND 3, natureza_juridica BETWEEN 1 AND 9999,
            upper(sigla_uf) IN ({STATES})]) AS passes
    FROM ({PANEL}))
GROUP BY snapshot, field
"""

FIRST_PANEL_ERRORS = f"""
SELECT snapshot,
    CASE WHEN cnpj_basico < 10000000 THEN 'cnpj_basico'
        WHEN natureza_juridica NOT BETWEEN 1 AND 9999 THEN 'natureza_juridica' END AS error,
    count(*) AS row_count
FROM ({PANEL}) GROUP BY ALL
"""

PANEL_WITH_ACTIVITIES = f"""
SELECT p.*, coalesce(desc_subclasse, 'Não informado') AS descricao_cnae, {ACTIVITY_CATEGORY} AS categoria_cnae
FROM ({PANEL}) p LEFT JOIN cnae ON id_subclasse = codigo_cnae
"""
