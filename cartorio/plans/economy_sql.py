"""DuckDB SQL equivalents of the ``economy`` plans."""

from cartorio.plans.terms_sql import (
    COMPANIES,
    DEDUPLICATED_ESTABLISHMENTS,
    TAX_REGIMES,
    parse_date,
    latest_per_key,
)

_ESTABLISHMENT_LIFECYCLES = f"""(
    SELECT *, {parse_date("data_inicio_atividades")} AS opening,
        if(codigo_situacao = 8, {parse_date("data_situacao_cadastral")}, NULL) AS closure
    FROM {DEDUPLICATED_ESTABLISHMENTS})"""

OPENINGS_AND_CLOSURES = f"""
SELECT snapshot, state AS uf, strftime(day, '%Y-%m') AS year_month, count(*) FILTER (step = 1) AS opened,
    count(*) FILTER (step = -1) AS closed,
    (sum(sum(step)) OVER (PARTITION BY snapshot, state ORDER BY year_month))::BIGINT AS stock
FROM (
    SELECT snapshot, coalesce(uf, 'unknown') AS state, unnest([opening, closure]) AS day, unnest([1, -1]) AS step
    FROM {_ESTABLISHMENT_LIFECYCLES})
WHERE day IS NOT NULL GROUP BY snapshot, state, year_month
"""

COHORT_SURVIVAL = f"""
SELECT snapshot, year(opening)::INTEGER AS opening_year, coalesce(porte_empresa, 0) AS porte_empresa,
    count(*) AS establishments, 100e0 * count(*) FILTER (codigo_situacao = 2) / count(*) AS active_pct,
    count(lifetime) AS closed, count(*) FILTER (lifetime <= 365) AS closed_first_year,
    median(lifetime::DOUBLE) AS median_days
FROM (SELECT *, if(closure >= opening, closure - opening, NULL) AS lifetime FROM {_ESTABLISHMENT_LIFECYCLES} WHERE opening IS NOT NULL)
LEFT JOIN {latest_per_key(COMPANIES)} USING (snapshot, cnpj_basico) GROUP BY 1, 2, 3
"""

SECTOR_ROLLUP = f"""
SELECT snapshot, ['divisao', 'secao', 'total'][1 + grouping(section) + grouping(division)] AS level,
    coalesce(section, '*') AS secao, coalesce(division, 0) AS divisao, count(*) AS establishments,
    count(DISTINCT cnpj_basico) AS companies,
    count(DISTINCT cnpj_basico) FILTER (opcao_simples = 'S') AS simples_companies,
    count(DISTINCT cnpj_basico) FILTER (opcao_mei = 'S') AS mei_companies
FROM (
    SELECT *, coalesce(upper(id_secao), '?') AS section, coalesce(id_divisao, -1) AS division
    FROM {DEDUPLICATED_ESTABLISHMENTS} LEFT JOIN cnae ON id_subclasse = codigo_cnae WHERE codigo_situacao = 2)
LEFT JOIN {latest_per_key(TAX_REGIMES)} USING (snapshot, cnpj_basico) GROUP BY snapshot, ROLLUP (section, division)
"""

TOP_LOCAL_ACTIVITIES = f"""
SELECT snapshot, codigo_municipio,
    (row_number() OVER (PARTITION BY snapshot, codigo_municipio ORDER BY count(*) DESC, codigo_cnae))::INTEGER
        AS position,
    codigo_cnae, count(*) AS establishments,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot, codigo_municipio) AS local_share,
    local_share / (sum(count(*)) OVER (PARTITION BY snapshot, codigo_cnae) / sum(count(*)) OVER (PARTITION BY snapshot))
        AS concentration
FROM {DEDUPLICATED_ESTABLISHMENTS}
WHERE codigo_situacao = 2 AND codigo_municipio IS NOT NULL AND codigo_cnae IS NOT NULL
GROUP BY snapshot, codigo_municipio, codigo_cnae QUALIFY position <= 3
"""
