"""DuckDB SQL equivalents of the ``history`` plans."""

from cartorio.plans.terms_sql import (
    COMPANIES,
    DEDUPLICATED_ESTABLISHMENTS,
    TAX_REGIMES,
    latest_per_key,
)


def _snapshot_calendar_sql(table: str) -> str:
    return f"""(
        SELECT snapshot, row_number() OVER months AS month_no, lag(snapshot) OVER months AS month_before,
            lead(snapshot) OVER months AS month_after
        FROM (SELECT DISTINCT snapshot FROM {table}) WINDOW months AS (ORDER BY snapshot))"""


CURRENT_ESTABLISHMENTS = f"""
SELECT cnpj_completo, line_id, cnpj_basico, nome_fantasia, codigo_situacao, codigo_cnae, uf, codigo_municipio,
    min(snapshot) OVER (PARTITION BY cnpj_completo) AS first_snapshot, snapshot AS last_snapshot,
    snapshot = (SELECT max(snapshot) FROM estabelecimento) AS in_latest
FROM {DEDUPLICATED_ESTABLISHMENTS} QUALIFY snapshot = max(snapshot) OVER (PARTITION BY cnpj_completo)
"""

_CHANGED_FIELDS = ", ".join(
    f"if(o.{field} IS DISTINCT FROM n.{field}, '{field}', NULL)"
    for field in (
        "cep",
        "codigo_cnae",
        "codigo_motivo",
        "codigo_municipio",
        "codigo_situacao",
        "nome_fantasia",
        "uf",
    )
)

SNAPSHOT_CHANGES = f"""
WITH calendar AS {_snapshot_calendar_sql("estabelecimento")},
later AS {DEDUPLICATED_ESTABLISHMENTS},
earlier AS (SELECT later.* REPLACE (month_after AS snapshot) FROM later JOIN calendar USING (snapshot)),
compared AS (
    SELECT snapshot, cnpj_completo,
        CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        [f FOR f IN [{_CHANGED_FIELDS}] IF f IS NOT NULL] AS differing,
        o.codigo_situacao AS old_situacao, n.codigo_situacao AS new_situacao
    FROM earlier o FULL JOIN later n USING (snapshot, cnpj_completo))
SELECT snapshot, cnpj_completo, month_before AS previous_snapshot, change,
    if(change = 'changed', differing, []) AS changed_fields, old_situacao, new_situacao
FROM compared JOIN calendar USING (snapshot)
WHERE month_before IS NOT NULL AND (change <> 'changed' OR len(differing) > 0)
"""

COMPANY_VERSIONS = f"""
WITH runs AS (
    SELECT *, month_no - row_number() OVER (
        PARTITION BY cnpj_basico, razao_social, natureza_juridica, capital_social, porte_empresa
        ORDER BY snapshot) AS run
    FROM {latest_per_key(COMPANIES)} JOIN {_snapshot_calendar_sql("empresa")} USING (snapshot))
SELECT cnpj_basico, (row_number() OVER (PARTITION BY cnpj_basico ORDER BY min(snapshot)))::INTEGER AS version,
    min(snapshot) AS valid_from, list(month_after ORDER BY snapshot)[-1] AS valid_to,
    razao_social, natureza_juridica, capital_social, porte_empresa
FROM runs GROUP BY cnpj_basico, razao_social, natureza_juridica, capital_social, porte_empresa, run
"""

REGIME_TRANSITIONS = f"""
WITH steps AS (
    SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous_snapshot
    FROM (SELECT DISTINCT snapshot FROM empresa) QUALIFY previous_snapshot IS NOT NULL
), offices AS (
    SELECT snapshot, cnpj_basico, uf FROM {DEDUPLICATED_ESTABLISHMENTS} WHERE matriz_filial = 1
    QUALIFY row_number() OVER (PARTITION BY snapshot, cnpj_basico ORDER BY cnpj_completo) = 1
), regimes AS (
    SELECT snapshot, cnpj_basico, coalesce(uf, 'unknown') AS uf,
        CASE WHEN opcao_mei = 'S' THEN 'mei' WHEN opcao_simples = 'S' THEN 'simples' ELSE 'none' END AS regime
    FROM {latest_per_key(COMPANIES)} c
    LEFT JOIN {latest_per_key(TAX_REGIMES)} r USING (snapshot, cnpj_basico) LEFT JOIN offices USING (snapshot, cnpj_basico))
SELECT s.snapshot, previous_snapshot, coalesce(n.uf, o.uf) AS uf, coalesce(o.regime, 'absent') AS old_regime,
    coalesce(n.regime, 'absent') AS new_regime, count(*) AS companies
FROM steps s CROSS JOIN (SELECT DISTINCT cnpj_basico AS root FROM regimes) roots
LEFT JOIN regimes o ON o.cnpj_basico = root AND o.snapshot = previous_snapshot
LEFT JOIN regimes n ON n.cnpj_basico = root AND n.snapshot = s.snapshot
WHERE o.regime IS NOT NULL OR n.regime IS NOT NULL
GROUP BY ALL
"""
