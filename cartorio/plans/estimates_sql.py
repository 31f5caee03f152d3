"""DuckDB SQL queries that compute exact values for the ``estimates`` plans."""

from cartorio.plans.terms_sql import (
    ESTABLISHMENTS,
    raw,
    normalize_text,
    trim_whitespace,
)

EXACT_DISTINCT_COMPANIES = f"""
SELECT coalesce(snapshot, 'all') AS snapshot, coalesce(state, 'all') AS uf, count(*) AS row_count,
    count(DISTINCT cnpj_basico) AS companies, count(DISTINCT cnpj_completo) AS establishments
FROM (SELECT *, coalesce(uf, 'unknown') AS state FROM {ESTABLISHMENTS})
GROUP BY CUBE (snapshot, state) HAVING count(*) > 0
"""

FREQUENT_PARTNERS = f"""
SELECT snapshot, name AS nome_socio, document AS cnpj_cpf_socio, count(*) AS estimated_rows
FROM (SELECT snapshot, {normalize_text("nome_socio")} AS name, {trim_whitespace("cnpj_cpf_socio")} AS document FROM {raw("socio")})
WHERE name <> '' AND document <> ''
GROUP BY snapshot, name, document QUALIFY count(*) > 0.002e0 * sum(count(*)) OVER (PARTITION BY snapshot)
"""
