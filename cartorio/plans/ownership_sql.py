"""DuckDB SQL equivalents of the ``ownership`` jobs."""

from cartorio.plans.terms_sql import (
    CNPJ_ROOT,
    extract_digits,
    raw,
    normalize_text,
    trim_whitespace,
)

_OWNERSHIP_EDGES = f"""(
    SELECT DISTINCT * FROM (
        SELECT snapshot, {CNPJ_ROOT} AS held, try_cast(left({extract_digits("cnpj_cpf_socio")}, 8) AS BIGINT) AS holder
        FROM {raw("socio")} WHERE length({extract_digits("cnpj_cpf_socio")}) = 14)
    WHERE holder <> 0 AND holder <> held)"""

CORPORATE_GROUPS = f"""
WITH RECURSIVE links AS {_OWNERSHIP_EDGES},
edges AS (SELECT snapshot, held AS a, holder AS b FROM links UNION SELECT snapshot, holder, held FROM links),
reached(snapshot, node, origin) AS (
    SELECT snapshot, a, a FROM edges
    UNION
    SELECT r.snapshot, b, origin FROM reached r JOIN edges e ON e.snapshot = r.snapshot AND a = node WHERE origin < b)
SELECT snapshot, node AS cnpj_basico, min(origin) AS group_id,
    count(*) OVER (PARTITION BY snapshot, min(origin)) AS group_size
FROM reached GROUP BY snapshot, node
"""

ULTIMATE_OWNERS = f"""
WITH RECURSIVE links AS {_OWNERSHIP_EDGES},
paths(snapshot, node, top, visited) AS (
    SELECT snapshot, held, holder, [held] FROM links l
    WHERE NOT EXISTS (SELECT 1 FROM links above WHERE above.snapshot = l.snapshot AND above.held = l.holder)
    UNION ALL
    SELECT p.snapshot, held, top, list_append(visited, held)
    FROM paths p JOIN links l ON l.snapshot = p.snapshot AND holder = node WHERE NOT list_contains(visited, held))
SELECT snapshot, node AS cnpj_basico, top AS owner_root, min(len(visited))::INTEGER AS depth FROM paths GROUP BY ALL
"""

RELATED_COMPANIES = f"""
WITH held AS (
    SELECT DISTINCT * FROM (
        SELECT snapshot, {CNPJ_ROOT} AS root, {normalize_text("nome_socio")} AS person, {trim_whitespace("cnpj_cpf_socio")} AS document
        FROM {raw("socio")})
    WHERE root IS NOT NULL AND person <> '' AND document <> '')
SELECT snapshot, a.root AS cnpj_basico, count(DISTINCT (person, document)) AS partners,
    count(DISTINCT (person, document)) FILTER (a.root <> b.root) AS shared_partners,
    count(DISTINCT b.root) - 1 AS related_companies
FROM held a JOIN held b USING (snapshot, person, document)
GROUP BY ALL
"""
