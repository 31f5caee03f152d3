"""DuckDB SQL equivalents of the input datasets used by ``models``."""

from cartorio.plans.terms_sql import DEDUPLICATED_ESTABLISHMENTS

_LATEST_ESTABLISHMENTS = f"""(
    SELECT *, cnpj_basico % 5 = 0 AS held_out, nullif(regexp_extract(upper(id_secao), '^[A-U]$'), '') AS secao
    FROM {DEDUPLICATED_ESTABLISHMENTS} LEFT JOIN cnae ON id_subclasse = codigo_cnae
    QUALIFY snapshot = max(snapshot) OVER (PARTITION BY cnpj_completo))"""

CLOSURE_EXAMPLES = f"""
SELECT cnpj_completo, held_out, codigo_situacao = 8 AS is_closed
FROM {_LATEST_ESTABLISHMENTS} WHERE matriz_filial = 1 AND codigo_situacao IS NOT NULL
"""

NAMED_ESTABLISHMENTS = f"""
SELECT cnpj_completo, held_out, secao, nome_fantasia FROM {_LATEST_ESTABLISHMENTS} WHERE nome_fantasia IS NOT NULL
"""

SECTION_COUNTS = f"""
SELECT codigo_municipio, secao, count(*) AS establishments
FROM {_LATEST_ESTABLISHMENTS} WHERE codigo_municipio IS NOT NULL AND secao IS NOT NULL GROUP BY ALL
"""
