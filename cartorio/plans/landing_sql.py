"""DuckDB SQL equivalents of the ``landing`` jobs that only need file metadata."""

from cartorio.plans.terms_sql import CURRENT_FILES

DOWNLOAD_PLAN = f"""
WITH files AS (SELECT * FROM {CURRENT_FILES} WHERE in_month_folder)
SELECT folder, name, file_id, size,
    CASE WHEN regexp_matches(lower(name), '^(cnae|pais|munic|natju|naturezas|moti|qual|porte)') THEN 'ignored'
        WHEN regexp_matches(lower(name), '^(empresas|estabelecimentos|simples)') THEN 'wanted'
        ELSE 'unwanted' END AS decision,
    entity,
    if(decision = 'wanted', row_number() OVER (PARTITION BY folder, decision ORDER BY size, name), NULL)::INTEGER
        AS position,
    folder = (SELECT max(folder) FROM files) AS is_latest
FROM files WHERE name LIKE '%.zip'
"""
