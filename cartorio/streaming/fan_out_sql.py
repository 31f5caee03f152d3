"""DuckDB SQL equivalent of the final result of ``fan_out``."""

from cartorio.plans.terms_sql import COMPANIES, ESTABLISHMENTS

SINK_COUNTS = f"""
WITH arrived AS (
    SELECT 'estabelecimento' AS entity, snapshot, cnpj_basico, if(uf = 'SP', 'uf_sp', NULL) AS subset
    FROM {ESTABLISHMENTS}
    UNION ALL
    SELECT 'empresa', snapshot, cnpj_basico, if(natureza_juridica BETWEEN 2000 AND 2999, 'empresa_privada', NULL)
    FROM {COMPANIES})
SELECT entity, snapshot, sink, count(*) AS row_count, count(DISTINCT cnpj_basico) AS distinct_roots
FROM (SELECT *, unnest(if(cnpj_basico IS NULL, ['quarantine'], ['main', subset])) AS sink FROM arrived)
WHERE sink IS NOT NULL GROUP BY ALL
"""
