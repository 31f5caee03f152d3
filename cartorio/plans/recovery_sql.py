"""DuckDB SQL equivalents of the ``recovery`` queries that do not read file contents."""

from cartorio.plans.terms_sql import CURRENT_FILES

PENDING_FILES = f"""
WITH latest AS (
    SELECT * FROM file_status
    QUALIFY row_number() OVER (PARTITION BY folder, name, size, mtime ORDER BY ts DESC, event_id DESC) = 1)
SELECT folder, name, file_id,
    CASE WHEN status = 'error' THEN 'retry' WHEN status = 'completed' THEN 'output_missing'
        WHEN status IS NOT NULL THEN 'interrupted'
        WHEN EXISTS (SELECT 1 FROM file_status s WHERE s.folder = f.folder AND s.name = f.name) THEN 'changed'
        ELSE 'new' END AS reason,
    ts AS last_ts
FROM {CURRENT_FILES} f LEFT JOIN latest USING (folder, name, size, mtime)
WHERE in_month_folder AND entity IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stored_files WHERE path = output_path AND status = 'completed')
"""

RESTART_STAGES = """
WITH found AS (
    SELECT workspace,
        coalesce(list(subfolder) FILTER (area = 'parquet' AND name LIKE '%.parquet'), []) AS subfolders,
        coalesce(string_agg(name, '/') FILTER (area = 'unzip' AND name LIKE '%.csv'), '') AS extracted,
        coalesce(string_agg(name, '/') FILTER (area = 'zip' AND name LIKE '%.zip'), '') AS archives
    FROM stored_files GROUP BY workspace)
SELECT workspace, list_has_all(subfolders, ['estabelecimento', 'simples', 'empresa']) AS has_parquet,
    contains(extracted, 'ESTABELE') AND contains(extracted, 'SIMPLES') AND contains(extracted, 'EMPRESAS') AS has_csv,
    contains(archives, 'Estabele') AND contains(archives, 'Simples') AND contains(archives, 'Empresas') AS has_zip,
    NOT has_parquet AS needs_processing, NOT (has_parquet OR has_csv) AS needs_unzip,
    NOT (has_parquet OR has_csv OR has_zip) AS needs_download
FROM found
"""

OUTPUT_AUDIT = """
WITH expected AS (
    SELECT workspace, unnest(['empresa', 'estabelecimento', 'simples', 'socio']) AS entity
    FROM (SELECT DISTINCT workspace FROM stored_files)),
outputs AS (
    SELECT workspace, subfolder AS entity, path, if(size >= 1024 AND tail = 'PAR1'::BLOB, size, NULL) AS valid_size
    FROM stored_files WHERE area = 'parquet' AND name LIKE '%.parquet')
SELECT workspace, entity, count(path) AS files, count(valid_size) AS valid_files,
    coalesce(sum(valid_size), 0)::BIGINT AS valid_bytes, valid_files = 0 AS is_missing,
    min(valid_files) OVER (PARTITION BY workspace) > 0 AS is_complete
FROM expected LEFT JOIN outputs USING (workspace, entity) GROUP BY workspace, entity
"""
