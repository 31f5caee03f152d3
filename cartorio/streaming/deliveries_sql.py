"""DuckDB SQL equivalents of the final ``deliveries`` results that do not depend on file contents."""

FILE_STATUSES = """
WITH latest AS (
    SELECT * FROM file_status
    QUALIFY row_number() OVER (PARTITION BY folder, name ORDER BY ts DESC, event_id DESC) = 1),
outcomes AS (
    SELECT * FROM file_status WHERE status IN ('error', 'completed')
    QUALIFY row_number() OVER (PARTITION BY folder, name ORDER BY ts DESC, event_id DESC) = 1)
SELECT folder, name, l.event_id, l.size, l.mtime, l.status, l.output_path, l.ts,
    coalesce(o.status = 'error', false) AS has_open_error, if(has_open_error, o.message, NULL) AS error_message
FROM latest l LEFT JOIN outcomes o USING (folder, name)
"""
