"""DuckDB SQL equivalents of the queries in ``runs``."""

from cartorio.plans.terms_sql import FAILURES

_RUN_LOG_ENTRIES = """(
    SELECT DISTINCT *, size_bytes / 1048576 AS mb,
        if(isfinite(start_time) AND isfinite(end_time), end_time - start_time, NULL) AS seconds
    FROM run_log)"""

_DURATIONS = """
    sum(seconds) FILTER (success) AS total_seconds, avg(seconds) FILTER (success) AS avg_seconds,
    max(seconds) FILTER (success) AS max_seconds, min(seconds) FILTER (success) AS min_seconds"""

DOWNLOAD_SUMMARY = f"""
SELECT run_id, count(*) AS total_files, count(*) FILTER (success) AS successful,
    count(nullif(skip_reason, '')) AS skipped,
    count(*) FILTER (NOT success AND coalesce(skip_reason, '') = '') AS failed,
    sum(mb) FILTER (success) AS total_mb, max(mb) FILTER (success) AS largest_mb,
    min(mb) FILTER (success) AS smallest_mb, {_DURATIONS},
    avg(speed) AS avg_speed, max(speed) AS max_speed, min(speed) AS min_speed
FROM (
    SELECT *, CASE WHEN NOT success OR mb IS NULL OR seconds IS NULL THEN NULL
        WHEN seconds > 0 THEN mb / seconds ELSE 0 END AS speed
    FROM {_RUN_LOG_ENTRIES} WHERE stage = 'download')
GROUP BY run_id
"""

PROCESSING_SUMMARY = f"""
SELECT run_id, kind IS NULL AS is_total, coalesce(kind, 'all') AS file_type, count(*) AS total_files,
    count(*) FILTER (success) AS successful, count(*) FILTER (NOT success) AS failed,
    sum(mb) FILTER (success) AS total_mb, {_DURATIONS},
    coalesce(sum(records) FILTER (success AND records > 0), 0)::BIGINT AS total_records,
    if(total_seconds > 0, total_records / total_seconds, 0) AS records_per_second
FROM (SELECT *, coalesce(file_type, 'unknown') AS kind FROM {_RUN_LOG_ENTRIES} WHERE stage = 'process')
GROUP BY run_id, ROLLUP (kind)
"""

RUN_SUMMARY = f"""
WITH totals AS (
    SELECT run_id, count(*) FILTER (stage IN ('download', 'process')) AS total_files,
        coalesce(sum(mb) FILTER (stage IN ('download', 'process') AND success), 0) AS total_mb,
        count(*) FILTER (stage = 'download' AND success) AS successful_downloads,
        count(*) FILTER (stage = 'process' AND success) AS successful_processing,
        count(*) FILTER (stage = 'process' AND NOT success) AS failed_processing,
        max(end_time) FILTER (isfinite(end_time)) - min(start_time) FILTER (isfinite(start_time)) AS elapsed_seconds
    FROM {_RUN_LOG_ENTRIES} GROUP BY run_id),
publications AS (
    SELECT run_id, success AS published, seconds AS publish_seconds, tables_created, records AS published_records,
        mb AS database_mb
    FROM {_RUN_LOG_ENTRIES} WHERE stage = 'publish'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY entry_id DESC) = 1)
SELECT * FROM totals LEFT JOIN publications USING (run_id)
"""

FAILURE_SUMMARY = f"""
SELECT coalesce(component, 'unknown') AS component, failure_type, count(*) AS event_count,
    count(*) FILTER (criticality IN ('critical', 'fatal')) AS severe_events, count(DISTINCT run_id) AS runs,
    min(ts) AS first_ts, max(ts) AS last_ts, list(message ORDER BY ts, event_id)[-1] AS last_message
FROM {FAILURES} GROUP BY 1, 2
"""

_TRAILING_COUNTS = """
    count(*) FILTER (o.failure_type = e.failure_type) AS same_type_10m,
    count(*) FILTER (o.ts >= e.ts - INTERVAL 5 MINUTE) AS events_5m,
    count(DISTINCT o.failure_type) FILTER (o.ts >= e.ts - INTERVAL 5 MINUTE) AS types_5m,
    count(DISTINCT o.component) FILTER (o.ts >= e.ts - INTERVAL 5 MINUTE) AS components_5m"""
_EVENTS_IN_WINDOW = f"""{FAILURES} e
    JOIN {FAILURES} o ON o.run_id = e.run_id AND o.ts BETWEEN e.ts - INTERVAL 10 MINUTE AND e.ts"""

TRAILING_COUNTS = f"""
SELECT e.event_id, e.run_id, e.ts, e.failure_type, {_TRAILING_COUNTS} FROM {_EVENTS_IN_WINDOW} GROUP BY 1, 2, 3, 4
"""

FIRST_STOPS = f"""
WITH counted AS (
    SELECT e.event_id, e.run_id, e.ts, e.failure_type, e.criticality, e.threshold, {_TRAILING_COUNTS}
    FROM {_EVENTS_IN_WINDOW} WHERE o.ts < e.ts OR o.event_id <= e.event_id GROUP BY 1, 2, 3, 4, 5, 6),
judged AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts, event_id) - 1 AS earlier,
        CASE WHEN criticality IN ('critical', 'fatal') THEN 'criticality'
            WHEN same_type_10m >= threshold THEN 'threshold' WHEN failure_type = 'memory' THEN 'system'
            WHEN events_5m >= 5 AND types_5m >= 2 AND components_5m >= 2 THEN 'cascade' END AS reason
    FROM counted),
stops AS (SELECT * FROM judged WHERE reason IS NOT NULL QUALIFY earlier = min(earlier) OVER (PARTITION BY run_id))
SELECT run_id, event_id, ts, reason, coalesce(earlier, events) AS events_before
FROM (SELECT run_id, count(*) AS events FROM judged GROUP BY run_id) LEFT JOIN stops USING (run_id)
"""
