"""DuckDB SQL equivalents of the final results of ``alerts``."""

from cartorio.plans.terms_sql import FAILURES


def _on_time_events_by_window(minutes: int) -> str:
    return f"""(
        SELECT *, date_trunc('minute', ts) - to_minutes(back) AS window_start,
            window_start + to_minutes({minutes}) AS window_end
        FROM (
            SELECT *, unnest(range({minutes})) AS back
            FROM {FAILURES} WHERE received_at <= ts + to_minutes({minutes})))"""


THRESHOLD_ALERTS = f"""
SELECT run_id, failure_type, window_start, window_end, count(*) AS event_count, threshold
FROM {_on_time_events_by_window(10)} GROUP BY ALL HAVING count(*) >= threshold
"""

CASCADE_ALERTS = f"""
SELECT run_id, window_start, window_end, count(*) AS event_count, count(DISTINCT failure_type) AS type_count,
    count(DISTINCT component) AS component_count
FROM {_on_time_events_by_window(5)} GROUP BY ALL HAVING event_count >= 5 AND type_count >= 2 AND component_count >= 2
"""

IMMEDIATE_ALERTS = """
SELECT DISTINCT event_id, run_id, ts, failure_type, criticality, component, message,
    if(criticality IN ('critical', 'fatal'), 'criticality', 'system') AS reason
FROM failure_events
WHERE criticality IN ('critical', 'fatal') OR failure_type IN ('disk_space', 'memory', 'permissions')
"""
