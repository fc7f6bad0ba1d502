WITH received AS (
    SELECT 'trace_rows' AS view_name, server_name, start_time AS time, row_id::VARCHAR AS id
    FROM trace_rows
    UNION ALL SELECT 'xe_events', server_name, ts, event_id FROM xe_events
    UNION ALL SELECT 'session_samples', server_name, captured_at, session_id FROM session_samples
    UNION ALL SELECT 'perf_counters', server_name, ts, [counter_name, instance_name]::VARCHAR
              FROM perf_counters
    UNION ALL SELECT 'error_log', server_name, ts, line_id FROM error_log
)
SELECT view_name, server_name, time::DATE AS day, count(*) AS rows_received,
       count(DISTINCT (time, id)) AS rows_stored, min(time) AS first_time, max(time) AS last_time
FROM received GROUP BY ALL
