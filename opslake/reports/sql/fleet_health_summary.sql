WITH
-- include: database_sets
,
-- include: index_partitions
, user_databases AS (
    SELECT server_name, database_id,
           bool_or(kind = 'FULL' AND is_copy_only = 0 AND finished_at >= '2025-03-09') AS is_covered
    FROM database_sets WHERE database_id > 4 GROUP BY ALL
), blocked AS (
    SELECT server_name, captured_at, count(DISTINCT session_id) AS sessions
    FROM session_samples WHERE blocking_session_id NOT IN (0, session_id) GROUP BY ALL
)
SELECT s.server_name,
       (SELECT count(*) FROM user_databases WHERE server_name = s.server_name) AS user_databases,
       (SELECT count(*) FROM user_databases
        WHERE server_name = s.server_name AND is_covered IS NOT TRUE) AS without_recent_full,
       (SELECT count(*) FROM index_partitions
        WHERE server_name = s.server_name AND p.avg_fragmentation_in_percent > 30
            AND NOT isnan(p.avg_fragmentation_in_percent)) AS partitions_to_rebuild,
       (SELECT count(DISTINCT row_id) FROM trace_rows
        WHERE server_name = s.server_name AND event_class IN (92, 93)) AS file_growths,
       (SELECT count(DISTINCT line_id) FROM error_log
        WHERE server_name = s.server_name AND kind = 1 AND severity BETWEEN 17 AND 25)
            AS severe_errors,
       (SELECT coalesce(max(sessions), 0) FROM blocked
        WHERE server_name = s.server_name) AS peak_blocked_sessions
FROM fleet_servers s
