WITH sessions AS (
    SELECT DISTINCT *, nullif(nullif(blocking_session_id, 0), session_id) AS blocked_by
    FROM session_samples
)
SELECT s.server_name, captured_at, session_id, login_name, d.name AS database_name,
       coalesce(request.status, 'sleeping') AS status, request.command, wait_type, wait_ms,
       blocked_by,
       (SELECT count(*) FROM sessions v WHERE v.server_name = s.server_name
            AND v.captured_at = s.captured_at AND v.blocked_by = s.session_id) AS sessions_blocked,
       coalesce(len([l FOR l IN locks IF l.request_status = 'GRANT']), 0) AS locks_held,
       coalesce(len([l FOR l IN locks IF l.request_status = 'WAIT']), 0) AS locks_awaited
FROM sessions s LEFT JOIN database_catalog d USING (server_name, database_id)
