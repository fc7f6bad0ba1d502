SELECT DISTINCT ON (event_id) e.event_id, e.server_name, e.ts, e.event_name, e.session_id,
       s.captured_at AS context_time, s.login_name, s.host_name, s.program_name
FROM xe_events e
LEFT JOIN session_samples s
    ON s.server_name = e.server_name AND s.session_id = e.session_id AND s.captured_at <= e.ts
ORDER BY event_id, s.captured_at DESC
