waits AS (
    SELECT DISTINCT server_name, captured_at, session_id, blocking_session_id, wait_ms
    FROM session_samples WHERE blocking_session_id NOT IN (0, session_id)
), steps AS (
    SELECT server_name, captured_at, session_id, [session_id] AS path,
           blocking_session_id AS reached
    FROM waits
    UNION ALL
    SELECT s.server_name, s.captured_at, s.session_id, list_append(s.path, s.reached),
           w.blocking_session_id
    FROM steps s
    JOIN waits w
        ON w.server_name = s.server_name AND w.captured_at = s.captured_at
            AND w.session_id = s.reached
    WHERE NOT list_contains(s.path, s.reached)
), paths AS (
    SELECT *, list_contains(path, reached) AS deadlocked
    FROM steps JOIN waits USING (server_name, captured_at, session_id)
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY server_name, captured_at, session_id)
)
