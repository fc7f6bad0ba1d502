WITH RECURSIVE
-- include: wait_paths
SELECT server_name, captured_at, list_min(path[list_position(path, reached):]) AS first_session_id,
       arg_min(path, session_id) FILTER (reached = session_id) AS sessions,
       (count(*) FILTER (reached = session_id))::INT AS cycle_length,
       coalesce(sum(wait_ms) FILTER (reached = session_id), 0)::BIGINT AS total_wait_ms,
       count(*) FILTER (reached <> session_id) AS stuck_behind
FROM paths WHERE deadlocked
GROUP BY ALL
