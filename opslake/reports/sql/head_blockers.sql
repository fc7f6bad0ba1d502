WITH RECURSIVE
-- include: wait_paths
SELECT server_name, captured_at, session_id, blocking_session_id,
       CASE WHEN NOT deadlocked THEN reached END AS head_session_id,
       CASE WHEN NOT deadlocked THEN len(path)::INT END AS depth,
       CASE WHEN NOT deadlocked THEN count(*) OVER (PARTITION BY server_name, captured_at, reached)
           END AS blocked_by_head,
       deadlocked
FROM paths
