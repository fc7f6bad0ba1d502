WITH RECURSIVE held AS (
    SELECT server_name, captured_at, session_id, database_id, unnest(locks, max_depth := 2)
    FROM session_samples
), waits AS (
    SELECT DISTINCT server_name, captured_at, w.session_id, h.session_id AS holder
    FROM held w JOIN held h USING (server_name, captured_at, database_id, resource_type, entity_id)
    WHERE w.request_status = 'WAIT' AND h.request_status = 'GRANT' AND w.session_id <> h.session_id
      AND least(w.request_mode || '+' || h.request_mode, h.request_mode || '+' || w.request_mode)
          NOT IN ('IS+IS', 'IS+S', 'IS+U', 'IS+IX', 'IS+SIX', 'S+S', 'S+U', 'IX+IX')
), paths AS (
    FROM waits
    UNION
    SELECT server_name, captured_at, p.session_id, w.holder
    FROM paths p JOIN waits w USING (server_name, captured_at) WHERE w.session_id = p.holder
), deadlocked AS (
    SELECT server_name, captured_at, there.session_id,
           min(there.holder) AS deadlock_id, count(*) AS deadlock_size
    FROM paths there JOIN paths back USING (server_name, captured_at)
    WHERE back.session_id = there.holder AND back.holder = there.session_id
    GROUP BY ALL
), stuck AS (
    SELECT DISTINCT server_name, captured_at, p.session_id, true AS is_stuck
    FROM paths p JOIN deadlocked d USING (server_name, captured_at) WHERE d.session_id = p.holder
)
SELECT server_name, captured_at, session_id, holder_count,
       CASE WHEN deadlock_id IS NOT NULL THEN 'deadlocked'
            WHEN is_stuck THEN 'behind_deadlock' ELSE 'blocked' END AS state,
       deadlock_id, deadlock_size
FROM (SELECT server_name, captured_at, session_id, count(*) AS holder_count FROM waits GROUP BY ALL)
LEFT JOIN deadlocked USING (server_name, captured_at, session_id)
LEFT JOIN stuck USING (server_name, captured_at, session_id)
