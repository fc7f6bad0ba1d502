SELECT server_name, wait_type, count(*) AS waiting_tasks, count(DISTINCT captured_at) AS captures,
       coalesce(sum(wait_ms), 0)::BIGINT AS total_wait_ms, max(wait_ms) AS max_wait_ms,
       100.0::DOUBLE * total_wait_ms
           / nullif(sum(total_wait_ms) OVER (PARTITION BY server_name), 0) AS wait_percent
FROM (SELECT DISTINCT * FROM session_samples)
WHERE wait_type IS NOT NULL
GROUP BY server_name, wait_type
