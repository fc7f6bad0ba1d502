SELECT txn_id, count(DISTINCT lsn) AS changes, min(lsn) AS first_lsn, min(ts) AS started_at,
       date_sub('second', started_at, TIMESTAMP '2025-03-16') AS open_seconds
FROM people_changes
GROUP BY txn_id HAVING NOT bool_or(op IN ('C', 'R'))
