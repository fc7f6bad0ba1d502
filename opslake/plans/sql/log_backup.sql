WITH commits AS (
    SELECT txn_id,
           time_bucket(INTERVAL 30 MINUTE, min(ts) - INTERVAL 1 MICROSECOND) + INTERVAL 30 MINUTE
               AS backup_time
    FROM people_changes WHERE op = 'C' GROUP BY txn_id HAVING backup_time <= '2025-03-15 12:00:00'
)
SELECT backup_time, count(DISTINCT lsn) AS change_count, count(DISTINCT txn_id) AS txn_count,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM people_changes LEFT JOIN commits USING (txn_id)
WHERE op IN ('I', 'U', 'D') GROUP BY backup_time
