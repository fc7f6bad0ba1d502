committed AS (
    SELECT DISTINCT * FROM people_changes
    JOIN (SELECT txn_id, min(ts) AS committed_at FROM people_changes WHERE op = 'C' GROUP BY txn_id)
        USING (txn_id)
    WHERE op IN ('I', 'U', 'D') AND people_id IS NOT NULL
)
