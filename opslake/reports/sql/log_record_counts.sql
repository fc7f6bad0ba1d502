SELECT site, op,
       CASE WHEN txn_id IN (SELECT txn_id FROM people_changes WHERE op = 'C') THEN 'committed'
            WHEN txn_id IN (SELECT txn_id FROM people_changes WHERE op = 'R') THEN 'rolled_back'
            ELSE 'open' END AS txn_state,
       count(DISTINCT lsn) AS records, count(DISTINCT txn_id) AS transactions,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM people_changes GROUP BY ALL
