WITH committed AS (
    SELECT DISTINCT c.*, committed_at
    FROM people_changes c
    JOIN (SELECT txn_id, min(ts) AS committed_at FROM people_changes WHERE op = 'C' GROUP BY ALL)
        USING (txn_id)
    WHERE op IN ('I', 'U', 'D')
), moments AS (
    SELECT if(dayofweek(as_of) = 0, 'FULL', 'DIFF') AS kind, as_of
    FROM generate_series(TIMESTAMP '2025-03-02 20:00', '2025-03-15 20:00', INTERVAL 1 DAY) t(as_of)
    UNION ALL SELECT 'RESTORE', TIMESTAMP '2025-03-16'
), deciding AS (
    FROM moments JOIN committed ON committed_at <= as_of WHERE people_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, people_id ORDER BY lsn DESC) = 1
), states AS (
    SELECT kind, as_of, people_id,
           [fname, lname, address1, city, state, zip, country, phone] AS texts
    FROM (
        SELECT kind, as_of, p.* FROM moments m, people p
        WHERE NOT EXISTS (FROM deciding d WHERE d.as_of = m.as_of AND d.people_id = p.people_id)
        UNION ALL BY NAME FROM deciding WHERE op <> 'D')
), changed AS (
    SELECT DISTINCT m.as_of, people_id
    FROM moments m JOIN states s ON s.as_of IN (m.as_of, m.as_of - to_days(dayofweek(m.as_of)::INT))
    WHERE m.kind = 'DIFF' GROUP BY m.as_of, people_id, texts
    HAVING sum(if(s.kind = 'FULL', 1, -1)) <> 0
), log_times AS (
    FROM generate_series(TIMESTAMP '2025-03-02 20:30', '2025-03-16', INTERVAL 30 MINUTE) t(as_of)
), records AS (
    SELECT kind, as_of, texts FROM states WHERE kind <> 'DIFF'
    UNION ALL SELECT 'DIFF', as_of, texts FROM changed LEFT JOIN states USING (as_of, people_id)
    UNION ALL SELECT 'LOG', as_of, [fname, lname, address1, city, state, zip, country, phone]
    FROM log_times JOIN committed
        ON committed_at > as_of - INTERVAL 30 MINUTE AND committed_at <= as_of
)
SELECT kind, as_of, count(records.as_of) AS row_count,
       coalesce(sum(list_sum([strlen(text) FOR text IN texts])), 0)::BIGINT AS text_bytes
FROM (FROM moments UNION ALL SELECT 'LOG', as_of FROM log_times)
LEFT JOIN records USING (kind, as_of)
GROUP BY ALL
