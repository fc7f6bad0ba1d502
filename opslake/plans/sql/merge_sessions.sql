WITH
-- include: committed
, candidates AS (
    SELECT DISTINCT ON (session_number, people_id, site) *,
           CASE WHEN committed_at < '2025-03-06' THEN 1 WHEN committed_at < '2025-03-10' THEN 2
                WHEN committed_at < '2025-03-14' THEN 3 ELSE 4 END AS session_number,
           CASE WHEN op <> 'D'
               THEN struct_pack(fname, lname, address1, city, state, zip, country, phone)
               END AS outcome
    FROM committed ORDER BY lsn DESC
), contests AS (
    SELECT session_number, people_id, count(*)::INT AS site_count,
           count(DISTINCT [outcome]) > 1 AS conflict
    FROM candidates GROUP BY ALL
), winners AS (
    SELECT *, coalesce(lag(op <> 'D') OVER (PARTITION BY people_id ORDER BY session_number),
                       people_id IN (SELECT people_id FROM people)) AS existed
    FROM (SELECT DISTINCT ON (session_number, people_id) * FROM candidates ORDER BY ts DESC, site)
)
SELECT session_number, people_id,
       CASE WHEN op = 'D' THEN 'delete' WHEN existed THEN 'update' ELSE 'insert' END AS action,
       site AS winning_site, lsn AS winning_lsn, site_count, conflict, outcome.*
FROM winners JOIN contests USING (session_number, people_id)
