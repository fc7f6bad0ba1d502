WITH
-- include: committed
, candidates AS (
    SELECT DISTINCT ON (people_id, site) *,
           CASE WHEN op <> 'D'
               THEN struct_pack(fname, lname, address1, city, state, zip, country, phone)
               END AS outcome
    FROM committed ORDER BY lsn DESC
), contests AS (
    SELECT people_id, count(*)::INT AS site_count, count(DISTINCT [outcome]) > 1 AS conflict
    FROM candidates GROUP BY people_id
)
SELECT people_id,
       CASE WHEN op = 'D' THEN 'delete'
            WHEN people_id IN (SELECT people_id FROM people) THEN 'update'
            ELSE 'insert' END AS action,
       site AS winning_site, lsn AS winning_lsn, site_count, conflict, outcome.*
FROM (SELECT DISTINCT ON (people_id) * FROM candidates ORDER BY ts DESC, site)
JOIN contests USING (people_id)
