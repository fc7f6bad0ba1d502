WITH
-- include: committed
, deciding AS (SELECT DISTINCT ON (people_id) * FROM committed ORDER BY lsn DESC),
-- include: changed_people
SELECT *, 'regained' AS effect, count(*) AS copies
FROM (FROM people EXCEPT ALL FROM current_people) GROUP BY ALL
UNION ALL
SELECT *, 'lost', count(*) FROM (FROM current_people EXCEPT ALL FROM people) GROUP BY ALL
