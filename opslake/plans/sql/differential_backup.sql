WITH
-- include: committed
, deciding AS (SELECT DISTINCT ON (people_id) * FROM committed ORDER BY lsn DESC),
-- include: changed_people
, differing AS (
    SELECT people_id FROM (FROM people EXCEPT ALL FROM current_people)
    UNION
    SELECT people_id FROM (FROM current_people EXCEPT ALL FROM people)
)
SELECT d.people_id,
       CASE WHEN c.people_id IS NULL THEN 'D'
            WHEN d.people_id IN (SELECT people_id FROM people) THEN 'U' ELSE 'I' END AS op,
       c.* EXCLUDE (people_id)
FROM differing d LEFT JOIN current_people c ON c.people_id = d.people_id
