WITH
-- include: committed
, deciding AS (SELECT DISTINCT ON (people_id) * FROM committed ORDER BY lsn DESC),
-- include: changed_people
SELECT * EXCLUDE (site, lsn), lsn AS last_lsn FROM changed_people
