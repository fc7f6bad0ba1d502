WITH
-- include: committed
, deciding AS (SELECT DISTINCT ON (people_id) * FROM committed ORDER BY ts DESC, site, lsn DESC),
-- include: changed_people
SELECT * EXCLUDE (site, lsn), site AS origin_site, lsn AS origin_lsn FROM changed_people
