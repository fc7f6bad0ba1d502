WITH
-- include: committed
, snapshot AS (
    SELECT DISTINCT ON (people_id) * FROM people WHERE people_id IS NOT NULL ORDER BY ALL
), history AS (
    SELECT *, 'I' AS op FROM snapshot
    UNION ALL BY NAME
    SELECT * FROM committed WHERE site = 'central'
)
SELECT people_id, fname, lname, address1, city, state, zip, country, phone, lsn AS last_lsn
FROM (SELECT DISTINCT ON (people_id) * FROM history ORDER BY lsn DESC NULLS LAST)
WHERE op <> 'D'
