changed_people AS (
    SELECT *, NULL::VARCHAR AS site, NULL::BIGINT AS lsn
    FROM people ANTI JOIN deciding USING (people_id)
    UNION ALL
    SELECT people_id, fname, lname, address1, city, state, zip, country, phone, site, lsn
    FROM deciding WHERE op <> 'D'
), current_people AS (
    SELECT * EXCLUDE (site, lsn) FROM changed_people
)
