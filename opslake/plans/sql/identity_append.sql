SELECT (SELECT coalesce(max(people_id), 0) FROM people) + row_number() OVER (ORDER BY lsn)
    AS people_id,
       lsn AS source_lsn, fname, lname, NULL::VARCHAR AS city, 'Unknown' AS country, phone
FROM (SELECT DISTINCT * FROM people_changes WHERE op = 'I')
