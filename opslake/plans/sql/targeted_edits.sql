WITH marked AS (
    SELECT *,
           lower(lname) = 'dremmick' AND lower(fname) = 'orsk' AND lower(city) = 'port veldrin'
               AS is_renamed,
           people_id BETWEEN 29740284 AND 30250000 AS is_moved,
           CASE WHEN is_moved THEN people_id + 5000000 ELSE people_id END AS new_id
    FROM people
), touches AS (
    SELECT people_id AS id, 1 AS version FROM marked WHERE is_renamed
    UNION ALL SELECT people_id, 2 FROM marked WHERE people_id = 100
    UNION ALL SELECT unnest([people_id, new_id]), 3 FROM marked WHERE is_moved
    UNION ALL SELECT new_id, 4 FROM marked WHERE new_id BETWEEN 35000000 AND 36250000
), touched AS (
    -- No negative id remains, so their ranges do not matter and division need not round down.
    SELECT id // 1000000 AS touched_range, max(version) AS version
    FROM touches WHERE id >= 0 OR id IS NULL GROUP BY ALL
)
SELECT new_id AS people_id, fname, CASE WHEN is_renamed THEN 'RENAMED' ELSE lname END AS lname,
       address1, city, state, zip, country,
       CASE WHEN new_id IS DISTINCT FROM 100 THEN phone END AS phone,
       new_id // 1000000 AS id_range, coalesce(version, 0) AS written_in
FROM marked LEFT JOIN touched ON touched_range IS NOT DISTINCT FROM new_id // 1000000
WHERE new_id IS NULL OR (new_id >= 0 AND new_id NOT BETWEEN 35000000 AND 36250000)
