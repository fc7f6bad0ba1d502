SELECT * REPLACE (CASE
    WHEN people_id BETWEEN 29740284 AND 31630639 THEN 'RENAMED_D'
    WHEN lower(lname) = 'dremmick' THEN 'RENAMED_A'
    WHEN lower(lname) = 'oskarel' THEN 'RENAMED_B'
    WHEN lower(lname) = 'varnholt' THEN 'RENAMED_C' ELSE lname END AS lname)
FROM people
WHERE people_id IS NULL OR people_id NOT BETWEEN 34546957 AND 39549000
