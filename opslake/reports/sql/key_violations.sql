SELECT people_id, if(people_id IS NULL, 'null_key', 'duplicate') AS violation,
       count(*) AS row_count, count(DISTINCT people) AS distinct_rows
FROM people
GROUP BY people_id HAVING people_id IS NULL OR count(*) > 1
