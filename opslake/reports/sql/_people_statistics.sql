cells AS (
    FROM (SELECT * REPLACE (people_id::VARCHAR AS people_id) FROM people)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), people_statistics AS (
    SELECT column_name, count(cells.column_name) AS row_count,
           row_count - count(value) AS null_count,
           count(DISTINCT lower(value)) AS distinct_count, 1 / nullif(distinct_count, 0) AS density,
           avg(if(column_name = 'people_id', 8, strlen(value)))
               FILTER (value IS NOT NULL) AS mean_bytes,
           max(if(column_name = 'people_id', 8, strlen(value)))
               FILTER (value IS NOT NULL) AS max_bytes
    FROM (SELECT column_name FROM (DESCRIBE people)) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
