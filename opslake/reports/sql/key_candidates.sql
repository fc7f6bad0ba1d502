WITH
-- include: people_statistics
SELECT column_name, distinct_count / nullif(row_count, 0) AS distinct_share,
       null_count / nullif(row_count, 0) AS null_share, column_name = 'people_id' AS is_integer,
       row_count >= 1000000 AS large_table,
       row_number() OVER (
           ORDER BY distinct_count DESC, null_count, is_integer DESC, column_name)::INT
           AS key_rank
FROM people_statistics
