SELECT 1 AS task_order, 'check_integrity' AS task, count(*) AS rows_read,
       count(*) FILTER (people_id IS NULL OR holders > 1) AS result
FROM (SELECT people_id, count(*) OVER (PARTITION BY people_id) AS holders FROM people)
UNION ALL SELECT 2, 'rebuild_index', count(*), count(*) FROM people
UNION ALL SELECT 3, 'update_statistics', count(*), count(DISTINCT people_id) FROM people
UNION ALL SELECT 4, 'full_backup', count(*), count(*) FROM people
UNION ALL SELECT 5, 'history_cleanup', count(*), count(*) FILTER (finished_at < '2025-02-14')
          FROM backup_sets
