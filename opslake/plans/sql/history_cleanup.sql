WITH classified AS (
    SELECT *, coalesce(list_count(files), 0) AS file_count,
           coalesce(finished_at < '2025-02-14', false) OR lower(database_name) = 'dropped_trial'
               AS goes
    FROM backup_sets
)
SELECT server_name, count(*) FILTER (goes) AS sets_removed, count(*) FILTER (NOT goes) AS sets_kept,
       sum(if(goes, file_count, 0))::BIGINT AS files_removed,
       sum(if(goes, 0, file_count))::BIGINT AS files_kept,
       count(DISTINCT media_id) - count(DISTINCT media_id) FILTER (NOT goes) AS media_removed,
       count(DISTINCT media_id) FILTER (NOT goes) AS media_kept
FROM classified GROUP BY server_name
