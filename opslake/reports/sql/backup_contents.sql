WITH sets AS (
    SELECT server_name, backup_set_id, media_id, device, position, database_name, kind, finished_at,
           coalesce(list_count(files), 0) AS file_count,
           coalesce(list_sum([f.size_bytes FOR f IN files]), 0)::BIGINT AS total_bytes,
           coalesce(list_sort([f.logical_name FOR f IN files IF f.logical_name IS NOT NULL]), [])
               AS logical_names
    FROM backup_sets
)
SELECT *, count(*) OVER medium AS media_sets, (sum(total_bytes) OVER medium)::BIGINT AS media_bytes
FROM sets WINDOW medium AS (PARTITION BY server_name, media_id)
