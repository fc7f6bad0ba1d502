WITH
-- include: database_sets
SELECT server_name, database_id, database_name, recovery_model_desc,
       max(finished_at) FILTER (kind = 'FULL' AND is_copy_only = 0) AS last_full_backup,
       CASE WHEN lower(recovery_model_desc) IS DISTINCT FROM 'full' THEN 'needs_full_recovery'
            WHEN last_full_backup IS NULL THEN 'needs_full_backup' ELSE 'ready' END AS verdict
FROM database_sets
WHERE lower(database_name) NOT IN ('master', 'model', 'tempdb', 'msdb')
GROUP BY server_name, database_id, database_name, recovery_model_desc
