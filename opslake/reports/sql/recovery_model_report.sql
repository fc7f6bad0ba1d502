WITH
-- include: database_sets
SELECT server_name, database_id, database_name, recovery_model_desc,
       max(finished_at) FILTER (kind = 'LOG' AND is_copy_only = 0) AS last_log_backup,
       coalesce(lower(recovery_model_desc) IN ('full', 'bulk_logged'), false)
           AND coalesce(last_log_backup < '2025-03-15', true) AS log_is_piling_up
FROM database_sets
WHERE lower(database_name) NOT IN ('master', 'model', 'tempdb', 'msdb')
GROUP BY server_name, database_id, database_name, recovery_model_desc
