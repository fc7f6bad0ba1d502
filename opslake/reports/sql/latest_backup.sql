WITH
-- include: database_sets
SELECT server_name, database_id, database_name, backup_set_id, kind, finished_at, device, position,
       position IS NULL AS backup_missing
FROM database_sets
QUALIFY row_number() OVER (PARTITION BY server_name, database_id ORDER BY backup_set_id DESC) = 1
