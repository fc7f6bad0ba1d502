usable AS (
    SELECT *, lower(database_name) AS database_key
    FROM backup_sets WHERE is_copy_only = 0 AND finished_at <= '2025-03-15 12:00:00'
), from_last_full AS (
    FROM usable
    QUALIFY backup_set_id >= max(backup_set_id) FILTER (kind = 'FULL')
        OVER (PARTITION BY server_name, database_key)
), chain AS (
    FROM from_last_full WHERE kind IN ('FULL', 'DIFF', 'LOG')
    QUALIFY kind = 'FULL' OR backup_set_id >= max(backup_set_id) FILTER (kind <> 'LOG')
        OVER (PARTITION BY server_name, database_key)
), restore_steps AS (
    SELECT server_name, backup_set_id, database_key AS database_name,
           (row_number() OVER in_order)::INT AS step, kind, device, position,
           lead(backup_set_id) OVER in_order IS NULL AS is_last
    FROM chain WINDOW in_order AS (PARTITION BY server_name, database_key ORDER BY backup_set_id)
)
