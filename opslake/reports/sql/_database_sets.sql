database_sets AS (
    SELECT d.server_name, d.database_id, d.name AS database_name, d.recovery_model_desc,
           b.* EXCLUDE (server_name, database_name)
    FROM database_catalog d
    LEFT JOIN backup_sets b
        ON b.server_name = d.server_name AND lower(b.database_name) = lower(d.name)
)
