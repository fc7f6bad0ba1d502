SELECT p.server_name AS primary_server, p.name AS primary_database,
       s.server_name AS secondary_server, s.name AS secondary_database,
       p.ship_primary.last_backup_date AS last_backup_date,
       p.ship_primary.last_backup_file AS last_backup_file, s.ship_secondary.last_copied_file,
       s.ship_secondary.last_restored_date AS last_restored_date,
       s.ship_secondary.last_restored_file AS last_restored_file,
       date_sub('second', last_backup_date, TIMESTAMP '2025-03-16') AS backup_age_seconds,
       date_sub('second', last_restored_date, last_backup_date) AS lag_seconds,
       coalesce(lower(string_split(last_restored_file, '\')[-1])
           = lower(string_split(last_backup_file, '\')[-1]), false) AS in_sync
FROM database_catalog p
LEFT JOIN database_catalog s ON lower(s.ship_secondary.primary_server) = lower(p.server_name)
    AND lower(s.ship_secondary.primary_database) = lower(p.name)
WHERE p.ship_primary IS NOT NULL
